"""Identifiers after a known label, on made-up numbers."""

from orderscope.llm.pii import find_pii


def test_a_known_label_counts_after_any_word(spark):
    names = "Anna Berta Carla Doris Emma Frida Greta Hanna".split()
    texts = [f"Ask {n} phone: +1 (017) 555-77{i:02d} today" for i, n in enumerate(names)]
    texts += ["Ask Zoe phone: 555-0199-22 today", "Ask Zoe number 555-0199-23 today"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_pii(df).collect()}
    assert got[8] == ["context:15:26"] and got[9] == []


def test_local_numbers_after_a_known_label(spark):
    texts = [f"phone: +1 (017) 555-77{i:02d}" for i in range(12)]
    texts += ["phone: (017) 555-7713", "phone: 020 7946 0958, or later", "1 " * 50_000 + "1a", "room (017) 555-7713"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_pii(df).collect()}
    assert [got[i] for i in range(12, 16)] == [["context:7:21"], ["context:7:20"], [], []]


def test_common_words_and_failed_checks_teach_nothing(spark):
    # "of the" and "in" stand before known numbers, but also before anything else.
    texts = [f"a list of the +1 (017) 555-77{i:02d} in 10.0.0.{i}" for i in range(12)]
    texts += [f"some of the people in town {i} of the year in question" for i in range(60)]
    texts += [f"card: 4111 1111 1111 1111, card: 5500 0000 0000 0004, card: 3400 0000 0000 0000 0{i}" for i in range(10)]
    texts += ["one of the 020 7946 0958 in 555-0199-22", "card: 4111 1111 1111 1112", "in 10.0.0.256"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not [r.spans for r in find_pii(df).collect() if any(s.startswith("context") for s in r.spans)]
