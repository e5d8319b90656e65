"""Phrase searches against substring tests."""

import random

import pytest

from orderscope.operators import keywords, phrases
from orderscope.plans import queries
from orderscope.sources.tables import read_tables
from tests.helpers import compare, duck_connection


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_faq_gaps_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    compare(queries.faq_gaps(spark, folder), duck_connection(folder), phrases.FAQ_GAPS_SQL)


@pytest.mark.parametrize("characters", [phrases.BLOCK_CHARACTERS, 60], ids=["one block", "many blocks"])
def test_long_keyword_list_answers_like_the_short_one(spark, odd, characters):
    texts = read_tables(spark, odd).first_reviews_with("review_id", "review_comment_message")
    rng = random.Random(3)
    words = ["é", "a a", "produto", "o", "zz", "ra"] + ["".join(rng.choices("abcdeo ", k=rng.randrange(2, 5))) for _ in range(40)]
    rules = spark.createDataFrame([(i // 2, w, f"answer {w}") for i, w in enumerate(dict.fromkeys(words))], "priority int, keyword string, answer string")
    want = keywords.match_keywords(texts, rules, "review_comment_message", ["review_id"])
    got = phrases.match_many_keywords(texts, rules, "review_comment_message", ["review_id"], characters)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_hundred_thousand_keywords(spark):
    rules = spark.range(100_000).selectExpr("id AS priority", "concat('k', id, ';') AS keyword", "concat('a', id) AS answer")
    texts = spark.createDataFrame([(1, "see k99999; and k5;"), (2, "k5"), (3, None), (4, "xk77777;k77778;")], "id int, text string")
    got = phrases.match_many_keywords(texts, rules, "text", ["id"]).collect()
    assert {(r.id, r.keyword, r.answer) for r in got} == {(1, "k5;", "a5"), (2, None, None), (3, None, None), (4, "k77777;", "a77777")}
    assert phrases.match_many_keywords(texts, rules.limit(0), "text", ["id"]).where("keyword is null").count() == 4
