"""Jobs that store results: load, layout, reports, exports and streams."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from orderscope.plans import jobs, queries
from orderscope.sources import cleaning, csv_import, io
from orderscope.sources.tables import MARKETPLACE_TABLES, read_tables
from orderscope.streaming import gmv as gmv_stream
from orderscope.streaming import reviews as review_stream
from tests.helpers import compare, duck_connection


@pytest.mark.parametrize("job,sql", [(queries.dedupe_reviews, cleaning.DEDUPE_REVIEWS_SQL),
                                     (queries.clean_category_keys, cleaning.CLEAN_CATEGORY_KEYS_SQL)],
                         ids=["dedupe_reviews", "clean_category_keys"])
def test_cleaning_matches_sql(spark, odd, job, sql):
    compare(job(spark, odd), duck_connection(odd), sql)


def test_load_is_repeatable(spark, odd, scratch):
    raw = {r.table_name: r.row_count for r in queries.table_row_counts(spark, odd).collect()}
    first = {r.table_name: r.row_count for r in io.load_tables(spark, odd, scratch).collect()}
    again = {r.table_name: r.row_count for r in io.load_tables(spark, odd, scratch).collect()}
    assert first == again and set(first) == set(MARKETPLACE_TABLES)
    distinct_reviews = read_tables(spark, odd).order_reviews.select("review_id").distinct().count()
    assert first["order_reviews"] == distinct_reviews
    assert all(first[n] == raw[n] for n in MARKETPLACE_TABLES if n != "order_reviews")
    keys = spark.read.parquet(f"{scratch}/category_translation").collect()
    assert not any(r.product_category_name.startswith("﻿") for r in keys)


def test_csv_round_trip(spark, scratch):
    # Made-up rows for the test: a zip code with a leading zero, an empty timestamp,
    # a quoted comma, quote and line break, and a repeated review id.
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", newline="") as f:
        f.write('review_id,order_id,review_score,review_comment_title,review_comment_message,'
                'review_creation_date,review_answer_timestamp\r\n')
        f.write('r1,o1,5,,"ok, ""great""\r\nsecond line",2018-01-02 00:00:00,\r\n')
        f.write('r1,o2,1,,dup,2018-01-03 00:00:00,2018-01-04 10:00:00\r\n')
    df = io.read_csv(spark, path, "order_reviews")
    rows = df.collect()
    assert len(rows) == 2 and rows[0].review_comment_message == 'ok, "great"\r\nsecond line'
    assert rows[0].review_answer_timestamp is None
    cpath = os.path.join(scratch, "customers.csv")
    with open(cpath, "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write("c1,u1,01001,sao paulo,SP\n")
    assert io.read_csv(spark, cpath, "customer_records").collect()[0].customer_zip_code_prefix == "01001"


def test_partition_layout(spark, odd, scratch):
    orders = read_tables(spark, odd).order_headers
    target = os.path.join(scratch, "orders")
    io.partition_orders_by_month(orders, target)
    io.partition_orders_by_month(orders, target)
    stored = io.read_partitioned_orders(spark, target)
    assert stored.count() == orders.count()
    assert stored.filter(F.col("order_month").isNull()).count() == orders.filter(
        F.col("order_purchase_timestamp").isNull()).count()
    plan = stored.filter(F.col("order_month") == "2017-11")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan


def test_report_tables_published_together(spark, sf001):
    got = {r.report_name: r.row_count for r in jobs.build_report_tables(spark, sf001).collect()}
    t = read_tables(spark, sf001)
    want = {name: df.count() for name, df in jobs.report_tables(t).items()}
    assert got == want
    again = {r.report_name: r.row_count for r in jobs.build_report_tables(spark, sf001).collect()}
    assert again == got


def test_segmentation_export(spark, sf001):
    out = jobs.rfm_segmentation_job(spark, sf001)
    assert out.count() == queries.standardized_rfm(spark, sf001).count()
    assert out.select("segment").distinct().count() == 4


def _split_parquet(src, dest_dir, name, parts):
    table = pq.read_table(src)
    os.makedirs(os.path.join(dest_dir, f"{name}.parquet"), exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dest_dir, f"{name}.parquet", f"part-{i:03d}.parquet")
        paths.append((p, table.slice(i * step, step)))
    return paths


def test_review_stream_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = _split_parquet(f"{odd}/order_reviews.parquet", src, "order_reviews", 4)
    for p, tbl in parts[:2]:
        pq.write_table(tbl, p)
    review_stream.review_stream_dedup(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    for p, tbl in parts[2:]:
        pq.write_table(tbl, p)
    got = review_stream.review_stream_dedup(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)
    want = read_tables(spark, odd).first_reviews
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_live_gmv_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    parts = _split_parquet(f"{odd}/order_items.parquet", src, "order_items", 3)
    orders = read_tables(spark, odd).order_headers
    pq.write_table(*reversed(parts[2]))
    gmv_stream.live_monthly_gmv(spark, src, orders, f"{out}/o", f"{out}/ck", max_files_per_trigger=1)
    for p, tbl in parts[:2]:
        pq.write_table(tbl, p)
    got = gmv_stream.live_monthly_gmv(spark, src, orders, f"{out}/o", f"{out}/ck", max_files_per_trigger=1)
    want = queries.monthly_gmv(spark, odd).select("order_month", "order_count", "gmv")
    assert sorted(got.collect()) == sorted(want.collect())


def test_review_files_out_of_name_order(spark, odd):
    src, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    parts = _split_parquet(f"{odd}/order_reviews.parquet", src, "order_reviews", 3)
    empty = review_stream.review_stream_dedup(spark, src, f"{out}/t", f"{out}/ck")
    assert empty.count() == 0
    for p, tbl in reversed(parts):
        pq.write_table(tbl, p)
        got = review_stream.review_stream_dedup(spark, src, f"{out}/t", f"{out}/ck")
    want = read_tables(spark, odd).first_reviews
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_live_gmv_counts_lines_that_precede_their_order(spark, odd):
    out = tempfile.mkdtemp(prefix="stream-out-")
    orders = read_tables(spark, odd).order_headers
    none = gmv_stream.live_monthly_gmv(spark, odd, orders.limit(0), f"{out}/o", f"{out}/ck")
    assert none.count() == 0
    got = gmv_stream.live_monthly_gmv(spark, odd, orders, f"{out}/o", f"{out}/ck")
    want = queries.monthly_gmv(spark, odd).select("order_month", "order_count", "gmv")
    assert sorted(got.collect()) == sorted(want.collect())


def test_stop_before_publishing_leaves_the_old_set(spark, scratch):
    io.publish_tables(spark, scratch, {"a": spark.range(3)})
    io.write_table(spark.range(5), f"{scratch}/run=unfinished/a")
    assert io.read_published(spark, scratch, "a").count() == 3
    io.publish_tables(spark, scratch, {"a": spark.range(7)})
    assert io.read_published(spark, scratch, "a").count() == 7


def _write_lines(path, lines, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("".join(line + end for line in lines))
    return path


def test_csv_import_sets_malformed_records_aside_and_appends(spark, scratch):
    # Made-up files for the test, with deliberately malformed records.
    head = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    pay = _write_lines(f"{scratch}/pay.csv", [head, '"o1","1","card, ""gold""\nplus","2","10.50"', '"o2","1","voucher","1","n/a"', '"o3","1"'])
    head = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp")
    day = '"2018-01-02 00:00:00",'
    one = _write_lines(f"{scratch}/one.csv", [head, f'"r1","o1","5",,"a\r\nb",{day}', f'"r1","o2","1",,"later",{day}'], "\r\n")
    two = _write_lines(f"{scratch}/two.csv", [head, f'"r1","o3","2",,,{day}', f'"r2","o3","2",,,{day}'], "\r\n")
    target = f"{scratch}/tables"
    got = csv_import.import_csv(spark, {"order_payments": pay, "order_reviews": one}, target)
    assert sorted(map(tuple, got.collect())) == [("order_payments", 3, 1, 2, 0), ("order_reviews", 2, 1, 0, 1)]
    assert spark.read.parquet(f"{target}/order_payments").first().payment_type == 'card, "gold"\nplus'
    bad = {r.record: r.reason for r in csv_import.rejected_records(spark, target).collect()}
    assert bad == {'"o2","1","voucher","1","n/a"': "value of another type", '"o3","1"': "wrong number of fields"}
    for _ in range(2):  # a repeated import changes nothing
        got = csv_import.import_csv(spark, {"order_reviews": two}, target, batch=1)
        assert [tuple(r) for r in got.collect()] == [("order_reviews", 2, 1, 0, 1)]
        rows = {r.review_id: (r.order_id, r.review_comment_message) for r in spark.read.parquet(f"{target}/order_reviews").collect()}
        assert rows == {"r1": ("o1", "a\r\nb"), "r2": ("o3", None)}


def test_answers_follow_the_order_of_the_json_object(spark, odd, scratch):
    path = _write_lines(f"{scratch}/answers.json", ['{"e": "first", "never found": "\u00e9 \\"x\\"", "a": "second", "e": "last"}'])
    got = jobs.answer_reviews(spark, odd, path, default="none").orderBy("position").collect()
    assert [(r.position, r.keyword, r.answer) for r in got] == [(1, "e", "last"), (2, "never found", '\u00e9 "x"'), (3, "a", "second"), (4, None, "none")]
    texts = [r[0] for r in read_tables(spark, odd).first_reviews.select("review_comment_message").collect() if r[0] is not None]
    e, a = sum("e" in x for x in texts), sum("a" in x and "e" not in x for x in texts)
    assert [r.messages for r in got] == [e, 0, a, len(texts) - e - a]


def test_repeated_import_leaves_nothing_stale(spark, scratch):
    # Made-up files for the test: a malformed record, its correction, and a file without records.
    head = "order_id,payment_sequential,payment_type,payment_installments,payment_value"
    files = [['"o1","1","card","2","10.50"', '"o2","1","voucher","1","n/a"'], ['"o1","1","card","2","10.50"', '"o2","1","voucher","1","3.00"'], []]
    counts = []
    for i, lines in enumerate(files):
        path = _write_lines(f"{scratch}/pay{i}.csv", [head, *lines])
        counts += [tuple(r)[1:] for r in csv_import.import_csv(spark, {"order_payments": path}, f"{scratch}/tables").collect()]
        assert csv_import.rejected_records(spark, f"{scratch}/tables").count() == counts[-1][2]
    assert counts == [(2, 1, 1, 0), (2, 2, 0, 0), (0, 0, 0, 0)]


def test_live_gmv_is_published_after_each_batch(spark, odd, scratch):
    t = read_tables(spark, odd)
    lines, handle = t.order_items.select("order_id", "price"), gmv_stream.handle_lines(t.order_headers, scratch)
    early = t.order_headers.where("order_purchase_timestamp < '2017-09-01'").select("order_id")
    seen = []
    for epoch, part in enumerate([lines.join(early, "order_id", "left_semi"), lines.join(early, "order_id", "left_anti")]):
        for _ in range(2):  # a replayed batch changes nothing
            handle(part, epoch)
            seen.append({r.order_month: tuple(r)[1:] for r in io.read_published(spark, scratch, "monthly").collect()})
    want = {r.order_month: (r.order_count, r.gmv) for r in queries.monthly_gmv(spark, odd).collect()}
    assert seen[0] == seen[1] == {m: v for m, v in want.items() if m < "2017-09"} and seen[2] == seen[3] == want
