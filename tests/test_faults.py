"""Ordinary situations that once lost, merged or misread rows."""

import csv
from datetime import datetime

from ledgerloom.functions import with_parsed_timestamp
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.operators.components import connected_components
from ledgerloom.plans.delimited import split_fields
from ledgerloom.sources.extracts import TXN_EXTRACT_SCHEMA
from ledgerloom.streaming.facts import watermarked_monthly_revenue


def test_quotes_split_as_the_csv_module_does(spark):
    # Deliberately odd lines, made up for the test.
    lines = [
        'c1\tBob 6" tall\tb@x', '"a\tb"\tc', '"say ""hi"""\tx', 'a\t\t', '""\t"x"y\tz', 'plain', '\t"open\tto the end',
        '"' + 'a""' * 10_000 + '"\tlast',
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").orderBy("i")
    got = [r.f for r in df.select("i", split_fields(df.line).alias("f")).orderBy("i").collect()]
    assert got == [next(csv.reader([x], delimiter="\t")) for x in lines]


def test_text_before_a_line_break_is_not_a_value(spark):
    df = spark.createDataFrame([("2024-01-01", "19"), ("2024-01-01\n", "19\n")], "date string, total string")
    parsed = with_parsed_timestamp(df, "date", "at").withColumn("amount", parse_amount("total")).collect()
    assert [(r["at"] is None, r["amount"] is None) for r in parsed] == [(False, False), (True, True)]


def test_components_of_a_chain_whose_ids_rise_from_both_ends(spark):
    n = 450
    chain = [2 * i if i < n // 2 else 2 * (n - i) - 1 for i in range(n)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)) + [(1000, 1001), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {i: 0 for i in chain if i} | {1001: 1000}


def test_components_of_a_small_graph_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        labels = connected_components(spark.createDataFrame([(i, i // 2) for i in range(100)], "a long, b long"))
        assert {r.node: r.label for r in labels.collect()} == dict.fromkeys(range(1, 100), 0)
        assert labels.rdd.getNumPartitions() <= 8
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_mistyped_year_closes_no_month(spark, tmp_path):
    def deliver(day, rows):
        at = datetime(2024, *day)
        data = [(t, "c1", "s1", date, total, "usd", f"transactions_{at:%Y%m%d}.tsv", at) for t, date, total in rows]
        spark.createDataFrame(data, TXN_EXTRACT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run():
        out = watermarked_monthly_revenue(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
        return {r.month.month: int(r.revenue) for r in out.collect()}

    deliver((5, 10), [("a", "2024-05-01", "5"), ("b", "2034-05-02", "7")])
    run()
    deliver((6, 10), [("c", "2024-06-01", "6")])
    run()
    deliver((12, 10), [("d", "2024-12-01", "1")])
    run()
    deliver((12, 11), [("e", "2024-12-02", "1")])
    assert run() == {5: 5, 6: 6}
