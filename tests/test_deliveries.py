"""Files that arrive between runs, late or unreadable: nothing may be lost. All rows are made up."""

import os
import random
from datetime import datetime

import pytest

from ledgerloom import jobs, streaming
from ledgerloom.plans import incremental, loads, merges, star
from ledgerloom.plans.warehouse import committed_folders, read_table
from ledgerloom.sources import TXN_EXTRACT_SCHEMA, USER_EXTRACT_SCHEMA

PRODUCTS = [("s1", "monthly", "Basic")]


def _deliver(spark, folder, table, rows, schema=TXN_EXTRACT_SCHEMA):
    path = str(folder / f"{table}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _txn(key, total, day, file="transactions", date="2024-01-05"):
    return (key, "c1", "s1", date, total, "usd", f"{file}_202401{day:02d}.tsv", datetime(2024, 1, day))


def test_fact_merge_takes_new_files_of_both_extracts(spark, tmp_path, monkeypatch):
    src, out = tmp_path / "in", str(tmp_path / "out")
    _deliver(spark, src, "txn_extract", [_txn("a", "1", 1), _txn("b", "2", 1), _txn("x", "1", 1, date="soon")])
    _deliver(spark, src, "txn_late_extract", [_txn("a", "5", 3, "late")])

    def merge():
        merged = {r.transaction_id: int(r.total) for r in jobs.incremental_fact_merge(spark, str(src), out).collect()}
        published = read_table(spark, "fct_transaction", out)
        assert published.columns == list(star.FACT_COLUMNS)
        assert {r.transaction_id: int(r.total) for r in published.collect()} == merged
        return merged

    assert merge() == {"a": 5, "b": 2}
    _deliver(spark, src, "txn_extract", [_txn("c", "7", 4), _txn("b", "3", 4), _txn("a", "1", 2), _txn("y", "?", 4)])
    monkeypatch.chdir(tmp_path)
    assert merge() == {"a": 5, "b": 3, "c": 7}
    assert merge() == {"a": 5, "b": 3, "c": 7}
    bad = read_table(spark, "quarantine_merged_transactions", out)
    assert {(r.transaction_id, r.reason) for r in bad.collect()} == {("x", "bad_date"), ("y", "bad_total")}


def test_merge_deals_rows_out_once_and_keeps_raw_text_of_unreadable_ones(spark, tmp_path, monkeypatch):
    dealt = []
    latest = merges.latest_versions
    monkeypatch.setattr(merges, "latest_versions", lambda *a: dealt.append(latest(*a)) or dealt[-1])
    raw = spark.createDataFrame([_txn("a", "1", 1), _txn("a", "2", 2), _txn("x", "?", 1)], TXN_EXTRACT_SCHEMA)
    fact = merges.MergedFact(spark, str(tmp_path))
    fact.merge({"main": raw})
    assert [(r.transaction_id, int(r.total)) for r in fact.rows().collect()] == [("a", 2)]
    plan = dealt[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    delivered = spark.read.parquet(str(tmp_path / "delivered" / "*"))
    assert {(r.total, r.reason) for r in delivered.collect()} == {(None, None), ("?", "bad_total")}


def test_a_customer_file_that_arrives_late_counts_in_its_place(spark, tmp_path):
    state = str(tmp_path / "state")
    first = [("c1", "Ann", "a@x", "users_1.tsv", 1), ("c2", "Bo", None, "users_1.tsv", 2)]
    late = [("c1", "Anne", None, "users_2.tsv", 3), ("c3", "Cy", "c@x", "users_2.tsv", 4), ("c4", "Di", None, "users_2.tsv", 5)]
    last = [("c1", "Ann", "b@x", "users_3.tsv", 6), ("c4", "Di", None, "users_3.tsv", 7), (None, "No", None, "users_3.tsv", 8)]
    for rows in (first, first + last, first + last + late):
        users = spark.createDataFrame(rows, USER_EXTRACT_SCHEMA)
        merged = loads.merge_user_files(spark, users, state)
    expected = star.latest_user_attributes(users)
    assert sorted(map(tuple, merged.drop("last_file").collect())) == sorted(map(tuple, expected.collect()))
    files = {r.customer_id: r.last_file for r in merged.collect()}
    assert files == {"c1": "users_3.tsv", "c2": "users_1.tsv", "c3": "users_2.tsv", "c4": "users_2.tsv"}


def test_file_load_keeps_unreadable_rows_and_skips_cut_off_batches(spark, tmp_path):
    state = str(tmp_path / "state")
    rows = [_txn("a", "1", 1), _txn("x", "?", 1), _txn("n", "1", 1, date=None)]
    loads.load_transaction_files(spark, spark.createDataFrame(rows, TXN_EXTRACT_SCHEMA), state)
    # A batch whose ledger entry was cut off must be loaded again.
    cut_off = os.path.join(state, "ledger", "batch=v9")
    os.makedirs(cut_off)
    rows += [_txn("a", "1", 2), _txn("b", "1", 2, date="2024-02-01"), _txn("n", "1", 2, date=None)]
    ledger = loads.load_transaction_files(spark, spark.createDataFrame(rows, TXN_EXTRACT_SCHEMA), state)
    assert sorted(map(tuple, ledger.collect())) == [("transactions_20240101.tsv", 3, 1, 2), ("transactions_20240102.tsv", 3, 0, 1)]
    assert sorted(r.transaction_id for r in loads.loaded_fact(spark, state).collect()) == ["a", "b", "n"]
    assert [r.reason for r in loads.quarantined_rows(spark, state).collect()] == ["bad_total"]


def test_bad_keys_leave_the_published_tables_alone(spark, tmp_path):
    src, out = tmp_path / "in", str(tmp_path / "out")
    _deliver(spark, src, "txn_extract", [_txn("a", "1", 1)])
    _deliver(spark, src, "user_extract", [("c1", "Ann", None, "users_1.tsv", 1)], USER_EXTRACT_SCHEMA)
    _deliver(spark, src, "product_extract", PRODUCTS, "subscription_id string, plan string, product string")
    jobs.build_star_schema(spark, str(src), out)
    _deliver(spark, src, "txn_extract", [_txn("a", "2", 2)])
    result = {r.table_name: (r.rows_written, r.key_violations) for r in jobs.build_star_schema(spark, str(src), out).collect()}
    assert result["fct_transaction"] == (0, 1)
    assert len(committed_folders(spark, os.path.join(out, "fct_transaction"), "*")) == 1
    assert [int(r.total) for r in read_table(spark, "fct_transaction", out).collect()] == [1]


@pytest.mark.parametrize("job", ["fact_upsert", "running_monthly_revenue", "running_spending_per_user"])
def test_streams_restart_quarantine_and_ignore_cut_off_attempts(spark, tmp_path, job):
    target = str(tmp_path / "out")

    def run():
        landing = str(tmp_path / "txn.parquet")
        out = getattr(streaming, job)(spark, [landing] if job == "fact_upsert" else landing, target, str(tmp_path / "ck"))
        return int(sum(r[0] for r in out.select({"fact_upsert": "total", "running_monthly_revenue": "revenue"}.get(job, "total_spending")).collect()))

    _deliver(spark, tmp_path, "txn", [_txn("a", "1", 1), _txn("x", "?", 1)])
    assert run() == 1
    # An attempt that a crash left without its end marker comes first by name.
    os.makedirs(os.path.join(target, "batch_id=0", "attempt=a"))
    _deliver(spark, tmp_path, "txn", [_txn("b", "2", 2), _txn("a", "1", 2)])
    assert run() == 3
    assert run() == 3
    assert [r.transaction_id for r in spark.read.parquet(f"{target}_quarantine").collect()] == ["x"]


def test_stream_upsert_finds_the_latest_version_without_state(spark, tmp_path):
    def run():
        out = streaming.fact_upsert(spark, [str(tmp_path / "txn.parquet")], str(tmp_path / "out"), str(tmp_path / "ck"))
        return sorted((r.transaction_id, int(r.total)) for r in out.collect())

    _deliver(spark, tmp_path, "txn", [_txn("a", "5", 3), _txn("a", "9", 1), _txn("b", "1", 1)])
    assert run() == [("a", 5), ("b", 1)]
    # A version delivered earlier arrives late and must not win.
    _deliver(spark, tmp_path, "txn", [_txn("a", "7", 2), _txn("b", "2", 2)])
    assert run() == [("a", 5), ("b", 2)]
    assert not (tmp_path / "ck" / "state").exists()


def test_a_delivery_writes_only_its_buckets(spark, tmp_path):
    def files(name):
        return {str(p.relative_to(tmp_path)) for p in tmp_path.glob(f"fact/{name}/*/*/*.parquet")}

    def deliver(*rows):
        merges.MergedFact(spark, str(tmp_path / "fact")).merge({"main": spark.createDataFrame(rows, TXN_EXTRACT_SCHEMA)})
        return merges.MergedFact(spark, str(tmp_path / "fact"))

    first = [_txn(f"t{i}", "1", 1) for i in range(300)]
    deliver(*first)
    before = files("fact")
    fact = deliver(*first, _txn("t7", "5", 2), _txn("new", "2", 2))
    assert len(before) > 100 and len(files("fact") - before) <= 2
    assert fact.rows().count() == 301
    assert [(r.customer_id, int(r.total_spending)) for r in fact.spending().collect()] == [("c1", 306)]


def test_any_order_of_files_gives_the_same_fact_and_spending(spark, tmp_path):
    rng = random.Random(5)
    days = {
        day: [(f"t{rng.randrange(30)}", rng.choice(["c1", "c2", None]), "s1", "2024-01-05", rng.choice(["1", "-2.5", "", "?"]), "usd",
               f"transactions_202401{day:02d}.tsv", datetime(2024, 1, day)) for _ in range(12)]
        for day in range(1, 6)
    }
    every = spark.createDataFrame([r for rows in days.values() for r in rows], TXN_EXTRACT_SCHEMA)
    expected = incremental.latest_versions(incremental.typed_versions([every]))
    sums = {r.customer_id: r.total_spending for r in star.spending_per_user(expected).collect()}
    for order in ([5, 1, 3, 2, 4], [4, 2, 5, 1, 3]):
        fact = merges.MergedFact(spark, str(tmp_path / str(order[0])), buckets=4)
        seen = []
        for day in order:
            seen += days[day]
            fact.merge({"main": spark.createDataFrame(seen, TXN_EXTRACT_SCHEMA), "late": every.limit(0)})
        assert sorted(map(tuple, fact.rows().collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        found = {r.customer_id: r.total_spending for r in fact.spending().collect()}
        assert {c: n for c, n in found.items() if n} == {c: n for c, n in sums.items() if n}


def test_merged_tables_give_way_to_rebuilt_ones(spark, tmp_path):
    src = tmp_path / "in"
    _deliver(spark, src, "txn_extract", [_txn("a", "1", 1), _txn("x", "?", 1)])
    _deliver(spark, src, "txn_late_extract", [_txn("a", "5", 3, "late")])
    for _ in range(2):
        jobs.incremental_fact_merge(spark, str(src))
        assert [int(r.total) for r in spark.table("fct_transaction").collect()] == [5]
        assert [r.reason for r in spark.table("quarantine_merged_transactions").collect()] == ["bad_total"]
        jobs.fct_transaction(spark, str(src))
        assert [int(r.total) for r in spark.table("fct_transaction").collect()] == [1]


def test_nothing_delivered_gives_empty_tables(spark, tmp_path):
    src = tmp_path / "in"
    for table in ("txn_extract", "txn_late_extract"):
        _deliver(spark, src, table, [])
    _deliver(spark, src, "user_extract", [], USER_EXTRACT_SCHEMA)
    _deliver(spark, src, "product_extract", [], "subscription_id string, plan string, product string")
    assert jobs.incremental_fact_merge(spark, str(src)).collect() == []
    assert jobs.incremental_user_merge(spark, str(src)).collect() == []
    assert jobs.incremental_star_refresh(spark, str(src)).collect() == []
    assert spark.table("fct_transaction").columns == list(star.FACT_COLUMNS)
