"""Properties: order and partitioning independence, equivalent batchings, restarts."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import GOLDEN_PRODUCTS, GOLDEN_TXN, GOLDEN_USERS, data_dir, write_extracts
from ledgerloom import jobs, streaming
from ledgerloom.operators import flag_membership
from ledgerloom.plans import incremental, loads, star
from ledgerloom.sources import read_txn_extract, read_txn_late_extract, read_user_extract


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_user_collapse_ignores_partitioning(spark):
    users = read_user_extract(spark, data_dir("sf0.01"))
    base = rows(star.latest_user_attributes(users))
    shuffled = users.repartition(7, F.rand(seed=3))
    assert_same_rows(rows(star.latest_user_attributes(shuffled)), base, "latest")
    deduped = star.dedup_user_rows(users)
    assert deduped.count() == star.dedup_user_rows(shuffled).count()


def test_dedup_is_idempotent(spark):
    fct = jobs.clean_fct(spark, data_dir("sf0.01"))
    assert fct.count() == fct.distinct().count()


def test_dim_user_keeps_every_customer_once(spark):
    folder = data_dir("sf0.01")
    dim = jobs.clean_dim_user(spark, folder)
    latest = jobs.latest_user_attributes(spark, folder)
    assert dim.count() == latest.count() == dim.select("customer_id").distinct().count()


def test_history_blocks_do_not_change_versions(spark):
    users = read_user_extract(spark, data_dir("sf0.01"))
    whole = rows(incremental.user_change_history(users))
    blocked = rows(incremental.user_change_history(users, block_lines=37))
    assert_same_rows(blocked, whole, "history")
    current = [(r[0], r[3], r[4]) for r in whole if r[5]]
    assert_same_rows(current, rows(star.latest_user_attributes(users)), "current")


def test_salted_lookup_equals_plain_join(spark):
    fct = jobs.clean_fct(spark, data_dir("sf0.01"))
    users = jobs.latest_user_attributes(spark, data_dir("sf0.01"))
    flagged = flag_membership(fct, users, "customer_id", "customer_id", "known", salt_buckets=5)
    plain = fct.join(users.select("customer_id"), "customer_id", "left_semi")
    assert flagged.count() == fct.count()
    assert flagged.where("known").count() == plain.count()


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_lookup_without_members(spark, broadcast):
    sales = spark.createDataFrame([("s1", 1), ("s1", 1), ("s2", 2), ("s2", 2), (None, 3), (None, 3), ("", 4)], "sub string, n int")
    catalog = spark.createDataFrame([("s1",), ("s1",), (None,), ("S2",)], "id string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = rows(flag_membership(sales, catalog, "sub", "id", "listed", salt_buckets=1, keep_members=False))
        flagged = rows(flag_membership(sales, catalog, "sub", "id", "listed").where("not listed"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert_same_rows(found, [("s2", 2, False)] * 2 + [(None, 3, False)] * 2 + [("", 4, False)], "unlisted")
    assert_same_rows(flagged, found, "flagged")


def test_audit_drops_listed_sales_before_it_shuffles(spark, golden):
    plan = jobs.subscription_audit(spark, golden)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # Earlier steps are further down. Repeats are removed by grouping whole transactions, in a shuffle.
    repeats = next(i for i, step in enumerate(plan) if "Aggregate [" in step and "transaction_id" in step.split("]")[0])
    assert any("Join LeftAnti" in step for step in plan[repeats:])


def test_late_files_merge_in_any_order(spark):
    folder = data_dir("sf0.01")
    main = incremental.typed_versions([read_txn_extract(spark, folder)])
    late = incremental.typed_versions([read_txn_late_extract(spark, folder)])
    once = rows(incremental.latest_versions(main.unionByName(late)))
    first = incremental.latest_versions(late.unionByName(main))
    twice = rows(incremental.latest_versions(first.unionByName(late)))
    assert_same_rows(twice, once, "merge")


def _union_find_clusters(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_email_clusters_match_union_find(spark):
    users = star.user_rows(read_user_extract(spark, data_dir("sf0.01"))).where("customer_id IS NOT NULL")
    local = users.select("customer_id", "customer_email").collect()
    nodes = {r[0] for r in local}
    pairs = [(r[0], r[1].strip().lower()) for r in local if r[1] is not None]
    expected = _union_find_clusters(pairs, nodes)
    got = {r[0]: (r[1], r[2]) for r in jobs.customer_email_clusters(spark, data_dir("sf0.01")).collect()}
    assert got == expected


def test_email_clusters_follow_chains(spark):
    folder = tempfile.mkdtemp(prefix="clusters-")
    # Made-up customers: a-b share one address, b-c another (case and spaces differ), d alone.
    users = [("a", "A", "x@example.com"), ("b", "B", " X@example.com"), ("b", "B", "y@example.com"),
             ("c", "C", "Y@EXAMPLE.COM "), ("d", "D", "d@example.com"), ("e", "E", None)]
    write_extracts(spark, folder, GOLDEN_TXN, users, GOLDEN_PRODUCTS)
    got = sorted(rows(jobs.customer_email_clusters(spark, folder)))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)]


def test_file_load_batches_and_rerun(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="fileload-"), "x")
    write_extracts(spark, folder, GOLDEN_TXN, GOLDEN_USERS, GOLDEN_PRODUCTS)
    raw = read_txn_extract(spark, folder)
    one = tempfile.mkdtemp(prefix="state-")
    each = tempfile.mkdtemp(prefix="state-")
    ledger_one = rows(loads.load_transaction_files(spark, raw, one))
    ledger_each = rows(loads.load_transaction_files(spark, raw, each, files_per_batch=1))
    assert_same_rows(ledger_each, ledger_one, "ledger")
    assert sum(r[3] for r in ledger_one) == 11
    assert_same_rows(rows(loads.loaded_fact(spark, each)), rows(star.fct_transaction(raw)), "fact")
    again = rows(loads.load_transaction_files(spark, raw, each, files_per_batch=1))
    assert_same_rows(again, ledger_each, "rerun")
    assert loads.loaded_fact(spark, each).count() == 11


def test_user_merge_equals_full_rebuild(spark, golden):
    raw = read_user_extract(spark, golden)
    state = tempfile.mkdtemp(prefix="users-")
    merged = rows(loads.merge_user_files(spark, raw, state, files_per_batch=1))
    full = rows(star.latest_user_attributes(raw))
    assert_same_rows([r[:3] for r in merged], full, "users")
    assert {r[0]: r[3] for r in merged}["c1"] == "users_20240101.tsv"
    again = rows(loads.merge_user_files(spark, raw, state, files_per_batch=1))
    assert_same_rows(again, merged, "rerun")


def test_stream_ingest_restarts_without_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(base, "landing")
    from ledgerloom.sources import TXN_EXTRACT_SCHEMA

    def land(name, rows_):
        data = [r + (f"{name}.tsv", datetime(2024, 10, 20)) for r in rows_]
        spark.createDataFrame(data, TXN_EXTRACT_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))

    land("a", GOLDEN_TXN[:6])
    args = (spark, os.path.join(landing, "*"), os.path.join(base, "fact"), os.path.join(base, "q"),
            os.path.join(base, "ck"))
    first = streaming.fact_ingest(*args).count()
    assert first == 5
    # A later file repeats earlier rows (one in another spelling) and adds new ones.
    land("b", GOLDEN_TXN[2:] + [("t03", "c2", "s2", "05/02/24 08:00", "200.00", "usd")])
    out = streaming.fact_ingest(*args)
    expected = rows(star.fct_transaction(spark.createDataFrame(
        [r + ("f", datetime(2024, 10, 20)) for r in GOLDEN_TXN], TXN_EXTRACT_SCHEMA)))
    assert_same_rows(rows(out), expected, "stream")
    assert_same_rows(rows(streaming.fact_ingest(*args)), expected, "restart")


def test_build_star_schema_blocks_bad_keys(spark, scratch):
    folder = os.path.join(scratch, "badkeys")
    # The same transaction id with two different amounts breaks the fact key.
    txn = GOLDEN_TXN + [("t01", "c1", "s1", "04/15/24 11:59", "51", "usd")]
    write_extracts(spark, folder, txn, GOLDEN_USERS, GOLDEN_PRODUCTS)
    out = {r[0]: (r[1], r[2]) for r in jobs.build_star_schema(spark, folder, location=os.path.join(scratch, "wh1"))
           .collect()}
    assert out == {"dim_product": (0, 0), "fct_transaction": (0, 1), "dim_user": (0, 0)}
    for name in ("fct_transaction", "dim_product", "dim_user", "quarantine_transactions"):
        folder_ = os.path.join(scratch, "wh1", name)
        assert not os.path.exists(folder_) or os.listdir(folder_) == []


def test_build_star_schema_publishes(spark, golden, scratch):
    loc = os.path.join(scratch, "wh2")
    out = {r[0]: (r[1], r[2]) for r in jobs.build_star_schema(spark, golden, location=loc).collect()}
    assert out == {"dim_product": (4, 0), "fct_transaction": (11, 0), "dim_user": (6, 0)}
    again = {r[0]: (r[1], r[2]) for r in jobs.build_star_schema(spark, golden, location=loc).collect()}
    assert again == out


def _sequential_users(raw_rows):
    """Apply customer rows one at a time in (file, line) order, as a person would."""
    tokens = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
    seen, table, history = set(), {}, {}
    for cid, name, email, f, line in sorted(raw_rows, key=lambda r: (r[3], r[4])):
        cid, name, email = (None if v in tokens else v for v in (cid, name, email))
        key = (cid, name, email)
        if key in seen:
            continue
        seen.add(key)
        if cid is None:
            continue
        old = table.get(cid, (None, None, None))
        new = (name if name is not None else old[0], email if email is not None else old[1], f)
        if cid not in table or (new[0], new[1]) != (old[0], old[1]):
            history.setdefault(cid, []).append((line, new[0], new[1]))
        table[cid] = new
    return table, history


def test_user_merge_and_history_match_sequential_application(spark):
    raw = read_user_extract(spark, data_dir("sf0.01"))
    table, history = _sequential_users([tuple(r) for r in raw.select(
        "customer_id", "customer_name", "customer_email", "extract_file", "line_no").collect()])
    state = tempfile.mkdtemp(prefix="users-")
    merged = {r[0]: tuple(r[1:]) for r in loads.merge_user_files(spark, raw, state).collect()}
    assert merged == table
    expected = []
    for cid, versions in history.items():
        for i, (line, name, email) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((cid, line, nxt, name, email, nxt is None))
    assert_same_rows(rows(incremental.user_change_history(raw, block_lines=101)), expected, "history")


def test_components_on_a_long_chain(spark):
    from ledgerloom.operators.components import min_label_components

    # A path of 200 nodes linked through shared values, plus an isolated node.
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("z",)], "node string")
    edges = spark.createDataFrame(
        [(f"n{i:04d}", f"v{i}") for i in range(n - 1)] + [(f"n{i + 1:04d}", f"v{i}") for i in range(n - 1)],
        "node string, value string",
    )
    got = {r[0]: r[1] for r in min_label_components(nodes, edges).collect()}
    assert got == {**{f"n{i:04d}": "n0000" for i in range(n)}, "z": "z"}
