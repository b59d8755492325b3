"""Decoding delimited extract lines: headers, quotes, short, long and blank lines."""

from ledgerloom.plans import delimited

# Made-up extract lines for the test.
LINES = [
    ("users_20240101_a.tsv", 1, "Customer ID\tCustomer Name\tCustomer Email"),
    ("users_20240101_a.tsv", 2, 'c1\t"Doe, Jane ""JD"""\tjane@example.com'),
    ("users_20240101_a.tsv", 3, "c2\tBob"),
    ("users_20240101_a.tsv", 4, ""),
    ("users_20240101_a.tsv", 5, "c3\tCy\tcy@example.com\textra"),
    ("users_20240101_a.tsv", 6, 'c4\t"tab\tinside"\tNA'),
    ("products_20240101_b.tsv", 1, "Plan\tProduct\tSubscription ID\tNotes"),
    ("products_20240101_b.tsv", 2, "monthly\tPro\ts1\tfirst"),
    ("users_20240102_c.tsv", 1, "Customer ID\tCustomer Name\tcustomer name"),
    ("users_20240102_c.tsv", 2, "c9\tA\tB"),
    ("transactions_20240101_d.tsv", 1, "Transaction ID\tCustomer ID \tDate (UTC)\tTotal\tCurrency"),
    ("transactions_20240101_d.tsv", 2, "t1\tc1\t2024-01-01\t10\tusd"),
]


def raw(spark):
    return spark.createDataFrame(LINES, "extract_file string, line_no bigint, line string")


def test_normalize_headers(spark):
    got = {(r["extract_file"], r["position"]): (r["column_name"], r["collides"])
           for r in delimited.normalize_headers(raw(spark)).collect()}
    assert got[("transactions_20240101_d.tsv", 2)] == ("customer_id_", False)
    assert got[("transactions_20240101_d.tsv", 3)] == ("date_utc", False)
    assert got[("users_20240102_c.tsv", 2)] == ("customer_name", True)
    assert got[("users_20240102_c.tsv", 1)] == ("customer_id", False)


def test_schema_check(spark):
    got = {r["extract_file"]: r for r in delimited.extract_schema_check(raw(spark)).collect()}
    assert got["users_20240101_a.tsv"]["accepted"]
    p = got["products_20240101_b.tsv"]
    assert p["accepted"] and p["extra_columns"] == ["notes"] and p["missing_columns"] == []
    assert not got["users_20240102_c.tsv"]["accepted"]
    t = got["transactions_20240101_d.tsv"]
    assert t["missing_columns"] == ["customer_id", "subscription_id"]
    assert t["extra_columns"] == ["customer_id_"]
    assert not t["accepted"]


def test_parse_and_reject(spark):
    cells = {(r["extract_file"], r["line_no"], r["column_name"]): r["value"]
             for r in delimited.parse_delimited_extracts(raw(spark)).collect()}
    f = "users_20240101_a.tsv"
    assert cells[(f, 2, "customer_name")] == 'Doe, Jane "JD"'
    assert cells[(f, 3, "customer_email")] is None          # short line padded with null
    assert cells[(f, 6, "customer_name")] == "tab\tinside"  # quoted tab is not a separator
    assert cells[(f, 6, "customer_email")] is None          # null token
    assert (f, 4, "customer_id") not in cells              # blank line skipped
    assert (f, 5, "customer_id") not in cells              # long line rejected
    bad = {(r["extract_file"], r["line_no"]): r["reason"]
           for r in delimited.malformed_extract_lines(raw(spark)).collect()}
    assert bad == {(f, 5): "too_many_fields", ("users_20240102_c.tsv", 2): "header_collision"}


def _python_decode(lines):
    """Brute-force decoder with the csv module, line by line."""
    import csv

    def split(line):
        return next(csv.reader([line], delimiter="\t", quotechar='"', doublequote=True, strict=False))

    tokens = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
    headers = {}
    for f, n, line in lines:
        if n == 1:
            names = [h.replace(" ", "_").replace("(", "").replace(")", "").lower() for h in line.split("\t")]
            headers[f] = names
    cells, rejected = {}, {}
    for f, n, line in lines:
        if n == 1 or line.strip(" ") == "":
            continue
        names = headers[f]
        fields = split(line)
        if len(set(names)) != len(names):
            rejected[(f, n)] = "header_collision"
        elif len(fields) > len(names):
            rejected[(f, n)] = "too_many_fields"
        else:
            for i, name in enumerate(names):
                v = fields[i] if i < len(fields) else None
                cells[(f, n, name)] = None if v in tokens else v
    return cells, rejected


def test_decoding_matches_brute_force(spark):
    import os
    from conftest import data_dir
    from ledgerloom.sources import read_raw_lines

    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        if not os.path.isdir(folder):
            continue
        raw = read_raw_lines(spark, folder)
        lines = [tuple(r) for r in raw.collect()]
        cells, rejected = _python_decode(lines)
        got_cells = {(r[0], r[1], r[2]): r[3] for r in delimited.parse_delimited_extracts(raw).collect()}
        got_rejected = {(r[0], r[1]): r[2] for r in delimited.malformed_extract_lines(raw).collect()}
        assert got_rejected == rejected, scale
        assert got_cells == cells, scale


def test_files_on_disk_become_numbered_lines(spark):
    import os
    import tempfile

    from ledgerloom import jobs
    from ledgerloom.sources import read_extract_files

    folder = tempfile.mkdtemp(prefix="tsv-")
    by_file = {}
    for f, n, line in LINES:
        by_file.setdefault(f, []).append(line)
    # One larger made-up file split over many blocks of a small split size.
    big = ["Subscription ID\tPlan\tProduct"] + [f"s{i}\tmonthly\tP{i % 7}" for i in range(20000)]
    by_file["products_20240105_big.tsv"] = big
    for f, lines in by_file.items():
        with open(os.path.join(folder, f), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = sorted(tuple(r) for r in read_extract_files(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted([(f, i + 1, line) for f, lines in by_file.items() for i, line in enumerate(lines)])
    assert got == expected
    report = {r["kind"]: tuple(r)[1:] for r in jobs.ingest_delimited_files(
        spark, folder, location=tempfile.mkdtemp(prefix="wh-")).collect()}
    # products: the big file plus products_..._b (its Notes column ignored).
    assert report["products"] == (2, 20001, 0, 0, 20001)
    assert report["users"][0] == 1


def test_raw_file_ingest_counts_match_brute_force(spark):
    import tempfile

    from conftest import data_dir
    from ledgerloom import jobs
    from ledgerloom.sources import read_raw_lines

    folder = data_dir("sf0.01")
    lines = [tuple(r) for r in read_raw_lines(spark, folder).collect()]
    expected_cols = {
        "transactions": {"transaction_id", "customer_id", "subscription_id", "date_utc", "total", "currency"},
        "users": {"customer_id", "customer_name", "customer_email"},
        "products": {"subscription_id", "plan", "product"},
    }
    headers = {f: [h.replace(" ", "_").replace("(", "").replace(")", "").lower() for h in line.split("\t")]
               for f, n, line in lines if n == 1}
    accepted = {f for f, names in headers.items()
                if len(set(names)) == len(names) and expected_cols.get(f.split("_")[0], {None}) <= set(names)}
    cells, rejected = _python_decode([r for r in lines if r[0] in accepted])
    tokens = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
    expected = {}
    for kind, cols in expected_cols.items():
        files = {f for f in accepted if f.startswith(kind + "_")}
        data = [(f, n) for f, n, line in lines if f in files and n > 1 and line.strip(" ") != ""]
        bad = [k for k in rejected if k[0] in files]
        good = sorted(set(data) - set(bad))
        order = sorted(cols)
        rows = {tuple(cells.get((f, n, c)) for c in order) for f, n in good}
        expected[kind] = (len(files), len(data), len(bad), rows)
    got = {r["kind"]: r for r in jobs.ingest_raw_extract_files(
        spark, folder, location=tempfile.mkdtemp(prefix="wh-")).collect()}
    for kind, (files, read, bad, rows) in expected.items():
        assert (got[kind]["files_accepted"], got[kind]["lines_read"], got[kind]["lines_rejected"]) == (files, read, bad)
        if kind != "transactions":
            assert got[kind]["rows_out"] == len({tuple(None if v in tokens else v for v in r) for r in rows})
