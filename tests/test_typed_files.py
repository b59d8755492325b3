"""Delimited files with any columns against Python's csv module. All values are made up."""

import csv
import io
import random

import pytest

from ledgerloom import jobs
from ledgerloom.plans import typed_files
from ledgerloom.plans.warehouse import read_table

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
SCHEMA = "extract_file string, line_no bigint, line string"


def as_lines(files):
    return [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]


def by_column(report):
    return {(r.extract_file, r.column_name): (r.position, r.column_type, r.rows, r.filled) for r in report.collect()}


def random_file(rng, delimiter, rows, ending=""):
    """Fields with quotes, delimiters, line breaks and blank lines, quoted where they must be."""
    out = io.StringIO()
    writer = csv.writer(out, delimiter=delimiter, lineterminator="\n")
    writer.writerow(["Id", "Some Text", "Amount (USD)"])
    texts = ["plain", 'a "quoted" word', f"with{delimiter}delimiter", "two\nlines", '"\n\n"', "", " ", 'ends in quote"', "\n", "NA", "é\n🙂"]
    for i in range(rows):
        writer.writerow([i, rng.choice(texts), rng.choice(["1.5", "2", " 3 ", "", "-1e3"])])
        if rng.random() < 0.1:
            out.write(rng.choice(["\n", "  \n"]))
    return out.getvalue().removesuffix("\n") + ending


@pytest.mark.parametrize("delimiter", ["\t", ",", ";", "|", "^", "]"])
def test_small_blocks_decode_as_the_csv_module(spark, monkeypatch, delimiter):
    monkeypatch.setattr(typed_files, "BLOCK_LINES", 7)
    rng = random.Random(ord(delimiter))
    files = {f"f{n}": random_file(rng, delimiter, n) for n in (0, 1, 40, 200)}
    files["f40"] += f'\nlast{delimiter}"never closed\n\n1{delimiter}2'
    lines = spark.createDataFrame(as_lines(files), SCHEMA).repartition(5)
    decoded = typed_files.decoded_records(typed_files.records(lines, delimiter), delimiter).collect()
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        expected = [row for row in reader if row and row != ["  "]]
        found = [r for r in sorted(decoded, key=lambda r: r.line_no) if r.extract_file == name]
        if name == "f40":
            assert (found[-1].fields, found[-1].reason) == (None, "unclosed_quote")
            expected.pop()
            found.pop()
        assert [r.fields for r in found] == expected
        assert {r.reason for r in found} == {None}


def test_types_are_the_narrowest_that_fit(spark, tmp_path):
    columns = {
        "whole": ["1", "-2", " +3 "], "big": ["1", "99999999999999999999", "2"], "edge": ["9223372036854775807", "-9223372036854775808", "NA"],
        "number": ["1", "2.5", "1e3"], "dot": [".5", "1.", "NaN"], "flag": ["true", "FALSE", "null"], "mixed": ["true", "1", ""],
        "empty": ["", "NA", "None"], "text": ["1", "x", "2"], "date": ["2024-01-01", "", ""], "spaced_flag": [" true", "true", "true"],
    }
    rows = [list(columns), *zip(*columns.values(), strict=True)]
    files = {"A-b.csv": "\n".join(",".join(r) for r in rows), "header only.csv": "x,y"}
    report = jobs.load_typed_lines(spark, spark.createDataFrame(as_lines(files), SCHEMA), ",", str(tmp_path))
    found = {name: kind for (file, name), (_, kind, _, _) in by_column(report).items() if file == "A-b.csv"}
    assert found == {
        "whole": "bigint", "big": "string", "edge": "bigint", "number": "double", "dot": "double", "flag": "boolean", "mixed": "string",
        "empty": "double", "text": "string", "date": "string", "spaced_flag": "string",
    }
    table = spark.table("file_a_b_csv")
    assert dict(table.dtypes) == found and table.columns == list(columns)
    assert [r.whole for r in table.orderBy("whole").collect()] == [-2, 1, 3]
    assert [r.flag for r in table.collect()].count(None) == 1
    assert spark.table("file_header_only_csv").dtypes == [("x", "double"), ("y", "double")]
    assert spark.table("file_header_only_csv").count() == 0


def test_rejected_records_and_files(spark, tmp_path):
    files = {
        "good": 'a\tb\n1\t2\n1\t2\t3\n"x"y\t\n\n5', "collides": "a b\ta_b\n1\t2", "open header": '"a\tb\n1\t2', "unclosed": 'a\n"1\n2\n3',
        "quoted": '"Two\nlines"\t"(X)"\nv\tw',
    }
    lines = as_lines(files) + [("headless", 2, "1\t2")]
    report = by_column(jobs.load_typed_lines(spark, spark.createDataFrame(lines, SCHEMA), location=str(tmp_path)))
    assert report == {
        ("good", "a"): (1, "string", 3, 3), ("good", "b"): (2, "bigint", 3, 1), ("unclosed", "a"): (1, "double", 0, 0),
        ("quoted", "two\nlines"): (1, "string", 1, 1), ("quoted", "x"): (2, "string", 1, 1),
    }
    assert {tuple(r) for r in read_table(spark, "rejected_file_records", str(tmp_path)).collect()} == {
        ("good", 3, "too_many_fields"), ("collides", 1, "header_collision"), ("collides", 2, "header_collision"),
        ("open header", 1, "unclosed_quote"), ("unclosed", 2, "unclosed_quote"), ("headless", 2, "no_header"),
    }


def test_files_on_disk_and_no_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "some.csv").write_text('id;note\n1;"two\nlines"\n2;x\n', encoding="utf-8")
    report = by_column(jobs.load_typed_files(spark, str(tmp_path / "in"), ";", str(tmp_path / "out")))
    assert report == {("some.csv", "id"): (1, "bigint", 2, 2), ("some.csv", "note"): (2, "string", 2, 2)}
    assert jobs.load_typed_lines(spark, spark.createDataFrame([], SCHEMA), location=str(tmp_path / "none")).collect() == []


def test_many_files_need_no_more_jobs(spark, tmp_path):
    def jobs_of(count):
        files = {f"f{i}": f"a\tb\n{i}\tx" for i in range(count)}
        lines = spark.createDataFrame(as_lines(files), SCHEMA)
        spark.sparkContext.setJobGroup(f"{count} files", "")
        try:
            assert jobs.load_typed_lines(spark, lines, location=str(tmp_path / str(count))).count() == 2 * count
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [tuple(r) for r in spark.table(f"file_f{count - 1}").collect()] == [(count - 1, "x")]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{count} files"))

    assert jobs_of(12) < jobs_of(2) + 10
