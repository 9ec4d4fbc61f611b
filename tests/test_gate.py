"""File gate cases on small hand-made files (names, sizes and bodies are
made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.contracts import ORDER_ITEMS
from tallyhouse.operators import gate

HEADER = ORDER_ITEMS.names
LINES = [
    ["I-1", "O-9", "P-4", "2", "3.50", "0", "7.00", "false", "", ""],
    ["I-2", "O-9", "P-7", "1", "12.00", "0.5", "11.50", "true", "too small", "2025-11-02"],
    ["I-3", "O-8", "P-4", "5", "3.50", "0", "17.50", "false", "", ""],
]
LIMIT = 500 * 1024 * 1024


def csv(*rows: list[str] | str) -> bytes:
    return "".join((row if isinstance(row, str) else ",".join(row)) + "\n" for row in rows).encode()


WHOLE = csv(HEADER, *LINES)


def verdict(spark, body: bytes, name="order_items_20260107.csv", size=None, contracts=None, strict=False):
    manifest = spark.createDataFrame(
        [(7, f"inbox/{name}", name, len(body) if size is None else size, bytearray(body), False)],
        "file_id bigint, path string, filename string, size_bytes bigint, head binary, announced_only boolean",
    )
    checked = gate.validate_manifest(manifest, F.to_date(F.lit("2026-01-12")), strict, contracts)
    return checked.select("failed_checks", "messages", "passed").first()


@pytest.mark.parametrize("body, size, checks", [
    (WHOLE, None, []),
    (WHOLE, LIMIT, []),
    (WHOLE, LIMIT + 1, ["file_size_max"]),
    (b"", None, ["file_size_min", "empty_file", "csv_parse_empty"]),
    # A blank sample is still parsed, so the header and row checks fire too.
    (b"\n \n", None, ["empty_file", "column_count", "column_schema", "data_format"]),
    (csv(HEADER), None, ["insufficient_data"]),
    (csv(HEADER[::-1], *LINES), None, ["column_schema"]),
    (csv(HEADER[:-1], *(r[:-1] for r in LINES)), None, ["column_count", "column_schema"]),
    (b"\xef\xbb\xbf" + WHOLE, None, ["column_schema"]),
    (csv(HEADER, LINES[0][:4], LINES[1] + ["more"]), None, ["data_format"]),
    (csv(HEADER, LINES[0], [""] * 10), None, ["data_format"]),
    (csv(HEADER, ",".join(LINES[1]).replace("too small", '"small, and ""tight"""')), None, []),
    (csv(HEADER, ",".join(LINES[1]).replace("too small", '"never closed')), None, ["data_format"]),
    # Only the first rows are looked at.
    (csv(HEADER, *LINES, *LINES, ["short"]), None, []),
    (WHOLE.replace(b"too small", "zu groß".encode("latin-1")), None, ["utf8_encoding"]),
    (WHOLE.replace(b"too small", "zu groß 大".encode()), None, []),
])
def test_checks_that_fail(spark, body, size, checks):
    assert verdict(spark, body, size=size).failed_checks == checks


def test_messages_name_each_row_and_both_headers(spark):
    issues = verdict(spark, csv(HEADER, LINES[0][:4], "", LINES[1] + ["more"])).messages["data_format"]
    assert issues == (
        "Data format issues: Row 1: Expected 10 values, found 4; Row 2: Expected 10 values, found 0; "
        "Row 2: All columns empty; Row 3: Expected 10 values, found 11"
    )
    missing = verdict(spark, csv(HEADER[:-1], LINES[0][:-1])).messages
    assert missing["column_count"] == "Expected 10 columns, found 9"
    assert missing["column_schema"] == f"Expected columns {HEADER}, found {HEADER[:-1]}"


def test_unrecognised_names_stop_early(spark):
    v = verdict(spark, WHOLE, name="stocktake.csv", size=LIMIT + 1)
    assert v.failed_checks == ["metadata_extraction"]


@pytest.mark.parametrize("name,expected", [
    ("products_20260107.csv", ("products", "full", None, "20260107")),
    ("batch_07_order_items_delta.csv", ("order_items", "delta", "batch_007", "20260112")),
    ("batch_4321_products_delta.csv", ("products", "delta", "batch_4321", "20260112")),
    ("CUSTOMERS_20260230", ("customers", "full", None, "20260230")),
    ("products_20260107.CSV", (None, None, None, None)),
    ("stocktake.csv", (None, None, None, None)),
    ("suppliers_20260107.csv", (None, None, None, None)),
    ("products_delta_20260107.csv", (None, None, None, None)),
])
def test_classify_names(spark, name, expected):
    df = spark.createDataFrame([(1, name)], "file_id bigint, filename string")
    r = gate.classify_files(df, F.to_date(F.lit("2026-01-12"))).first()
    assert (r.entity_type, r.load_type, r.batch_id, r.file_date) == expected


def test_sample_splits_lines_like_splitlines(spark):
    body = b"a,b\r\nc,d\re\x0bf\n\n" + b"x\n" * 10
    df = spark.createDataFrame([(1, len(body), bytearray(body))], "file_id bigint, size_bytes bigint, head binary")
    r = gate.sample_file_heads(df).first()
    assert r.sample_lines == ["a,b", "c,d", "e", "f", "", "x", "x"]


def test_delimiter_counts_and_ties(spark):
    lines = [("a,b\tc",), ("a|b|c",), ("a;b,c;d",), ("abc",), ("a\tb,c",)]
    df = spark.createDataFrame(lines, "line string")
    got = [r.delimiter for r in df.select(*gate.delimiter_columns(F.col("line"))).collect()]
    assert got == ["comma", "pipe", "semicolon", "comma", "comma"]


def test_schema_drift_labels(spark):
    rows = [
        (1, ["a", "b", "c"], ["a", "b", "c"]),
        (2, ["a", "b", "c"], ["a", "b"]),
        (3, ["a", "b", "c"], ["a", "b", "c", "d"]),
        (4, ["a", "b", "c"], ["a", "x", "c"]),
        (5, ["a", "b", "c"], ["b", "a", "c"]),
    ]
    df = spark.createDataFrame(rows, "file_id long, expected array<string>, header array<string>")
    got = {r.file_id: (r.drift, r.missing, r.unexpected) for r in gate.diff_schema(df).collect()}
    assert got == {
        1: (None, [], []),
        2: ("missing_column", ["c"], []),
        3: ("unexpected_column", [], ["d"]),
        4: ("column_name_mismatch", ["b"], ["x"]),
        5: ("column_name_mismatch", [], []),
    }
