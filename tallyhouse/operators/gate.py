"""The file gate: classify landed files by name, sample their heads, check
size, encoding, emptiness, header and sample rows, and give one verdict per
file with every failed check in order.

The manifest (one row per file) is spread over executors. Name rules, size
bounds, byte sampling, line splitting, header comparison and row checks are
built-in expressions; only CSV record splitting and two message helpers run
as pandas UDFs on the few kilobytes sampled from each file. Contracts are an
eight-row table (four entities, full or delta), so joining them by broadcast
is bounded whatever the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts import DELTA_COLUMNS, ENTITIES
from tallyhouse.functions.csvtext import csv_records, list_text, utf8_error
from tallyhouse.functions.parse import WHITESPACE, clean, parse_date, parse_timestamp

SUPPORTED_ENTITIES = ["customers", "orders", "order_items", "products"]
MAX_SAMPLE_BYTES = 51_200
SAMPLE_LINES = 7
MIN_SIZE = 1
MAX_SIZE = 524_288_000
FULL_NAME = r"^([a-z_]+)_([0-9]{8})$"
DELTA_NAME = r"^batch_([0-9]+)_([a-z_]+)_delta$"
# Line boundaries of Python's str.splitlines.
LINE_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"
BOM_HEX = "EFBBBF"

MESSAGES = {
    "metadata_extraction": "Could not extract entity type from filename, or entity type is not supported",
    "file_existence": "File does not exist in bucket",
    "empty_file": "File is empty or contains only whitespace",
    "csv_parse_empty": "No rows found after CSV parsing",
}


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


# --- names -------------------------------------------------------------------

def classify(filename: Column, as_of: Column, entities: list[str] = SUPPORTED_ENTITIES) -> Column:
    """Struct of entity_type, load_type, batch_id, file_date parsed from a name."""
    name = F.lower(F.replace(filename, F.lit(".csv"), F.lit("")))
    is_full = name.rlike(FULL_NAME)
    is_delta = name.rlike(DELTA_NAME)
    ent = F.when(is_full, F.regexp_extract(name, FULL_NAME, 1)).when(is_delta, F.regexp_extract(name, DELTA_NAME, 2))
    ok = ent.isin(entities)
    seq = F.regexp_extract(name, DELTA_NAME, 1)
    batch = F.concat(F.lit("batch_"), F.lpad(seq, F.greatest(F.lit(3), F.length(seq)), "0"))
    return F.struct(
        F.when(ok, ent).alias("entity_type"),
        F.when(ok & is_full, F.lit("full")).when(ok, F.lit("delta")).alias("load_type"),
        F.when(ok & ~is_full, batch).alias("batch_id"),
        F.when(ok & is_full, F.regexp_extract(name, FULL_NAME, 2))
        .when(ok, F.date_format(as_of, "yyyyMMdd")).alias("file_date"),
    )


def classify_files(files: DataFrame, as_of: Column) -> DataFrame:
    c = classify(F.col("filename"), as_of)
    return files.select(
        "file_id", "filename",
        c.entity_type.alias("entity_type"), c.load_type.alias("load_type"),
        c.batch_id.alias("batch_id"), c.file_date.alias("file_date"),
        c.entity_type.isNotNull().alias("recognised"),
    )


# --- sampling ----------------------------------------------------------------

def head_bytes(head: Column, size: Column, max_bytes: int = MAX_SAMPLE_BYTES) -> Column:
    n = F.least(F.coalesce(size, F.lit(0)), F.lit(max_bytes)).cast("int")
    return F.when(n > 0, F.substring(head, F.lit(1), n)).otherwise(F.lit(b"").cast("binary"))


def split_lines(text: Column) -> Column:
    """``str.splitlines``: a trailing break ends the last line instead of starting one."""
    body = F.regexp_replace(text, f"(?:{LINE_BREAK})\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def sample_lines(head: Column, size: Column, max_bytes: int = MAX_SAMPLE_BYTES, lines: int = SAMPLE_LINES) -> Column:
    """The first ``lines`` lines of the head, decoded with U+FFFD for bad bytes."""
    text = F.make_valid_utf8(head_bytes(head, size, max_bytes).cast("string"))
    return F.slice(split_lines(text), 1, lines)


def with_sample(files: DataFrame, max_bytes: int = MAX_SAMPLE_BYTES, lines: int = SAMPLE_LINES) -> DataFrame:
    lines_col = sample_lines(F.col("head"), F.col("size_bytes"), max_bytes, lines)
    return files.withColumn("sample_lines", lines_col).withColumn("sample", F.array_join("sample_lines", "\n"))


def sample_file_heads(files: DataFrame, max_bytes: int = MAX_SAMPLE_BYTES, lines: int = SAMPLE_LINES) -> DataFrame:
    return with_sample(files, max_bytes, lines).select("file_id", "sample", "sample_lines")


# --- checks ------------------------------------------------------------------

def _check(cond: Column, name: str, message: Column) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("check"), message.alias("message")))


def size_check(size: Column, lo: int = MIN_SIZE, hi: int = MAX_SIZE) -> Column:
    return F.coalesce(
        _check(size < lo, "file_size_min", F.format_string("File too small: %d bytes < %d bytes", size, F.lit(lo))),
        _check(size > hi, "file_size_max", F.format_string("File too large: %d bytes > %d bytes", size, F.lit(hi))),
    )


def check_file_size(files: DataFrame, lo: int = MIN_SIZE, hi: int = MAX_SIZE) -> DataFrame:
    c = size_check(F.col("size_bytes"), lo, hi)
    return files.select("file_id", "size_bytes", c.check.alias("failed_check"), c.message.alias("message"))


def sampled_line_bytes(head: Column, size: Column, lines: int = SAMPLE_LINES) -> Column:
    """Raw bytes of the first ``lines`` lines (ending at LF, CRLF or CR) of the head.

    The bytes are viewed one character per byte (ISO-8859-1) so the line
    search is a plain regular expression over characters.
    """
    b = head_bytes(head, size)
    latin = F.decode(b, "ISO-8859-1")
    prefix = F.regexp_extract(latin, "^((?:[^\r\n]*+(?:\r\n|\n|\r)){%d})" % lines, 1)
    n = F.when(F.length(prefix) > 0, F.length(prefix)).otherwise(F.length(latin))
    return F.when(n > 0, F.substring(b, F.lit(1), n)).otherwise(F.lit(b"").cast("binary"))


def with_encoding(files: DataFrame) -> DataFrame:
    err = utf8_error(sampled_line_bytes(F.col("head"), F.col("size_bytes")))
    return (
        files.withColumn("_utf8_error", err)
        .withColumn("valid_utf8", F.col("_utf8_error").isNull())
        .withColumn("has_bom", F.coalesce(F.hex(F.substring(F.col("head"), 1, 3)) == BOM_HEX, F.lit(False)))
    )


def encoding_check(strict: bool) -> Column:
    bad = _check(
        ~F.col("valid_utf8"), "utf8_encoding",
        F.concat(F.lit("UTF-8 encoding validation failed: "), F.col("_utf8_error")),
    )
    if not strict:
        return bad
    return F.coalesce(bad, _check(F.col("has_bom"), "utf8_encoding", F.lit("UTF-8 encoding validation failed: file starts with a byte-order mark")))


def check_encoding(files: DataFrame, strict: bool = False) -> DataFrame:
    e = with_encoding(files)
    return e.select("file_id", "valid_utf8", "has_bom", encoding_check(strict).check.alias("failed_check"))


def non_empty_check(sample: Column) -> Column:
    t = _strip(sample)
    n = F.size(F.split(t, "\n"))
    return F.coalesce(
        _check(t == "", "empty_file", F.lit(MESSAGES["empty_file"])),
        _check(n < 2, "insufficient_data", F.format_string("File has only %d line(s), need at least 2 (header + data)", n)),
    )


def check_non_empty(files: DataFrame) -> DataFrame:
    c = non_empty_check(F.col("sample"))
    return with_sample(files).select("file_id", c.check.alias("failed_check"), c.message.alias("message"))


def contract_table(spark: SparkSession) -> DataFrame:
    """Expected header per (entity, load type): eight rows."""
    rows = []
    for name, contract in ENTITIES.items():
        for load_type in ("full", "delta"):
            cols = contract.header(load_type)
            types = {**contract.types, **dict(DELTA_COLUMNS)}
            dated = [(i, types[c]) for i, c in enumerate(cols) if types[c] in ("date", "timestamp")]
            rows.append((name, load_type, cols, repr(cols), dated))
    schema = (
        "c_entity string, c_load string, expected array<string>, expected_text string, "
        "date_columns array<struct<pos:int,type:string>>"
    )
    return spark.createDataFrame(rows, schema)


def with_records(files: DataFrame) -> DataFrame:
    """Adds CSV records of the sample, the stripped header and its width."""
    parsed = files.withColumn("_parsed", csv_records(F.col("sample")))
    return (
        parsed.withColumn("records", F.col("_parsed.records"))
        .withColumn("csv_error", F.col("_parsed.error"))
        .withColumn("header", F.transform(F.coalesce(F.try_element_at(F.col("records"), F.lit(1)), F.array().cast("array<string>")), _strip))
        .drop("_parsed")
    )


def with_contract(files: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Attach the expected header; ``contracts`` defaults to ``contract_table``."""
    contracts = F.broadcast(contracts if contracts is not None else contract_table(files.sparkSession))
    cond = (files["entity_type"] == contracts["c_entity"]) & (files["load_type"] == contracts["c_load"])
    return files.join(contracts, cond, "left").drop("c_entity", "c_load")


def header_checks() -> Column:
    expected, header = F.col("expected"), F.col("header")
    n, m = F.size(expected), F.size(header)
    return F.filter(
        F.array(
            _check(n != m, "column_count", F.format_string("Expected %d columns, found %d", n, m)),
            _check(
                ~(header == expected), "column_schema",
                F.concat(F.lit("Expected columns "), F.col("expected_text"), F.lit(", found "), list_text(header)),
            ),
        ),
        lambda x: x.isNotNull(),
    )


def row_issues() -> Column:
    n = F.size(F.col("header"))
    data = F.filter(F.coalesce(F.col("records"), F.array().cast("array<array<string>>")), lambda r, i: i > 0)

    def issues(row, i):
        return F.array(
            F.when(F.size(row) != n, F.format_string("Row %d: Expected %d values, found %d", i + 1, n, F.size(row))),
            F.when(F.forall(row, lambda c: _strip(c) == ""), F.format_string("Row %d: All columns empty", i + 1)),
        )

    return F.filter(F.flatten(F.transform(data, issues)), lambda x: x.isNotNull())


def rows_check() -> Column:
    issues = F.col("issues")
    return F.coalesce(
        _check(F.col("csv_error").isNotNull(), "csv_format", F.concat(F.lit("CSV parsing error: "), F.col("csv_error"))),
        _check(F.size(issues) > 0, "data_format", F.concat(F.lit("Data format issues: "), F.array_join(issues, "; "))),
    )


def delimiter_columns(first_line: Column) -> list[Column]:
    def count(ch):
        return (F.length(first_line) - F.length(F.replace(first_line, F.lit(ch), F.lit("")))).cast("int")

    counts = {"comma": count(","), "tab": count("\t"), "pipe": count("|"), "semicolon": count(";")}
    best = F.greatest(*counts.values())
    delim = (
        F.when(counts["comma"] == best, "comma").when(counts["tab"] == best, "tab")
        .when(counts["pipe"] == best, "pipe").otherwise("semicolon")
    )
    return [c.alias(f"{k}_count") for k, c in counts.items()] + [delim.alias("delimiter")]


def delimiter_check() -> Column:
    return _check(
        F.col("delimiter") != "comma", "delimiter",
        F.format_string("Header is delimited by %s, expected comma", F.col("delimiter")),
    )


def date_sample(files: DataFrame, rows: int = 10) -> DataFrame:
    """Date and timestamp values of the first data rows that do not parse.

    One row per file: values checked, bad values and the first bad value in
    row-then-column order.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("head"), F.lit(b"").cast("binary")).cast("string"))
    parsed = files.withColumn("_all", csv_records(text).records)
    cells = (
        parsed.select(
            "file_id",
            F.posexplode(F.slice(F.coalesce(F.col("_all"), F.array().cast("array<array<string>>")), 2, rows)).alias("_r", "_row"),
            "date_columns",
        )
        .select("file_id", "_r", "_row", F.explode("date_columns").alias("_dc"))
        .select(
            "file_id",
            "_r",
            F.col("_dc.pos").alias("_c"),
            F.col("_dc.type").alias("_type"),
            F.try_element_at(F.col("_row"), F.col("_dc.pos") + 1).alias("_raw"),
        )
        .withColumn("_v", clean(F.col("_raw")))
        .where(F.col("_v").isNotNull())
    )
    ok = F.when(F.col("_type") == "date", parse_date(F.col("_v"))).otherwise(
        parse_timestamp(F.col("_v")).cast("string")
    ).isNotNull()
    agg = cells.withColumn("_bad", ~ok).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("values_checked"),
        F.count_if("_bad").alias("bad_values"),
        F.min(F.when(F.col("_bad"), F.struct("_r", "_c", "_raw"))).alias("_first"),
    )
    out = files.select("file_id").join(agg, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce("values_checked", F.lit(0)).alias("values_checked"),
        F.coalesce("bad_values", F.lit(0)).alias("bad_values"),
        F.col("_first._raw").alias("first_bad"),
        F.when(F.coalesce("bad_values", F.lit(0)) > 0, F.lit("date_format")).alias("failed_check"),
    )


# --- the verdict ---------------------------------------------------------------

def validate_manifest(manifest: DataFrame, as_of: Column, strict: bool = False, contracts: DataFrame | None = None) -> DataFrame:
    """All checks for every manifest row (file_id, path, filename, size_bytes,
    head, announced_only); adds the classification, ``checks`` (ordered
    array of check/message structs), ``passed`` and ``file_size_bytes``."""
    c = classify(F.col("filename"), as_of)
    base = manifest.select(
        "*",
        c.entity_type.alias("entity_type"), c.load_type.alias("load_type"),
        c.batch_id.alias("batch_id"), c.file_date.alias("file_date"),
    )
    base = with_contract(with_records(with_encoding(with_sample(base))), contracts)
    base = base.withColumn("issues", row_issues())
    recognised = F.col("entity_type").isNotNull()
    announced = F.coalesce(F.col("announced_only"), F.lit(False))
    content = F.concat(
        F.array(size_check(F.col("size_bytes")), encoding_check(strict), non_empty_check(F.col("sample"))),
        F.when(
            F.col("sample") == "",
            F.array(_check(F.lit(True), "csv_parse_empty", F.lit(MESSAGES["csv_parse_empty"]))),
        ).otherwise(F.concat(header_checks(), F.array(rows_check()))),
    )
    if strict:
        base = base.select("*", *delimiter_columns(F.try_element_at(F.col("sample_lines"), F.lit(1))))
        dates = date_sample(base.where(recognised & ~announced)).select(
            "file_id", F.col("failed_check").alias("_date_check"), F.col("first_bad").alias("_first_bad")
        )
        base = base.join(dates, "file_id", "left")
        content = F.concat(
            content,
            F.array(
                delimiter_check(),
                _check(
                    F.col("_date_check").isNotNull() & (F.size(header_checks()) == 0), "date_format",
                    F.concat(F.lit("Unparseable date value: "), F.col("_first_bad")),
                ),
            ),
        )
    checks = (
        F.when(~recognised, F.array(_check(F.lit(True), "metadata_extraction", F.lit(MESSAGES["metadata_extraction"]))))
        .when(announced, F.array(_check(F.lit(True), "file_existence", F.lit(MESSAGES["file_existence"]))))
        .otherwise(content)
    )
    stopped = ~recognised | announced
    return (
        base.withColumn("checks", F.filter(checks, lambda x: x.isNotNull()))
        .withColumn("failed_checks", F.transform("checks", lambda x: x.check))
        .withColumn("messages", F.map_from_entries("checks"))
        .withColumn("passed", F.size("checks") == 0)
        .withColumn("file_size_bytes", F.when(~stopped, F.col("size_bytes")))
    )


def expected_and_found(failed_check: Column) -> tuple[Column, Column]:
    """What a failed check of ``validate_manifest`` wanted and what the file has; null for checks without such values."""
    header = failed_check.isin("column_count", "column_schema")
    lines = F.size(F.split(_strip(F.col("sample")), "\n")).cast("string")
    expected = (
        F.when(header, F.array_join("expected", ", "))
        .when(failed_check == "file_size_min", F.lit(str(MIN_SIZE)))
        .when(failed_check == "file_size_max", F.lit(str(MAX_SIZE)))
        .when(failed_check == "insufficient_data", F.lit("2"))
    )
    found = (
        F.when(header, F.array_join("header", ", "))
        .when(failed_check.isin("file_size_min", "file_size_max"), F.col("size_bytes").cast("string"))
        .when(failed_check == "insufficient_data", lines)
    )
    return expected, found


def diff_schema(checked: DataFrame) -> DataFrame:
    """Header drift against the contract for recognised files with a sample."""
    expected, actual = F.col("expected"), F.col("header")
    missing = F.filter(expected, lambda x: ~F.array_contains(actual, x))
    unexpected = F.filter(actual, lambda x: ~F.array_contains(expected, x))
    same = actual == expected
    drift = (
        F.when(same, F.lit(None).cast("string"))
        .when((F.size(missing) > 0) & (F.size(unexpected) > 0), "column_name_mismatch")
        .when(F.size(missing) > 0, "missing_column")
        .when(F.size(unexpected) > 0, "unexpected_column")
        .otherwise("column_name_mismatch")
    )
    return checked.select(
        "file_id", drift.alias("drift"), missing.alias("missing"), unexpected.alias("unexpected"),
        expected.alias("expected_columns"), actual.alias("actual_columns"),
    )
