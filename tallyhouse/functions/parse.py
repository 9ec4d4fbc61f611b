"""Strict parsing of raw CSV text into contract types.

Raw values arrive as strings with padding, mixed spellings and junk. Each
parser accepts exactly one documented spelling and turns anything else into
null, so a bad value never fails the row. All parsers are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space characters (the set Python's str.isspace accepts).
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_BIGINT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
# The Z suffix is read as a zero offset, so results do not depend on the
# session time zone.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
_MICROS_PER_DAY = 86_400_000_000


def clean(c: Column) -> Column:
    """Trim white space; an empty result becomes null."""
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def parse_bigint(s: Column) -> Column:
    return F.when(s.rlike(_BIGINT), s.try_cast("bigint"))


def parse_double(s: Column) -> Column:
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_boolean(s: Column) -> Column:
    low = F.lower(s)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_timestamp(s: Column) -> Column:
    """ISO instant ``yyyy-MM-ddTHH:mm:ssZ``, or a bare date at 00:00 UTC."""
    fmt = F.lit(_TIMESTAMP_FORMAT)
    return (
        F.when(s.rlike(_ISO_TIMESTAMP), F.try_to_timestamp(s, fmt))
        .when(s.rlike(_ISO_DATE), F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), fmt))
    )


def parse_date(s: Column) -> Column:
    """``yyyy-MM-dd``, or the calendar date of a valid ISO instant."""
    head = F.substring(s, 1, 10)
    return (
        F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(
            s.rlike(_ISO_TIMESTAMP) & F.try_to_timestamp(s, F.lit(_TIMESTAMP_FORMAT)).isNotNull(),
            F.try_to_date(head, "yyyy-MM-dd"),
        )
    )


PARSERS = {
    "string": lambda s: s,
    "bigint": parse_bigint,
    "double": parse_double,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp": parse_timestamp,
}


def parse_as(s: Column, type_name: str) -> Column:
    """Parse an already cleaned string column as a contract type."""
    return PARSERS[type_name](s).cast(type_name)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(_MICROS_PER_DAY))


def utc_timestamp_literal(text: str) -> Column:
    """An instant written as ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    if len(text) == 10:
        text = text + "T00:00:00"
    return F.to_timestamp(F.lit(text + "Z"), _TIMESTAMP_FORMAT)


def date_literal(text: str) -> Column:
    return F.to_date(F.lit(text), "yyyy-MM-dd")


# The same rules as SQL text. Curation builds hundreds of expressions per
# table; handing them to Spark as text in one ``selectExpr`` call keeps plan
# construction on the JVM instead of one Python round trip per function.

def _sql_string(text: str) -> str:
    return "'" + "".join(c if c.isalnum() or c in "_-:." else "\\u%04x" % ord(c) for c in text) + "'"


_SQL_WHITESPACE = _sql_string(WHITESPACE)
_SQL_TS_FORMAT = '"' + _TIMESTAMP_FORMAT + '"'


def clean_sql(name: str) -> str:
    return f"nullif(btrim(CAST(`{name}` AS STRING), {_SQL_WHITESPACE}), '')"


def parse_sql(name: str, type_name: str) -> str:
    """SQL text parsing an already cleaned string column as a contract type."""
    c = f"`{name}`"
    if type_name == "bigint":
        expr = f"CASE WHEN {c} RLIKE '{_BIGINT}' THEN try_cast({c} AS BIGINT) END"
    elif type_name == "double":
        expr = f"CASE WHEN {c} RLIKE '{_DECIMAL}' THEN try_cast({c} AS DOUBLE) END"
    elif type_name == "boolean":
        expr = f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    elif type_name == "timestamp":
        expr = (
            f"CASE WHEN {c} RLIKE '{_ISO_TIMESTAMP}' THEN try_to_timestamp({c}, {_SQL_TS_FORMAT}) "
            f"WHEN {c} RLIKE '{_ISO_DATE}' THEN try_to_timestamp(concat({c}, 'T00:00:00Z'), {_SQL_TS_FORMAT}) END"
        )
    elif type_name == "date":
        expr = (
            f"CASE WHEN {c} RLIKE '{_ISO_DATE}' THEN try_to_date({c}, 'yyyy-MM-dd') "
            f"WHEN {c} RLIKE '{_ISO_TIMESTAMP}' AND try_to_timestamp({c}, {_SQL_TS_FORMAT}) IS NOT NULL "
            f"THEN try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') END"
        )
    else:
        expr = c
    return f"CAST({expr} AS {type_name.upper()})"
