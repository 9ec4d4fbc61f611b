"""Raw rows to the typed, append-only curated history.

Every field is trimmed and an empty field becomes null; values are parsed
strictly into the contract types; rows whose contract columns are all blank
are dropped. No deduplication and no joins: the history keeps every arrival,
so the step is a single narrow projection and filter that pipelines with the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts import DELTA_COLUMNS, EntityContract
from tallyhouse.functions.parse import clean_sql, parse_sql

LINEAGE = ["load_type", "load_date", "source_file"]


def curated_columns(contract: EntityContract) -> list[str]:
    """Column order of a curated history table."""
    return contract.names + [c for c, _ in DELTA_COLUMNS] + LINEAGE


def has_content(raw: DataFrame, contract: EntityContract) -> Column:
    """True when some contract column of a raw row is non-blank (the row is kept)."""
    present = [c for c in contract.names if c in raw.columns]
    return F.expr("coalesce(" + ", ".join(clean_sql(c) for c in present) + ") IS NOT NULL")


def cleaned_rows(raw: DataFrame, contract: EntityContract) -> DataFrame:
    """Trimmed strings of the rows that have any content, before typing."""
    text_columns = contract.names + [c for c, _ in DELTA_COLUMNS] + ["load_date"]
    cleaned = raw.selectExpr(
        *[
            (clean_sql(c) if c in raw.columns else "CAST(NULL AS STRING)") + f" AS `{c}`"
            for c in text_columns
        ],
        "load_type",
        "source_file",
    )
    return cleaned.where("coalesce(" + ", ".join(f"`{c}`" for c in contract.names) + ") IS NOT NULL")


def curate(raw: DataFrame, contract: EntityContract) -> DataFrame:
    """Type one entity's raw rows; one output row per kept raw row.

    Cleaning runs in its own projection so every parser reads an already
    trimmed column instead of repeating the trim. Expressions are passed as
    SQL text (see :func:`tallyhouse.functions.parse.parse_sql`).
    """
    return cleaned_rows(raw, contract).selectExpr(
        *[f"{parse_sql(name, t)} AS `{name}`" for name, t in contract.columns],
        "upper(`_delta_type`) AS `_delta_type`",
        "`_batch_id`",
        f"{parse_sql('_batch_date', 'timestamp')} AS `_batch_date`",
        "load_type",
        f"{parse_sql('load_date', 'date')} AS `load_date`",
        "source_file",
    )


def rejected_values(raw: DataFrame, contract: EntityContract) -> DataFrame:
    """Per stored day and typed column: values present, values that typing turns into null, and the smallest of those.

    One aggregate over one scan; each day's figures are then unfolded by column.
    """
    typed = [(c, t) for c, t in contract.columns if t != "string"]
    rows = cleaned_rows(raw, contract).selectExpr(
        f"{parse_sql('load_date', 'date')} AS day",
        *[f"`{c}`" for c, _ in typed],
        *[f"CASE WHEN {parse_sql(c, t)} IS NULL THEN `{c}` END AS `{c} rejected`" for c, t in typed],
    )
    figures = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(f"`{c}`").alias("values_present"),
            F.count(f"`{c} rejected`").alias("values_rejected"), F.min(f"`{c} rejected`").alias("example"),
        )
        for c, _ in typed
    ]
    share = F.col("values_rejected") / F.nullif("values_present", F.lit(0))
    return (
        rows.groupBy("day").agg(F.array(*figures).alias("figures"))
        .select(F.lit(contract.name).alias("entity_type"), F.col("day").alias("load_date"), F.inline("figures"))
        .select("entity_type", "load_date", "column_name", "values_present", "values_rejected", share.alias("rejected_share"), "example")
    )


def union_loads(full: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stack snapshot and change rows by name; change columns are null on snapshots."""
    return full.unionByName(deltas, allowMissingColumns=True)


def cull_delta_history(curated: DataFrame, cutoff: Column) -> DataFrame:
    """Keep snapshot rows and change rows loaded on or after ``cutoff``."""
    return curated.where((F.col("load_type") == "full") | (F.col("load_date") >= cutoff))


def erase_personal_data(history: DataFrame, erased: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``history`` with ``columns`` null on all rows whose ``key`` is in ``erased``."""
    marked = history.join(erased.select(key).distinct().withColumn("_erased", F.lit(True)), key, "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in history.columns])
