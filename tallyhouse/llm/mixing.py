"""Mixing sources to target weights by repeating documents.

Words are summed per source, the total is shared out by weight, and every
document is emitted a whole number of times plus, with the remaining
probability, once more. The draw is a hash of the document's id and a seed, so
reruns agree and no source needs sorting or sampling. Of a few seeds, each
source takes the one that brings it closest to its target, which matters where
a source has few or very uneven documents. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import small
from tallyhouse.session import checkpointed
from tallyhouse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEAT = 3.0
SEEDS = tuple(range(16))


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeat: float = MAX_REPEAT
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``max_repeat`` times the source's size; what is over goes to the
    other sources by weight. In order of the level (size per weight) at which
    a source is full, the full ones come first, so one running sum finds the
    common level of the rest. The table has one row per source.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    full = Window.orderBy("full_at", "place")
    earlier, onwards = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(named))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def copies(id_: Column, size: Column, target: Column, seed: Column) -> Column:
    """Times a document is emitted so that its source of ``size`` comes to ``target`` words."""
    rate = F.coalesce(target / F.nullif(size, F.lit(0)), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(seed, id_), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` as ``d`` beside those of ``sources`` as ``t``; a null source is one too."""
    return rows.alias("d").join(sources.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))


def mixing_rates(sized: DataFrame, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """``(source, source_size, target, seed)`` from rows of ``(doc_id, source, size)``.

    One pass sums what each source would take under every seed.
    """
    targets = small(checkpointed(source_targets(sized)))
    size, target = F.col("t.source_size"), F.col("t.target")
    taken = [F.sum(F.col("size") * copies(F.col("doc_id"), size, target, F.lit(s))) for s in seeds]
    missed = [F.struct(F.abs(t - F.first(target)).alias("by"), F.lit(s).alias("seed")) for t, s in zip(taken, seeds)]
    best = F.array_min(F.array(*missed))["seed"]
    chosen = _by_source(sized, targets).groupBy("t.source").agg(F.first(size).alias("source_size"), F.first(target).alias("target"), best.alias("seed"))
    return small(checkpointed(chosen))


def _sized(docs: DataFrame) -> DataFrame:
    return checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def _times() -> Column:
    return copies(F.col("d.doc_id"), F.col("t.source_size"), F.col("t.target"), F.col("t.seed"))


def mixing_plan(docs: DataFrame, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)`` for every row of ``docs``.

    Sources without a word have the target 0 and are not emitted. Rows that
    share an id share their draw.
    """
    sized = _sized(docs)
    return _by_source(sized, mixing_rates(sized, seeds)).select("doc_id", "size", "source_size", "target", _times().alias("copies"))


def mixed(docs: DataFrame, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """``docs`` with every row repeated or left out so that each source nears its target."""
    rates = mixing_rates(_sized(docs), seeds)
    return _by_source(docs, rates).select(F.explode(F.array_repeat(F.struct("d.*"), _times())).alias("row")).select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mixture takes of every document under ``root``."""
    plan = mixing_plan(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
