"""Near-duplicate documents by SimHash, with an exact all-pairs comparison in tiles.

Every text gets a 64-bit fingerprint: the majority of each bit over the hashes
of its word shingles. Two fingerprints are linked if they differ in at most
``radius`` bits. Distinct fingerprints are laid into tiles by the population
counts of their four 16-bit parts. The counts of two fingerprints differ by no
more than their bits do, so a pair of tiles whose counts differ by more than
the radius is skipped and no link is lost; the tiles that remain are compared
in full with exclusive-or and bit counts.

Work: the comparison is quadratic in the number of distinct fingerprints, with
a factor of about 0.02; copies of a text cost nothing, as they share one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import LOWER, encoded, small, word_starts
from tallyhouse.llm.components import connected_components
from tallyhouse.session import checkpointed
from tallyhouse.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

# Fingerprints in one block of a tile; two blocks make at most a million comparisons at once.
BLOCK_ROWS = 1024

# Blocks of a tile that share a join key. More blocks take more keys, so a full tile isn't compared by one task.
LANE_BLOCKS = 32

# Shingles whose bits are unpacked at once, which bounds memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16

PARTS = 4
PART_BITS = 64 // PARTS


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a UTF-8 text; 0 if it has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = word_starts(words)
    width = min(shingle_words, len(words))
    first = starts[: len(words) - width + 1]
    last = starts[width:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), SHINGLES_AT_ONCE):
        cut = slice(at, at + SHINGLES_AT_ONCE)
        spans = zip(first[cut].tolist(), last[cut].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def with_fingerprints(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, also: tuple[Column, ...] = ()
) -> DataFrame:
    """``(id, bits)`` and the columns of ``also``: the fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash(t, shingle_words) for t in encoded(texts)), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), bits(F.col(text_col)).alias("bits"), *also)


def _tile(bits: str) -> str:
    """SQL: the population counts of the parts as digits to base 32, with room for a step of 3."""
    mask = (1 << PART_BITS) - 1
    digits = [
        f"(bit_count(shiftrightunsigned({bits}, {PART_BITS * k}) & {mask}L) + 3) * {32**k}L" for k in range(PARTS)
    ]
    return " + ".join(digits)


def _steps(radius: int) -> list[int]:
    """Differences between the tiles that may hold a link, one of each opposite pair."""
    moves = itertools.product(range(-radius, radius + 1), repeat=PARTS)
    codes = (sum(d * 32**k for k, d in enumerate(m)) for m in moves if sum(map(abs, m)) <= radius)
    return sorted(c for c in codes if c >= 0)


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the pairs ``a[i], b[i]`` connect."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each row."""
    for batch in batches:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        sides = []
        for column in batch.columns:
            sides.append((column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()))
        (at_a, bits_a), (at_b, bits_b) = sides
        for row in range(batch.num_rows):
            a, b = bits_a[at_a[row] : at_a[row + 1]], bits_b[at_b[row] : at_b[row + 1]]
            near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius
            if near.any():
                i, j = near.nonzero()
                found.append(_spanning_links(a[i], b[j]))
        one, two = (np.concatenate(x) for x in zip(*found))
        yield pa.record_batch({"a": one, "b": two})


def links_within(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints that differ in at most ``radius`` bits.

    ``prints`` has distinct ``bits``. Of the links inside one pair of blocks
    only a spanning forest is returned, so a dense group makes no flood of pairs.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the tiles are laid out for a radius of 0 to 3 bits")
    tiled = prints.withColumn("tile", F.expr(_tile("bits")))
    # At most 17^4 = 83,521 tiles exist whatever the data, so their sizes may be broadcast.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    blocks = checkpointed(
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.expr("pmod(xxhash64(bits), parts)").alias("part"))
        .agg(F.collect_list("bits").alias("rows"))
        .withColumn("lane", F.floor(F.col("part") / LANE_BLOCKS))
    )
    lanes = sizes.select("tile", F.explode(F.sequence(F.lit(0), F.floor((F.col("parts") - 1) / LANE_BLOCKS))).alias("lane"))
    steps = F.array(*(F.lit(s).cast("long") for s in _steps(radius)))
    one = blocks.select(
        F.col("tile").alias("own"), F.col("part").alias("own_part"), F.col("rows").alias("one"), F.explode(steps).alias("step")
    ).withColumn("tile", F.col("own") + F.col("step"))
    # A block goes to each lane of the tiles near its own; tiles without rows take none.
    pairs = one.join(F.broadcast(lanes), "tile").join(blocks.withColumnRenamed("rows", "two"), ["tile", "lane"]).where(
        (F.col("step") > 0) | (F.col("own_part") <= F.col("part"))
    )
    return pairs.select("one", "two").mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def with_components(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows of ``(id, bits, ...)`` with ``component``, a name of their group, and ``component_id``, its smallest id.

    Groups are joined by fingerprint alone, so rows that share an id don't link their texts.
    """
    distinct = checkpointed(prints.groupBy("bits").agg(F.min("id").alias("least")))
    joined = connected_components(links_within(distinct, radius))
    named = checkpointed(
        distinct.join(joined.withColumnRenamed("node", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    )
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.select("bits", "component").join(groups, "component"), "bits")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that can be reached over links, the
    document's own included. A null or wordless text has fingerprint zero and
    is linked like any other; repeated rows give repeated results; a row
    without an id gets the component of its fingerprint.
    """
    prints = checkpointed(with_fingerprints(docs, id_col, text_col, shingle_words))
    return with_components(prints, radius).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``root``."""
    return near_duplicates(read_table(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without near copies: of each group one row stays, that with the smallest id.

    Rows are told apart by id and text. Of rows that share both, one stays; a
    row without an id only stays where its group has no id at all.
    """
    copy = F.xxhash64("text").alias("copy")
    prints = checkpointed(with_fingerprints(docs, "doc_id", "text", also=(copy,)))
    rows = with_components(prints).groupBy("component", "id", "copy").agg(F.count("*").alias("n"))
    rows = checkpointed(rows.withColumn("place", F.struct(F.col("id").isNull(), "id", "copy")))
    first = rows.groupBy("component").agg(F.min("place").alias("first"))
    marked = checkpointed(rows.join(first, "component").select("id", "copy", "n", (F.col("place") == F.col("first")).alias("stays")))

    def matching(part: DataFrame, how: str) -> DataFrame:
        same = F.col("d.doc_id").eqNullSafe(F.col("r.id")) & (F.xxhash64("d.text") == F.col("r.copy"))
        return docs.alias("d").join(small(part.select("id", "copy")).alias("r"), same, how)

    repeated = marked.where("stays AND n > 1")
    if repeated.isEmpty():
        return matching(marked.where("NOT stays"), "left_anti")
    once = matching(marked.where("NOT stays OR n > 1"), "left_anti")
    return once.unionByName(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
