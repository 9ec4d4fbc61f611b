"""Resharding that evens out shard sizes and moves the fewest bytes.

The rows of every old shard fall into blocks by a hash. A minimum-cost flow
from old shard sizes to new capacities says how many bytes go from where to
where; keeping a byte in its shard is free, so as much as fits stays. Whole
blocks then realise the flow, and only shards that give or take a block are
written anew.

Only the sizes of the blocks reach the driver: at most ``shards * BLOCKS``
rows, whatever the data.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhouse.session import work_dir
from tallyhouse.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8

# Blocks of an old shard: a third of all data in one shard still splits to within 1% of a new one.
BLOCKS = 1024

# Bytes of text that go to one file of a shard.
FILE_BYTES = 64 << 20


def min_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Cheapest way to send every supply to the capacities: ``{(from, to): amount}``.

    Successive shortest paths. The graph has one node per old and per new
    shard, so it is tiny and independent of the data.
    """
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards can't hold all bytes")
    n, m = len(supply), len(capacity)
    left, room, flow = list(supply), list(capacity), defaultdict(int)
    while any(left):
        price = [0 if s else float("inf") for s in left] + [float("inf")] * m
        before = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if price[i] + cost[i][j] < price[n + j]:
                        price[n + j], before[n + j], changed = price[i] + cost[i][j], i, True
                    if flow[i, j] and price[n + j] - cost[i][j] < price[i]:
                        price[i], before[i], changed = price[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: price[n + j])
        path, node = [], n + end
        while before[node] >= 0:
            path.append((before[node], node))
            node = before[node]
        amount = min([left[node], room[end], *(flow[b, a - n] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                flow[a, b - n] += amount
            else:
                flow[b, a - n] -= amount
        left[node] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def transfers(blocks: pd.DataFrame, shards: int) -> pd.DataFrame:
    """New ``shard``, first ``slot`` and ``file`` of each block of ``(old, block, bytes, rows)``."""
    supply = [int(blocks.loc[blocks["old"] == i, "bytes"].sum()) for i in range(shards)]
    share, over = divmod(sum(supply), shards)
    capacity = [share + (i < over) for i in range(shards)]
    flow = min_cost_flow(supply, capacity, [[int(i != j) for j in range(shards)] for i in range(shards)])
    left: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), amount in flow.items():
        left[i][j] = amount
    blocks = blocks.sort_values(["bytes", "old", "block"], ascending=[False, True, True])
    chosen = []
    for old, size in zip(blocks["old"], blocks["bytes"]):
        shard = max(left[old], key=lambda j: (left[old][j], j == old, -j))
        left[old][shard] -= size
        chosen.append(shard)
    plan = blocks.assign(shard=chosen).sort_values(["shard", "old", "block"])
    grouped = plan.groupby("shard")
    return plan.assign(
        slot=grouped["rows"].cumsum() - plan["rows"],
        file=(grouped["bytes"].cumsum() - plan["bytes"]) // FILE_BYTES,
    )


def reshard(
    docs: DataFrame, old_shard: Column, folder: str, shards: int = SHARDS, blocks: int = BLOCKS
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, evened out by bytes and stored under ``folder``.

    ``old_shard`` is an int from 0 to ``shards - 1``. A row counts the UTF-8
    bytes of its text, none for a null, and ``ROW_BYTES``. Slots number a
    shard's rows from 0 without gaps. A shard that neither gives nor takes a
    block is not written: its rows come from ``docs``. Columns of ``docs``
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    sizes = (
        docs.select(old_shard.cast("int").alias("old"), block.alias("block"), size.alias("bytes"))
        .groupBy("old", "block")
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        .toPandas()
    )
    if sizes.empty:
        return docs.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    plan = transfers(sizes, shards)
    moved = plan[plan["old"] != plan["shard"]]
    affected = sorted({*moved["old"], *moved["shard"]})
    # At most shards * blocks rows, whatever the data.
    to = F.broadcast(spark.createDataFrame(plan[["old", "block", "shard", "slot", "file"]]))
    rows = docs.select(F.struct("*").alias("row"), old_shard.cast("int").alias("old"), block.alias("block")).join(to, ["old", "block"])
    position = Window.partitionBy("shard", "file", "old", "block").orderBy("row.doc_id")

    def placed(part: DataFrame) -> DataFrame:
        slot = F.col("slot") + F.row_number().over(position) - 1
        return part.select("row", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))

    stay, change = rows.where(~F.col("shard").isin(affected)), rows.where(F.col("shard").isin(affected))
    out = placed(stay)
    if affected:
        files = int(plan.groupby("shard")["file"].nunique().sum())
        width = max(files, int(spark.conf.get("spark.sql.shuffle.partitions")))
        placed(change.repartition(width, "shard", "file")).write.partitionBy("shard").parquet(folder)
        stored = spark.read.schema(out.schema).parquet(folder)
        out = stored if len(affected) == shards else out.unionByName(stored)
    return out.select("row.*", "shard", "slot")


def by_source(shards: int = SHARDS) -> Column:
    """The layout in which documents arrive: each source in one shard."""
    return F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot and checksum of every document, read back from the shards written."""
    out = reshard(read_table(spark, root, "documents"), by_source(), work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return out.select(
        "doc_id",
        (F.length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
