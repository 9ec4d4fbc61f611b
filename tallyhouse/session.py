"""Session settings and the shared work folder.

The library never creates its own session in production code; callers pass
one. ``recommended_conf`` lists the settings the jobs are designed for, and
``work_dir`` resolves the shared folder where jobs write tables and
checkpoints.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume: adaptive execution (runtime coalescing, skew-join
# splitting, runtime broadcast of small sides), UTC session time, strict CSV
# column handling so jagged rows are never hidden by column pruning, and no
# constraint propagation: the current-state operators project many fields of
# one packed struct, and inferring constraints over every alias of it grows
# exponentially with the column count. Python gets the texts of landed files in
# batches of a few MB: parsed into fields, they take many times their size.
RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this is a shared file system every executor can reach, and a
    missing setting is an error. Only a session that runs wholly on this
    machine gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running write jobs"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Cuts the lineage and survives a lost executor, which a cached table does not.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        root = checkpoint_root(df.sparkSession)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tallyhouse/{name}-{uuid.uuid4().hex[:12]}"
