"""Landed files on shared storage: listed, sampled and read by tasks.

Spark's own file sources skip empty files and names that begin with ``_`` or
``.``, and one unreadable file fails a whole read. Here every file is listed, a
gate reads no more than a file's first bytes, and a file that can't be read
gives a row with the error while the others go on. Large files are read in
ranges, so that many tasks share one.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.storage import open_storage, retried

HEAD_BYTES = 51_200
RANGE_BYTES = 64 << 20
BATCH_ROWS = 5_000

FOUND = "path string, filename string, size_bytes long, modified_at timestamp"
BAD_ENCODING = "not valid UTF-8"


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def list_files(spark: SparkSession, root: str, folder: str = "inbox") -> DataFrame:
    """Every file below ``root/folder``: ``file_id, path, filename, size_bytes, modified_at``.

    Files of the folder itself are listed on the driver, each of its subfolders
    by a task. The id hashes path, size and time, so a file that lands again
    under an old name counts as a new one. A missing folder has no files.
    """

    def rows(infos: list[fs.FileInfo], base: str) -> list[tuple]:
        return [(i.path[len(base) :].lstrip("/"), i.base_name, i.size, i.mtime) for i in infos if i.type == fs.FileType.File]

    def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_storage(root)
        for batch in batches:
            for name in batch["folder"]:
                infos = retried(lambda: filesystem.get_file_info(fs.FileSelector(f"{base}/{name}", recursive=True)))
                yield pd.DataFrame(rows(infos, base), columns=["path", "filename", "size_bytes", "modified_at"])

    filesystem, base = open_storage(root.rstrip("/"))
    top = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}", allow_not_found=True))
    folders = [(f"{folder}/{i.base_name}",) for i in top if i.type == fs.FileType.Directory]
    found = spark.createDataFrame(rows(top, base), FOUND)
    if folders:
        deeper = spark.createDataFrame(folders, "folder string").repartition(min(len(folders), _tasks(spark)))
        found = found.unionByName(deeper.mapInPandas(below, FOUND))
    return found.select(F.xxhash64("path", "size_bytes", "modified_at").alias("file_id"), "*")


def with_heads(files: DataFrame, root: str, max_bytes: int = HEAD_BYTES) -> DataFrame:
    """``files`` with ``head``, the first ``max_bytes`` of each; null for a file that can't be read."""

    def first(filesystem: fs.FileSystem, path: str) -> bytes | None:
        try:
            with retried(lambda: filesystem.open_input_file(path)) as file:
                return file.read(max_bytes)
        except OSError:
            return None

    @F.pandas_udf("binary")
    def head(paths: pd.Series) -> pd.Series:
        filesystem, base = open_storage(root.rstrip("/"))
        return pd.Series([first(filesystem, f"{base}/{p}") for p in paths], dtype=object)

    return files.repartition(_tasks(files.sparkSession)).withColumn("head", head("path"))


def _lines(file, start: int, stop: int) -> Iterator[bytes]:
    """The lines of an open file that begin in ``[start, stop)``, without their ends."""
    file.seek(max(0, start - 1))
    at = file.tell()
    if start:
        at += len(file.readline())
    while at < stop and (line := file.readline()):
        at += len(line)
        yield line.removesuffix(b"\n").removesuffix(b"\r")


def _fields(line: str) -> list[str]:
    if '"' not in line:
        return line.split(",") if line else []
    try:
        return next(csv.reader([line]), [])
    except csv.Error:
        return []


def read_records(files: DataFrame, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(source_file, fields, problem)``: one row per line after the header of each file.

    ``files`` has ``source_file`` (a path below ``root``) and ``size_bytes``.
    Fields are those of comma-separated text with double quotes and no line
    breaks inside them; a blank line has none. A ``problem`` stands in a row of
    its own, without fields: text that isn't UTF-8, or why a file can't be read.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("start")

    def read(filesystem: fs.FileSystem, path: str, start: int) -> Iterator[tuple[list[str] | None, str | None]]:
        whole = True
        with retried(lambda: filesystem.open_input_file(path)) as raw, io.BufferedReader(raw, 1 << 20) as file:
            for i, line in enumerate(_lines(file, start, start + range_bytes)):
                text = line.decode("utf-8", "replace")
                whole = whole and ("�" not in text or text.encode() == line)
                if start or i:
                    yield _fields(text), None
        if not whole:
            yield None, BAD_ENCODING

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        filesystem, base = open_storage(root.rstrip("/"))
        for batch in batches:
            for name, start in zip(batch["source_file"], batch["start"]):
                rows = read(filesystem, f"{base}/{name}", int(start))
                while True:
                    try:
                        part = list(islice(rows, BATCH_ROWS))
                    except OSError as error:
                        part = [(None, f"{type(error).__name__}: {error}")]
                    if not part:
                        break
                    yield pd.DataFrame({"source_file": name, "fields": [f for f, _ in part], "problem": [p for _, p in part]})

    ranges = files.select("source_file", starts).repartition(_tasks(files.sparkSession), "source_file", "start")
    return ranges.mapInPandas(run, "source_file string, fields array<string>, problem string")
