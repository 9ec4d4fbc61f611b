"""File moves on a local store: no content may be lost, whatever happened before."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyarrow import fs
from tallyhouse.plans.store import Store
from tallyhouse.sources.storage import place_file, retried, storage_uri


@pytest.mark.parametrize("path, uri", [
    ("/data/x", "file:///data/x"), ("file:/data/x", "file:///data/x"), ("file:///data/x", "file:///data/x"),
    ("s3a://bucket/x", "s3://bucket/x"), ("s3://bucket/x", "s3://bucket/x"), ("hdfs://name:8020/x", "hdfs://name:8020/x"),
    ("relative/a:b", "file://relative/a:b"),
])
def test_paths_as_spark_takes_them(path, uri):
    assert storage_uri(path) == uri


def test_transient_errors_are_retried():
    left = [OSError("busy"), OSError("busy")]

    def action():
        if left:
            raise left.pop()
        return "done"

    assert retried(action, wait_s=0) == "done"
    with pytest.raises(FileNotFoundError):
        retried(lambda: (_ for _ in ()).throw(FileNotFoundError("gone")), wait_s=60)
    with pytest.raises(OSError):
        retried(lambda: (_ for _ in ()).throw(OSError("busy")), retries=2, wait_s=0)


def test_placing_one_file(tmp_path):
    local, a, b = fs.LocalFileSystem(), tmp_path / "a", tmp_path / "sub" / "b"
    a.write_bytes(b"content")
    assert place_file(local, str(a), str(a), True) is None and a.read_bytes() == b"content"
    assert place_file(local, str(a), str(b), False) is None and a.exists() and b.read_bytes() == b"content"
    assert place_file(local, str(a), str(b), True) is None and not a.exists()
    assert place_file(local, str(a), str(b), True) is None  # moved by an earlier try
    a.write_bytes(b"changed")
    assert "different file" in place_file(local, str(a), str(b), True)
    assert a.read_bytes() == b"changed" and b.read_bytes() == b"content"
    assert "not exist" in place_file(local, str(tmp_path / "none"), str(tmp_path / "new"), True)


def test_two_movers_of_one_destination_keep_both_contents(tmp_path):
    local = fs.LocalFileSystem()
    for turn in range(20):
        bodies = [bytes([i]) * 3_000_000 for i in range(2)]
        sources = [tmp_path / f"{turn}-{i}" for i in range(2)]
        for source, body in zip(sources, bodies):
            source.write_bytes(body)
        target = tmp_path / "out" / str(turn)
        with ThreadPoolExecutor(2) as pool:
            errors = list(pool.map(lambda s: place_file(local, str(s), str(target), True), sources))
        assert sorted(e is None for e in errors) == [False, True]
        lost = errors.index(None)
        assert target.read_bytes() == bodies[lost] and not sources[lost].exists()
        assert sources[1 - lost].read_bytes() == bodies[1 - lost]
    assert len(list((tmp_path / "out").iterdir())) == 20


def test_log_rows_are_appended_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for ids, want in (([1, 2], 2), ([2, 1], 2), ([2, 3], 3)):
        assert store.append_once(spark.createDataFrame([(i, "x") for i in ids], "op_id long, note string"), "log", "op_id").count() == want
