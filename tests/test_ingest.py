"""Dropped files from the gate to curated rows."""

from __future__ import annotations

import datetime as dt

from tallyhouse.contracts import ORDER_ITEMS
from tallyhouse.plans.ingest import ingest_files, ingest_folder
from tallyhouse.plans.store import Store

HEADER = ",".join(ORDER_ITEMS.names)
# Made-up lines: six good ones, then those that the gate's sample does not reach.
GOOD = "".join(f'{i},o{i},"p, {i}",1,2.0,0,2.0,false,,\n' for i in range(6))
LATER = "7,o7,p7\n\n,,,many,,,,,,\n8,o8,p8,x,,,,,,\n"


def test_later_bad_lines_are_rejected_and_nothing_loads_twice(spark, tmp_path):
    files = {1: ("a/order_items_20260105.csv", HEADER + "\n" + GOOD + LATER), 2: ("b/order_items_20260105.csv", HEADER + "\n" + GOOD), 3: ("a/notes.txt", "hello\n")}
    for path, body in files.values():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(body)
    listing = spark.createDataFrame(
        [(i, p, p[2:], len(b), bytearray(b.encode()), dt.datetime(2026, 1, 5, i)) for i, (p, b) in files.items()],
        "file_id long, path string, filename string, size_bytes long, head binary, modified_at timestamp",
    )
    store = Store(spark, str(tmp_path))
    for run in ("first", "second"):
        got = {r.file_id: (r.status, r.rows_loaded, r.rows_rejected) for r in ingest_files(listing, store, run, "2026-01-12").collect()}
        assert got == {1: ("loaded", 7, 3), 2: ("already_stored", 0, 0), 3: ("quarantined", 0, 0)}
        rows = store.curated(ORDER_ITEMS).collect()
        assert sorted(r.order_item_id for r in rows) == ["0", "1", "2", "3", "4", "5", "8"]
        assert {r.load_date for r in rows} == {dt.date(2026, 1, 5)}
    assert (tmp_path / "b/order_items_20260105.csv").exists() and not (tmp_path / "a/notes.txt").exists()


def test_a_folder_is_ingested_whole_and_later_files_find_their_place_taken(spark, tmp_path):
    many = "".join(f"{i},o{i},p{i},1,2.0,0,2.0,false,,\n" for i in range(5000))  # far more than the gate looks at
    landed = {"order_items_20260105.csv": HEADER + "\n" + many, "_junk": "x\n", "empty.csv": ""}
    (tmp_path / "inbox").mkdir()
    for name, body in landed.items():
        (tmp_path / "inbox" / name).write_text(body)

    def run(name):
        return {r.path: (r.status, r.rows_loaded, r.rows_rejected) for r in ingest_folder(spark, str(tmp_path), name, "2026-01-12").collect()}

    assert run("first") == {
        "inbox/order_items_20260105.csv": ("loaded", 5000, 0), "inbox/_junk": ("quarantined", 0, 0), "inbox/empty.csv": ("quarantined", 0, 0),
    }
    late = tmp_path / "inbox/order_items_20260105.csv"
    late.write_text(HEADER + "\n" + GOOD)
    # Something that is no file stands where this one has to go.
    (tmp_path / "validated/load_type=full/entity_type=order_items/date=2026-01-06/order_items_full_2026-01-06.csv").mkdir(parents=True)
    blocked = tmp_path / "inbox/order_items_20260106.csv"
    blocked.write_text(HEADER + "\n" + GOOD)
    assert run("second") == {
        "inbox/order_items_20260105.csv": ("already_stored", 0, 0), "inbox/order_items_20260106.csv": ("failed", 0, 0),
    }
    assert late.exists() and blocked.exists()
    assert Store(spark, str(tmp_path)).curated(ORDER_ITEMS).count() == 5000
