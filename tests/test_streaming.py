"""Streaming jobs over log files written here: late rows, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

from builders import PRODUCT, declaration, frame, make_inputs
from compare import spark_rows
from hazmart.sources.schemas import TRAN_LOG
from hazmart.streaming import picks, profiles
from hazmart.streaming.appended import append_new, read_appended


def _row(tid, started, logged_days=0.0, qty=1, item=PRODUCT, warehouse="02", tran_type="301"):
    start = dt.datetime.fromisoformat(started)
    return {"tran_log_id": tid, "started_at": start, "logged_at": start + dt.timedelta(days=logged_days),
            "tran_type": tran_type, "warehouse_id": warehouse, "location_id": "L1", "control_number": f"O-{tid}",
            "item_number": item, "tran_qty": qty, "employee_id": 1}


def _drop(spark, folder, rows, name):
    """Add one file of log rows to the stream folder (later files get later modification times)."""
    path = os.path.join(folder, f"_{name}")
    frame(spark, "tran_log", rows).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            dest = os.path.join(folder, f"{name}.parquet")
            with open(os.path.join(path, f), "rb") as src, open(dest, "wb") as out:
                out.write(src.read())
            stamp = time.time()
            os.utime(dest, (stamp, stamp))
    time.sleep(0.05)


def test_dedupe_keeps_first_copies_and_restarts_without_repeating(spark, scratch):
    folder, target, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    os.makedirs(folder)
    first = [_row(1, "2024-01-01 08:00:00"), _row(2, "2024-01-01 09:00:00"), _row(1, "2024-01-01 08:00:00")]
    _drop(spark, folder, first, "a")
    query = picks.pick_dedupe_stream(picks.read_log_stream(spark, folder), target, ckpt)
    query.processAllAvailable()
    query.stop()
    # Restart from the checkpoint; a repeat of id 2 arrives ten days later with new rows.
    # A start in the far future must not make later rows too late, and 4 is logged two months after its start.
    _drop(spark, folder, [_row(3, "2024-01-05 10:00:00", logged_days=6), _row(2, "2024-01-01 09:00:00"), _row(5, "2030-01-01 00:00:00")], "b")
    _drop(spark, folder, [_row(4, "2023-11-01 10:00:00", logged_days=60), _row(1, "2024-01-01 08:00:00")], "c")
    query = picks.pick_dedupe_stream(picks.read_log_stream(spark, folder), target, ckpt)
    query.processAllAvailable()
    query.stop()
    ids = sorted(r["tran_log_id"] for r in read_appended(spark, target, TRAN_LOG).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_a_replayed_batch_adds_nothing(spark, scratch):
    rows = lambda *ids: frame(spark, "tran_log", [_row(i, "2024-01-01 08:00:00") for i in ids])
    for batch_id, ids in ((0, (1, 2)), (1, (2, 3)), (1, (2, 3)), (2, (1, 3, 4))):
        new = append_new(rows(*ids), batch_id, scratch, ["tran_log_id"], "started_at")
        assert sorted(r["tran_log_id"] for r in new.collect()) == [[1, 2], [3], [4]][batch_id]
    assert read_appended(spark, scratch, TRAN_LOG).count() == 4


def test_a_batch_reads_only_the_months_that_it_touches(spark, scratch):
    add = lambda batch_id, *rows: append_new(frame(spark, "tran_log", rows), batch_id, scratch, ["tran_log_id"], "started_at").count()
    assert add(0, _row(1, "2024-01-01 08:00:00"), _row(2, "2024-03-01 08:00:00")) == 2
    [january] = glob.glob(f"{scratch}/batch_id=0/_month=2024-01-01/*.parquet")
    with open(january, "wb") as file:
        file.write(b"not a table")  # damaged on purpose for this test
    os.remove(os.path.join(os.path.dirname(january), f".{os.path.basename(january)}.crc"))
    assert add(1, _row(2, "2024-03-01 08:00:00"), _row(3, "2024-03-02 08:00:00")) == 1


def test_hourly_windows_count_late_rows_and_close_after_the_lateness(spark, scratch):
    folder, target, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    os.makedirs(folder)
    classification = make_inputs(spark, hazmat_classification=[declaration()])["hazmat_classification"]
    _drop(spark, folder, [_row(1, "2024-01-01 08:10:00", qty=2), _row(2, "2024-01-01 08:50:00", qty=3),
                          _row(9, "2024-01-01 08:20:00", item=12345)], "a")
    # Logged 19 days late, still inside the 21-day lateness; then a repeat.
    _drop(spark, folder, [_row(3, "2024-01-01 08:30:00", logged_days=19, qty=5),
                          _row(4, "2024-01-20 02:00:00", qty=1)], "b")
    _drop(spark, folder, [_row(2, "2024-01-01 08:50:00", qty=3)], "c")
    # Later picks move the watermark past the 08:00 window and then emit it.
    _drop(spark, folder, [_row(5, "2024-03-01 00:00:00", qty=1)], "d")
    _drop(spark, folder, [_row(6, "2024-03-01 00:30:00", qty=1)], "e")
    query = picks.hourly_hazmat_picks_stream(picks.read_log_stream(spark, folder), classification, target, ckpt)
    query.processAllAvailable()
    query.stop()
    got = {(r["warehouse_id"], r["window_start"]): (r["lines"], r["qty"]) for r in spark.read.parquet(target).collect()}
    assert got[("02", dt.datetime(2024, 1, 1, 8, 0))] == (3, 10)
    assert got[("02", dt.datetime(2024, 1, 20, 2, 0))] == (1, 1)
    assert ("02", dt.datetime(2024, 3, 1, 0, 0)) not in got  # still open: the watermark has not passed it


def test_profile_stream_upserts_raised_attributes(spark, scratch):
    folder, target, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    os.makedirs(folder)
    decls = [declaration(hazard_class="3"), declaration(hazard_class="9", packing_group="II"),
             declaration(hazard_class="10", packing_group="III")]
    for i, d in enumerate(decls):
        frame(spark, "hazmat_classification", [d]).coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    query = profiles.hazard_profile_stream(
        profiles.read_classification_stream(spark, os.path.join(folder, "*")), target, ckpt)
    query.processAllAvailable()
    query.stop()
    [row] = profiles.read_profiles(spark, target).collect()
    assert (row["hazard_class"], row["packing_group"]) == ("9", "III")
    static = frame(spark, "hazmat_classification", decls)
    from hazmart.plans.classification import product_hazard_profile
    assert spark_rows(profiles.read_profiles(spark, target)) == spark_rows(product_hazard_profile(static))
