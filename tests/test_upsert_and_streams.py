"""Laws of the incremental bars table and the streaming jobs."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from marketframe.plans import upsert
from marketframe.sources.tables import load_source
from marketframe.streaming import feed_stream


def _rows(df):
    return sorted(df.collect())


def _table(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_batches_any_order_and_replays_give_the_full_rebuild(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    want = _rows(upsert.full_rebuild(feed))
    runs = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())

    at_once = upsert.upsert_feed_runs(spark, feed, _table(scratch, "once"))
    assert _rows(at_once) == want

    table = _table(scratch, "batches")
    upsert.upsert_feed_runs(spark, feed, table, runs=runs[::-1][:50])  # newest first
    upsert.upsert_feed_runs(spark, feed, table, runs=runs[40:90])     # overlap: applied twice
    assert _rows(upsert.upsert_feed_runs(spark, feed, table, batch_runs=37)) == want
    again = upsert.upsert_feed_runs(spark, feed, table, runs=runs[:5])  # replay old runs
    assert _rows(again) == want


def test_stopped_batch_restarts_cleanly(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    table = _table(scratch, "restart")
    runs = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())
    # a batch whose data was written but never committed: a stop mid-batch
    upsert.upsert_feed_runs(spark, feed, table, runs=runs[:20])
    orphan = f"{table}/data/orphan"
    upsert.read_bars_table(spark, table).write.parquet(orphan)
    result = upsert.upsert_feed_runs(spark, feed, table)
    assert _rows(result) == _rows(upsert.full_rebuild(feed))


def _split_landing(spark, feed, scratch, parts=6):
    """Land the feed as several files in shuffled run order, with repeats."""
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    runs = sorted(r[0] for r in feed.select("extracted_at").distinct().collect())
    order = runs[1::2][::-1] + runs[::2]  # out of time order
    for i in range(parts):
        chunk = order[i::parts]
        part = feed.where(F.col("extracted_at").isin(chunk))
        if i == parts - 1:
            part = part.unionByName(feed.where(F.col("extracted_at").isin(order[:3])))
        part.coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_stream_latest_bars_survives_restart(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    landing = _split_landing(spark, feed, scratch)
    table, ckpt = _table(scratch, "sbars"), _table(scratch, "sckpt")
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    assert len(files) >= 6
    q = feed_stream.stream_latest_bars(spark, landing, table, ckpt, available_now=False,
                                       max_files_per_trigger=1)
    _stop_after_first_batch(q)
    partial = feed_stream.current_bars(spark, table).count()
    assert 0 < partial < upsert.full_rebuild(feed).count()
    # restart from the checkpoint: nothing is skipped or repeated
    feed_stream.stream_latest_bars(spark, landing, table, ckpt, max_files_per_trigger=2)
    assert _rows(feed_stream.current_bars(spark, table)) == _rows(upsert.full_rebuild(feed))


def _stop_after_first_batch(query, timeout=120):
    """Stop a running query once its first micro-batch is committed."""
    deadline = time.time() + timeout
    while time.time() < deadline:
        progress = query.recentProgress
        if progress and progress[-1]["numInputRows"] > 0:
            break
        time.sleep(0.2)
    query.stop()


def test_stream_run_quality_matches_batch(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    landing = _split_landing(spark, feed, scratch)
    log, ckpt = _table(scratch, "qlog"), _table(scratch, "qckpt")
    q = feed_stream.stream_run_quality(spark, landing, log, ckpt, available_now=False,
                                       max_files_per_trigger=1)
    _stop_after_first_batch(q)
    feed_stream.stream_run_quality(spark, landing, log, ckpt, max_files_per_trigger=2)
    feed_stream.stream_run_quality(spark, landing, log, ckpt)  # restart again: nothing new
    landed = spark.read.parquet(landing)
    assert _rows(feed_stream.run_quality(spark, log)) == _rows(
        feed_stream.batch_run_quality(landed))


def test_run_quality_counts_a_replayed_batch_once_and_adds_later_rows(spark, small_source, scratch):
    feed = load_source(spark, small_source, "price_feed")
    log = _table(scratch, "replayed")
    first, later = feed.where("Date < '2025-06-01'"), feed.where("Date >= '2025-05-15'")
    feed_stream.log_run_quality(first, 0, log)
    feed_stream.log_run_quality(later, 1, log)
    feed_stream.log_run_quality(later, 1, log)  # stopped before its progress was kept, so it comes again
    assert _rows(feed_stream.run_quality(spark, log)) == _rows(
        feed_stream.batch_run_quality(first.union(later)))
