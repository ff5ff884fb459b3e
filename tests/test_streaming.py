"""Streaming jobs: reruns add nothing, results equal the batch answers, files load once."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from debtscope.plans import jobs
from debtscope.plans.facts import clean_wide, long_fact, panel_cells
from debtscope.sources.tables import read_table
from debtscope.streaming import extracts, revisions, totals


def test_feed_ingest_is_idempotent_and_matches_batch(spark):
    folder = data_dir("odd")
    first = jobs.revision_feed_ingest(spark, folder).collect()
    again = jobs.revision_feed_ingest(spark, folder).collect()
    assert_same_rows(again, first)
    assert len({r.revision_id for r in first}) == len(first)


def test_stream_state_equals_batch_state(spark):
    folder = data_dir("odd")
    assert_same_rows(jobs.revision_stream_upsert(spark, folder).collect(),
                     jobs.revision_latest_state(spark, folder).collect())


def _feed_files_newest_first(spark, folder: str) -> None:
    """Write the feed as three files by arrival range, newest first, so the stream picks them up
    against arrival order."""
    feed = read_table(spark, data_dir("odd"), "debt_revisions").withColumn("__t", F.unix_micros("received_at"))
    low, high = feed.approxQuantile("__t", [1 / 3, 2 / 3], 0.0)
    for cond in (F.col("__t") >= high, (F.col("__t") >= low) & (F.col("__t") < high), F.col("__t") < low):
        feed.where(cond).drop("__t").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_stream_state_with_files_out_of_order(spark):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(scratch, "feed")
    _feed_files_newest_first(spark, feed_dir)
    q_state, q_rejects = revisions.upsert_revision_state(
        spark, feed_dir, os.path.join(scratch, "changes"), os.path.join(scratch, "rejects"),
        os.path.join(scratch, "cp"), max_files_per_trigger=1,
    )
    q_state.awaitTermination()
    q_rejects.awaitTermination()
    assert_same_rows(revisions.revision_state(spark, os.path.join(scratch, "changes")).collect(),
                     jobs.revision_latest_state(spark, data_dir("odd")).collect())


def test_ingest_ignores_redelivery_after_restart(spark):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(scratch, "feed")
    _feed_files_newest_first(spark, feed_dir)
    events, rejects, cp = (os.path.join(scratch, n) for n in ("events", "rejects", "cp"))

    def run():
        revisions.ingest_revision_feed(spark, feed_dir, events, rejects, cp, max_files_per_trigger=1).awaitTermination()
        return revisions.read_batches(spark, events).collect()

    first = run()
    # A later delivery repeats a slice of events already stored.
    again = read_table(spark, data_dir("odd"), "debt_revisions").limit(50)
    again.coalesce(1).write.mode("append").parquet(feed_dir)
    second = run()
    assert_same_rows(second, first)
    assert_same_rows(first, jobs.revision_feed_ingest(spark, data_dir("odd")).collect())


def test_extract_files_load_once(spark):
    scratch = tempfile.mkdtemp(prefix="extracts-")
    incoming = os.path.join(scratch, "incoming")
    wide = read_table(spark, data_dir("odd"), "debt_wide")
    wide.repartition(3).write.parquet(incoming)
    fact_path, cp = os.path.join(scratch, "fact"), os.path.join(scratch, "cp")

    def run():
        extracts.load_extracts(spark, incoming, fact_path, cp).awaitTermination()
        return extracts.loaded_fact(spark, fact_path)

    loaded = run()
    expected = long_fact(wide).collect()
    assert_same_rows(loaded.drop("source_file").collect(), expected)
    assert loaded.select("source_file").distinct().count() == 3
    # A rerun with nothing new, then a new file arriving: each file is loaded exactly once.
    assert run().count() == len(expected)
    part = sorted(f for f in os.listdir(incoming) if f.endswith(".parquet"))[0]
    shutil.copy(os.path.join(incoming, part), os.path.join(incoming, "late-" + part))
    assert run().count() == len(expected) + long_fact(spark.read.parquet(os.path.join(incoming, part))).count()


def _load(spark, scratch: str):
    fact = os.path.join(scratch, "fact")
    extracts.load_extracts(spark, os.path.join(scratch, "incoming"), fact, os.path.join(scratch, "cp")).awaitTermination()
    return extracts.loaded_fact(spark, fact)


def _dated(folder: str, name: str, days_ago: int) -> None:
    when = time.time() - days_ago * 86_400
    os.utime(os.path.join(folder, name), (when, when))


def test_extract_files_load_once_whatever_their_dates_and_years(spark):
    scratch = tempfile.mkdtemp(prefix="extracts-")
    incoming, staged = os.path.join(scratch, "incoming"), os.path.join(scratch, "staged")
    os.mkdir(incoming)
    wide = read_table(spark, data_dir("odd"), "debt_wide").limit(300)
    wide.withColumn("yr_2030", F.lit("1.5")).repartition(3).write.parquet(staged)
    wide.coalesce(1).write.mode("append").parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))

    def deliver(part: str, days_ago: int) -> int:
        shutil.copy(os.path.join(staged, part), os.path.join(incoming, part))
        _dated(incoming, part, days_ago)
        return long_fact(spark.read.parquet(os.path.join(staged, part))).count()

    plain = next(p for p in parts if "yr_2030" not in spark.read.parquet(os.path.join(staged, p)).columns)
    later = [p for p in parts if p != plain]
    expected = deliver(plain, 0)
    assert _load(spark, scratch).count() == expected
    expected += deliver(later[0], 30)  # new, but dated a month back, and with a new year
    assert _load(spark, scratch).count() == expected
    assert _load(spark, scratch).where("year = '2030'").count() > 0
    _dated(incoming, later[0], 0)  # offered again with a new date
    expected += deliver(later[1], 60)
    assert _load(spark, scratch).count() == expected


def test_revision_streams_read_old_dated_files(spark):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed_dir = os.path.join(scratch, "feed")
    _feed_files_newest_first(spark, feed_dir)
    for days, name in enumerate(sorted(f for f in os.listdir(feed_dir) if f.endswith(".parquet"))):
        _dated(feed_dir, name, 40 * days)
    paths = [os.path.join(scratch, n) for n in ("events", "rejects", "cp")]
    revisions.ingest_revision_feed(spark, feed_dir, *paths, max_files_per_trigger=1).awaitTermination()
    stored = revisions.read_batches(spark, paths[0]).select("revision_id").collect()
    assert_same_rows(stored, jobs.revision_feed_ingest(spark, data_dir("odd")).select("revision_id").collect())


def test_compaction_changes_no_state(spark, monkeypatch):
    monkeypatch.setattr(revisions, "COMPACT_EVERY", 2)
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed_dir, changes = os.path.join(scratch, "feed"), os.path.join(scratch, "changes")
    _feed_files_newest_first(spark, feed_dir)
    for query in revisions.upsert_revision_state(
        spark, feed_dir, changes, os.path.join(scratch, "rejects"), os.path.join(scratch, "cp"), max_files_per_trigger=1
    ):
        query.awaitTermination()
    assert [n for n in os.listdir(changes) if n.startswith("up_to=")] == ["up_to=1"]
    before = revisions.revision_winners(spark, changes).collect()
    for _ in range(2):
        revisions.compact_revision_state(spark, changes)
        assert_same_rows(revisions.revision_winners(spark, changes).collect(), before)
    assert len({tuple(r)[:4] for r in before}) == len(before)
    assert_same_rows(revisions.revision_state(spark, changes).collect(), jobs.revision_latest_state(spark, data_dir("odd")).collect())


def test_live_totals_follow_late_repeated_and_restarted_input(spark, monkeypatch):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed, path, checkpoint = (os.path.join(scratch, name) for name in ("feed", "totals", "cp"))
    cells = panel_cells(clean_wide(read_table(spark, data_dir("odd"), "debt_wide")))
    monkeypatch.setattr(totals, "COMPACT_EVERY", 2)
    run = lambda: totals.keep_country_totals(spark, feed, cells, path, checkpoint, max_files_per_trigger=1).awaitTermination()
    _feed_files_newest_first(spark, feed)
    run()
    merged = jobs.panel_apply_revisions(spark, data_dir("odd"))
    wanted = merged.groupBy(F.upper("country_code")).agg(F.sum("value"), F.count("*")).collect()
    assert_same_rows(totals.country_totals(spark, path).collect(), wanted)

    read_table(spark, data_dir("odd"), "debt_revisions").write.mode("append").parquet(feed)  # everything once more
    apply, stops = totals.compact_revision_state, iter([True])

    def stop_once(*args):
        apply(*args)
        if next(stops, False):
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(totals, "compact_revision_state", stop_once)
    with pytest.raises(Exception, match="stopped on purpose"):
        run()
    run()
    assert_same_rows(totals.country_totals(spark, path).collect(), wanted)


def test_old_changes_and_snapshots_go_away(spark, monkeypatch):
    scratch = tempfile.mkdtemp(prefix="feed-")
    feed, changes = os.path.join(scratch, "feed"), os.path.join(scratch, "changes")
    events = read_table(spark, data_dir("odd"), "debt_revisions")
    events.repartition(8).write.parquet(feed)
    monkeypatch.setattr(revisions, "COMPACT_EVERY", 2)
    queries = revisions.upsert_revision_state(
        spark, feed, changes, os.path.join(scratch, "rejects"), os.path.join(scratch, "cp"), max_files_per_trigger=1
    )
    for query in queries:
        query.awaitTermination()
    # Eight batches: the last two snapshots, and the batches that only the last one covers.
    assert {name for name in os.listdir(changes) if "=" in name} == {"up_to=5", "up_to=7", "batch_id=6", "batch_id=7"}
    assert_same_rows(revisions.revision_state(spark, changes).collect(), jobs.revision_latest_state(spark, data_dir("odd")).collect())
