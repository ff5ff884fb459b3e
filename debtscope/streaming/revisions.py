"""The revision feed as a stream.

``ingest_revision_feed`` stores every valid event once, with normalised codes, and sends invalid
events to quarantine. ``upsert_revision_state`` keeps a table of every cell's winning event current;
``revision_state`` reads it.

The cell table is a snapshot with one row per cell, and the changes of the few batches since. Every
``COMPACT_EVERY`` batches, and whenever ``compact_revision_state`` is called, the two become the next
snapshot. A snapshot counts once it is complete, and names the last batch it covers, so readers see
the same state before, during and after. A running stream removes the batches and snapshots that it wrote
itself once two later snapshots cover them, which leaves readers the time between two snapshots to finish.

Exactly-once, whatever order files are picked up in:

* the cell state needs no deduplication: a cell's winner is the maximum over (release time,
  id), so a repeated delivery cannot change it, and a late event changes it only if it wins;
* ingest drops repeated deliveries with a streaming ``dropDuplicates`` on ``revision_id``
  without a watermark, so an original event is never discarded as late; its state holds one
  key per event id and lives in the checkpoint (use the RocksDB state store at scale);
* quarantine deduplicates invalid events only, so its state stays small;
* each micro-batch is written to a folder named by its batch id, replaced whole if the batch is
  replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from debtscope.plans.revisions import CELL, cell_winners, latest_state, normalise_events, quarantine, valid_events
from debtscope.streaming.sources import FEED_SCHEMA, read_parquet_stream

# Stored valid events and cell-state changes.
EVENT_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("released_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("release_label", StringType()),
        StructField("country_code", StringType()),
        StructField("counterpart_area_code", StringType()),
        StructField("series_code", StringType()),
        StructField("year", IntegerType()),
        StructField("value", DoubleType()),
        StructField("op", StringType()),
    ]
)
CHANGE_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("counterpart_area_code", StringType()),
        StructField("series_code", StringType()),
        StructField("year", IntegerType()),
        StructField("value", DoubleType()),
        StructField("op", StringType()),
        StructField("released_at", TimestampType()),
        StructField("revision_id", LongType()),
    ]
)

# Batches of changes after which the cell table is written anew.
COMPACT_EVERY = 10


def _events(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None) -> DataFrame:
    return normalise_events(read_parquet_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def ingest_revision_feed(
    spark: SparkSession,
    feed_path: str,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; with ``available_now`` it processes what has arrived and stops.

    Returns the streaming query.
    """
    normed = _events(spark, feed_path, max_files_per_trigger).dropDuplicates(["revision_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(valid_events(batch), events_path, batch_id)
        _write_batch(quarantine(batch), quarantine_path, batch_id)
        batch.unpersist()

    writer = normed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def complete_folders(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The folders ``kind``=NUMBER under ``path`` that hold a finished write, by number."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = {}
    for entry in files.listStatus(folder):
        name, _, number = entry.getPath().getName().partition("=")
        if name == kind and files.exists(spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
            found[int(number)] = str(entry.getPath())
    return found


def _read_all(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Rows written batch by batch; none before the first batch."""
    return _read_all(spark, list(complete_folders(spark, path, "batch_id").values()), schema)


def upsert_revision_state(
    spark: SparkSession,
    feed_path: str,
    changes_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the state stream and its quarantine stream; returns both queries.

    The state is a streaming aggregation keyed by cell that keeps each cell's winning event
    (``max_by`` over release time and id) in the state store. In update mode every micro-batch
    emits the cells whose winner changed, with the new winner, deletions included; those
    change rows are stored per batch id, and merged into the snapshot every few batches.
    """
    normed = _events(spark, feed_path, max_files_per_trigger)
    valid = valid_events(normed)
    order = F.struct("released_at", "revision_id")
    winners = valid.groupBy(*CELL).agg(
        F.max_by(F.struct("value", "op", "released_at", "revision_id"), order).alias("w")
    ).select(*CELL, "w.value", "w.op", "w.released_at", "w.revision_id")

    written: dict[str, int] = {}

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        written[_write_batch(batch, changes_path, batch_id)] = batch_id
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_revision_state(spark, changes_path, written)

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("revision_id", "received_at", "reason"), quarantine_path, batch_id)

    state = (
        winners.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/state")
    )
    invalid = normed.where(F.col("reason").isNotNull()).dropDuplicates(["revision_id"])
    rejects = invalid.writeStream.foreachBatch(write_quarantine).option(
        "checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine"
    )
    if available_now:
        state, rejects = state.trigger(availableNow=True), rejects.trigger(availableNow=True)
    else:
        state, rejects = state.trigger(processingTime="1 minute"), rejects.trigger(processingTime="1 minute")
    return state.start(), rejects.start()


def revision_winners(spark: SparkSession, changes_path: str, before: int | None = None) -> DataFrame:
    """The winning event of every cell so far, deletions included: the snapshot and what came after it.

    With ``before``, so far means up to the batch before that one.

    A cell's winner is the latest by release time and id, so it does not matter which changes a
    snapshot already covers.
    """
    counts = lambda batch: before is None or batch < before
    snapshots = {batch: path for batch, path in complete_folders(spark, changes_path, "up_to").items() if counts(batch)}
    last = max(snapshots, default=-1)
    later = [path for batch, path in complete_folders(spark, changes_path, "batch_id").items() if batch > last and counts(batch)]
    if not later and snapshots:
        return _read_all(spark, [snapshots[last]], CHANGE_SCHEMA)
    rows = _read_all(spark, [*later, *([snapshots[last]] if snapshots else [])], CHANGE_SCHEMA)
    return cell_winners(rows).select(*CHANGE_SCHEMA.names)


def compact_revision_state(spark: SparkSession, changes_path: str, written: dict[str, int] | None = None) -> None:
    """Write the current winners as the next snapshot, unless no batch has come since the last one.

    ``written`` names the folders that the caller's own stream has made, each with its last batch. The
    snapshot is added to them, and those that the snapshot before it covers are removed.
    """
    batches, snapshots = complete_folders(spark, changes_path, "batch_id"), complete_folders(spark, changes_path, "up_to")
    last = max(batches, default=-1)
    if last > max(snapshots, default=-1):
        # A snapshot that was cut short is written anew.
        snapshot = f"{changes_path.rstrip('/')}/up_to={last}"
        revision_winners(spark, changes_path).write.mode("overwrite").parquet(snapshot)
        if written is not None:
            before = max(snapshots, default=-1)
            covered = [folder for folder, batch in written.items() if batch < before or (batch == before and "batch_id=" in folder)]
            for folder in covered:
                del written[folder]
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            written[snapshot] = last


def revision_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """The current cell table: each cell's winner, unless it is a deletion."""
    return latest_state(revision_winners(spark, changes_path))
