"""Totals of every economy, kept current while revisions stream in.

The totals are those of the panel with all revisions so far applied. When a revision wins its cell,
the cell's former value is taken out of the total and the new one put in. So each batch reads only the
cells it touches, not the panel.

Each batch leaves two folders: the events that won a cell, and then the totals after it. A batch whose
totals are there is done; one that stopped earlier is repeated from the totals before it. Repeated,
late and invalid events therefore change nothing, nor do restarts. Sums are exact decimals, so that
taking a value out leaves no rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.plans.revisions import CELL, cell_winners, normalise_code, normalise_events, valid_events
from debtscope.streaming.revisions import CHANGE_SCHEMA, complete_folders, compact_revision_state, revision_winners
from debtscope.streaming.sources import FEED_SCHEMA, read_parquet_stream

EXACT = "decimal(38,8)"
COMPACT_EVERY = 10  # batches after which the winning events are merged into one row for each cell


def _summed(total: Column, count: Column) -> list[Column]:
    return [F.sum(total).cast(EXACT).alias("total"), F.sum(count).cast("long").alias("cells")]


def _store_base(spark: SparkSession, cells: DataFrame, path: str) -> None:
    """Store the panel before any revision, and its totals; once. A cell may have several rows."""
    if 0 not in complete_folders(spark, path, "base"):
        codes = [normalise_code(F.col(c)).alias(c) for c in CELL[:-1]]
        value = F.col("value").cast(EXACT).alias("total")
        cells.select(*codes, F.col("year").cast("int").alias("year"), value, F.lit(1).cast("long").alias("cells")).write.mode("overwrite").parquet(f"{path}/base=0")
    if -1 not in complete_folders(spark, path, "totals"):
        base = spark.read.parquet(f"{path}/base=0")
        base.groupBy("country_code").agg(*_summed(F.col("total"), F.col("cells"))).write.mode("overwrite").parquet(f"{path}/totals=-1")


def apply_batch(events: DataFrame, batch_id: int, path: str, written: dict[str, int]) -> None:
    """Bring the totals under ``path`` up to date with one batch of normalised events.

    ``written`` collects the folders of winning events for ``compact_revision_state``.
    """
    spark = events.sparkSession
    done = complete_folders(spark, path, "totals")
    if batch_id in done:
        return
    last = max(number for number in done if number < batch_id)
    former = revision_winners(spark, f"{path}/winners", before=batch_id).select(
        *CELL, F.struct("released_at", "revision_id").alias("former"), F.col("op").alias("former_op"), F.col("value").alias("former_value")
    )
    fresh = cell_winners(valid_events(events)).join(former, CELL, "left")
    fresh = fresh.where(F.col("former").isNull() | (F.struct("released_at", "revision_id") > F.col("former")))
    changes = f"{path}/winners/batch_id={batch_id}"
    fresh.select(*CHANGE_SCHEMA.names, "former_op", "former_value").write.mode("overwrite").parquet(changes)
    written[changes] = batch_id

    # What the cell counted for: its last winner if it has one, else its rows in the panel.
    won = spark.read.parquet(changes)
    base = spark.read.parquet(f"{path}/base=0").join(won.select(*CELL), CELL, "left_semi")
    won = won.join(base.groupBy(*CELL).agg(*_summed(F.col("total"), F.col("cells"))), CELL, "left")
    revised = F.col("former_op").isNotNull()
    counted = lambda op, value: F.when(op == "U", value.cast(EXACT)).otherwise(0)
    before = F.when(revised, counted(F.col("former_op"), F.col("former_value"))).otherwise(F.coalesce("total", F.lit(0)))
    rows = F.when(revised, (F.col("former_op") == "U").cast("long")).otherwise(F.coalesce("cells", F.lit(0)))
    moved = won.select(
        "country_code",
        (counted(F.col("op"), F.col("value")) - before).cast(EXACT).alias("total"),
        ((F.col("op") == "U").cast("long") - rows).alias("cells"),
    )
    totals = spark.read.parquet(done[last]).unionByName(moved).groupBy("country_code").agg(*_summed(F.col("total"), F.col("cells")))
    totals.write.mode("overwrite").parquet(f"{path}/totals={batch_id}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_revision_state(spark, f"{path}/winners", written)


def keep_country_totals(
    spark: SparkSession,
    feed_path: str,
    cells: DataFrame,
    path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream that keeps the totals under ``path``; returns the streaming query.

    ``cells`` is the panel before revisions (``panel_cells``), which is stored when the first stream
    starts. With ``available_now`` the stream takes what has arrived and stops.
    """
    _store_base(spark, cells, path)
    events = normalise_events(read_parquet_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger))
    written: dict[str, int] = {}
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, path, written))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def country_totals(spark: SparkSession, path: str) -> DataFrame:
    """(country_code, total_value, cell_count) after the last finished batch, for economies with rows left."""
    totals = complete_folders(spark, path, "totals")
    latest = spark.read.parquet(totals[max(totals)]).where("cells > 0")
    return latest.select("country_code", F.col("total").cast("double").alias("total_value"), F.col("cells").alias("cell_count"))
