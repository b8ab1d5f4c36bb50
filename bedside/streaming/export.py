"""Continuous export of the waveform feed with Structured Streaming.

Each micro-batch goes through the same ``pipeline.classify`` plan as the batch
job.  ``foreachBatch`` writes the batch's rows (exports and quarantine) to
``rows/run=R/batch_id=N`` and its CSV lines to ``csv/run=R/batch_id=N/...``, where R
stands for the checkpoint, with overwrite, so a batch that is replayed after a crash rewrites its own
folders and never adds rows twice.  Progress lives in the checkpoint; a restart
resumes after the last committed batch.

No watermark is used and no state is kept between messages: a frame that
arrives days late is filed under its own observation day, in a new part file
of that day's folder, and nothing is dropped for lateness.

``compaction.publish_daily_files`` brings the flat, named daily files up to date
with all rows so far; scheduled jobs call it after each run of the stream.

The lookup tables are a snapshot taken when the stream starts, or, with
``refresh_tables=True``, re-read for every batch so that visits added mid-run
are seen by later frames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedside.operators import attribution
from bedside.plans import pipeline
from bedside.sinks import files
from bedside.sources import messages as msg
from bedside.sources.lookup import LookupTables
from bedside.streaming import redeliveries


@dataclass(frozen=True)
class StreamOutput:
    out_dir: str

    @property
    def rows_dir(self) -> str:
        return f"{self.out_dir}/rows"

    @property
    def csv_dir(self) -> str:
        return f"{self.out_dir}/csv"

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rows_dir)

    def exports(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark).filter(F.col("outcome") == pipeline.EXPORTED)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return (
            self.rows(spark)
            .filter(F.col("outcome") == pipeline.REJECTED)
            .select("message_id", "received_at", "value", "reject_reason")
        )


def _batch_writer(
    out: StreamOutput, run: str, load_tables: Callable[[], LookupTables], refresh_tables: bool, zone: str,
    repeat_hours: float | None,
):
    state: dict = {}

    def index_for_batch():
        if refresh_tables and "index" in state:
            state.pop("index").remove()  # the batch that read it is written
        if "index" not in state:
            state["index"] = attribution.visit_index(load_tables())
        return state["index"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tasks = 2 * batch.sparkSession.sparkContext.defaultParallelism
        if repeat_hours:
            few = batch.rdd.getNumPartitions() < tasks
            batch = redeliveries.first_deliveries(batch, batch_id, f"{out.out_dir}/deliveries/run={run}", repeat_hours)
            batch = batch.repartition(tasks) if few else batch
        else:  # a few large files would keep few tasks busy
            batch = msg.spread(batch, tasks)
        classified = pipeline.classify(batch, index_for_batch(), zone)
        rows_dir = f"{out.rows_dir}/run={run}/batch_id={batch_id}"
        # Not partitioned: a batch without rows then still leaves a file with the schema.
        pipeline.row_table(classified).write.mode("overwrite").parquet(rows_dir)
        written = batch.sparkSession.read.parquet(rows_dir)
        exported = written.filter(F.col("outcome") == pipeline.EXPORTED)
        files.write_partitioned_csv(exported, f"{out.csv_dir}/run={run}/batch_id={batch_id}", mode="overwrite")

    return write_batch


def start_stream_export(
    spark: SparkSession,
    messages: DataFrame,
    load_tables: Callable[[], LookupTables],
    out_dir: str,
    checkpoint_dir: str,
    zone: str = "UTC",
    refresh_tables: bool = False,
    available_now: bool = False,
    processing_time: str | None = None,
    repeat_hours: float | None = None,
) -> StreamingQuery:
    """Start the export of a streaming ``messages`` DataFrame.

    ``load_tables`` returns a lookup snapshot; it is called once, or once per
    batch with ``refresh_tables``.  With ``available_now`` the query processes
    what is there and stops (useful for scheduled runs and tests).  With ``repeat_hours``
    a message that is delivered again within that time is exported once.
    """
    out = StreamOutput(out_dir)
    # Batch numbers start again with a new checkpoint, so each checkpoint has folders of its own.
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex[:12]
    writer = messages.writeStream.foreachBatch(_batch_writer(out, run, load_tables, refresh_tables, zone, repeat_hours)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_stream_attribution(
    messages: DataFrame,
    tables: LookupTables,
    out_dir: str,
    checkpoint_dir: str,
    zone: str = "UTC",
    available_now: bool = False,
) -> StreamingQuery:
    """Stream-static attribution of valid frames, appended to a Parquet folder.

    The bucketed visit intervals are materialised once from the snapshot and
    joined to each batch (broadcast when small); the join holds no state.
    """
    index = attribution.visit_index(tables)
    checked = pipeline.checked_frames(messages, zone).filter(F.col("reject_reason").isNull())
    attributed = attribution.attribute(checked, index).select(
        "message_id",
        F.col("location_key").alias("location_string"),
        "probe_time",
        "hospital_visit_id",
        "csn",
        "mrn",
        "valid_from",
    )
    writer = attributed.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def arrival_slices(messages: DataFrame, slices: int) -> DataFrame:
    """Number the rows of a stored feed by arrival: about equal stretches of ``received_at`` (column ``slice``)."""
    arrived = F.unix_micros("received_at")
    parts = [n / slices for n in range(1, slices)]
    bounds = messages.agg(F.percentile_approx(arrived, parts)).first()[0] or []
    later = [F.when(arrived > bound, 1).otherwise(0) for bound in bounds]
    return messages.withColumn("slice", sum(later, F.lit(0)))


def deliver(feed: DataFrame, slice_id: int, inbox_dir: str) -> None:
    """Append one slice of a numbered feed to the folder a stream reads."""
    feed.filter(F.col("slice") == slice_id).drop("slice").write.mode("append").parquet(inbox_dir)
