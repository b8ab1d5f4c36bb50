"""Which daily files late frames re-open, counted on the stream by day of arrival.

Every micro-batch leaves its own small counts, replaced when the batch is
replayed; the audit is their sum, so it is up to date after every batch and does
not depend on how the stream was cut.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedside.functions import times
from bedside.operators import attribution
from bedside.plans import pipeline
from bedside.sources.lookup import LookupTables

KEYS = ["arrival_date", "file_name", "obs_date"]


def late_frames(classified: DataFrame, zone: str) -> DataFrame:
    """Exported frames that arrived after their own day, per day of arrival and file."""
    arrival = times.instant_to_local(F.col("received_at"), zone).cast("date")
    exported = classified.filter(F.col("reject_reason").isNull()).withColumn("arrival_date", arrival)
    return exported.filter("obs_date < arrival_date").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("late_frames"))


def start_late_frame_audit(
    messages: DataFrame, tables: LookupTables, out_dir: str, checkpoint_dir: str, zone: str = "UTC", available_now: bool = False
) -> StreamingQuery:
    """Keep the counts of a streaming ``messages`` DataFrame under ``out_dir``."""
    index = attribution.visit_index(tables)
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex[:12]

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        counts = late_frames(pipeline.classify(batch, index, zone), zone)
        counts.write.mode("overwrite").parquet(f"{out_dir}/run={run}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write_counts).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_late_frame_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The audit over all batches so far."""
    counts = spark.read.schema("arrival_date date, file_name string, obs_date date, late_frames long").parquet(out_dir)
    return counts.groupBy(*KEYS).agg(F.sum("late_frames").alias("late_frames"))
