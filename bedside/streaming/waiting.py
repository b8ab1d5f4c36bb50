"""Streaming export that holds each frame until late visit records have arrived.

Messages and visit records come as two streams.  A frame is matched once visits
have arrived past the time it was received plus ``hold``, and only against those
that had arrived by then, so a new patient's frames aren't filed under the bed's
previous patient, and the result does not depend on how the streams were cut.
Visit records must come in order of arrival.

Waiting frames lie in tables beside the output, by the hour in which they fall
due: a batch writes its new frames once and reads only the hours that have become
due.  Each batch has folders of its own, which a replay overwrites, so restarts
neither lose nor double a frame.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bedside import schemas
from bedside.operators import attribution
from bedside.plans import pipeline
from bedside.session import is_written
from bedside.sources.lookup import LookupTables
from bedside.streaming.export import StreamOutput

HOLD_HOURS = 24
FRAMES = "message_id long, received_at timestamp, value string, due timestamp, batch_id long, due_hour long"
VISITS = "hospital_visit_id long, mrn_id long, encounter string, valid_from timestamp_ntz, arrived_at timestamp, batch_id long"
VISIT_COLUMNS = [*schemas.HOSPITAL_VISIT.fieldNames(), "arrived_at"]


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / 3_600_000_000)


@dataclasses.dataclass(frozen=True)
class WaitingExport:
    """The export of one pair of streams; ``tables`` gives all lookups but the visits, which come by stream."""

    spark: SparkSession
    tables: LookupTables
    out_dir: str
    checkpoint_dir: str
    hold_hours: float = HOLD_HOURS
    zone: str = "UTC"

    @property
    def run(self) -> str:
        return uuid.uuid5(uuid.NAMESPACE_URL, self.checkpoint_dir).hex[:12]

    @property
    def state_dir(self) -> str:
        return f"{self.out_dir}/waiting/run={self.run}"

    @property
    def output(self) -> StreamOutput:
        return StreamOutput(self.out_dir)

    def start(self, messages: DataFrame, visits: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Start on streaming ``messages`` and ``visits`` (their table's columns and ``arrived_at``)."""
        both = messages.select(
            F.struct(*schemas.MESSAGES.fieldNames()).alias("frame"),
            F.lit(None).cast(visits.select(F.struct(*VISIT_COLUMNS).alias("v")).schema["v"].dataType).alias("visit"),
        ).unionByName(
            visits.select(
                F.lit(None).cast(schemas.MESSAGES).alias("frame"), F.struct(*VISIT_COLUMNS).alias("visit"),
            )
        )
        writer = both.writeStream.foreachBatch(self._write_batch).option("checkpointLocation", self.checkpoint_dir)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def finish(self) -> None:
        """Match the frames that still wait, once both streams have ended."""
        batch_id = 0
        while is_written(self.spark, f"{self.state_dir}/clock/{batch_id}"):
            batch_id += 1
        if batch_id:
            self._export(self._frames().filter(F.col("due") >= self._clock(batch_id - 1)), "end")

    def _frames(self) -> DataFrame:
        return self.spark.read.schema(FRAMES).parquet(f"{self.state_dir}/frames")

    def _clock(self, batch_id: int) -> Column:
        """The time up to which all visits had arrived after a batch."""
        found = self.spark.read.schema("micros long").parquet(f"{self.state_dir}/clock/{batch_id}").first()
        return F.timestamp_micros(F.lit(found["micros"]))

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        due = F.col("received_at") + F.make_dt_interval(hours=F.lit(0), secs=F.lit(3600 * self.hold_hours))
        frames = batch.filter("frame IS NOT NULL").select("frame.*").withColumn("due", F.coalesce(due, F.timestamp_micros(F.lit(0))))
        hourly = frames.withColumns({"batch_id": F.lit(batch_id).cast("long"), "due_hour": _hour(F.col("due"))})
        # A few files an hour, not one from every task: all of them are listed for each batch.
        hourly.hint("rebalance", "due_hour").write.mode("overwrite").partitionBy("due_hour").parquet(
            f"{self.state_dir}/frames/part={batch_id}"
        )
        visits = batch.filter("visit IS NOT NULL").select("visit.*").withColumn("batch_id", F.lit(batch_id).cast("long"))
        visits.write.mode("overwrite").parquet(f"{self.state_dir}/visits/part={batch_id}")
        before = self._clock(batch_id - 1) if batch_id else F.timestamp_micros(F.lit(0))
        arrived = self.spark.read.schema(VISITS).parquet(f"{self.state_dir}/visits/part={batch_id}").agg(F.max("arrived_at").alias("at"))
        arrived.select(F.unix_micros(F.greatest("at", before)).alias("micros")).write.mode("overwrite").parquet(
            f"{self.state_dir}/clock/{batch_id}"
        )
        now = self._clock(batch_id)
        fresh = (F.col("batch_id") == batch_id) | (F.col("due") >= before)
        hours = (F.col("due_hour") <= _hour(now)) & ((F.col("batch_id") == batch_id) | (F.col("due_hour") >= _hour(before)))
        self._export(self._frames().filter(hours & fresh & (F.col("due") < now)), str(batch_id))

    def _export(self, frames: DataFrame, name: str) -> None:
        """Match and write frames that are due."""
        visits = self.spark.read.schema(VISITS).parquet(f"{self.state_dir}/visits")
        index = attribution.arrival_index(dataclasses.replace(self.tables, hospital_visit=visits))
        checked = pipeline.checked_frames(frames.select(*schemas.MESSAGES.fieldNames(), "due"), self.zone)
        attributed = attribution.attribute_as_known(checked, index, "due")
        rows = pipeline.row_table(pipeline.with_outcome(attributed))
        rows.write.mode("overwrite").parquet(f"{self.output.rows_dir}/run={self.run}/batch_id={name}")
        index.remove()
