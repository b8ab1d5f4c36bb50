"""The single logical plan behind every export job.

``classify`` takes raw messages and one lookup snapshot and returns every input
row, once, with its reject reason (``bad_payload``, ``bad_time``, ``no_match``)
or its export cells.  All rows flow through one plan: decoding and validation
are narrow projections, the attribution is one join against the bucketed visit
intervals (broadcast when their measured size allows), and formatting is
another projection.  Nothing is grouped by bed, so a bed carrying a large share
of the frames does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions import numbers
from bedside.operators import asof, attribution, decode, export

EXPORTED = "exported"
REJECTED = "rejected"


def checked_frames(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Decoded messages with their pre-lookup reject reason, defaults and times."""
    decoded = decode.decode_frames(messages)
    checked = decode.with_reject_reason(decoded, zone)
    valid = F.col("reject_reason").isNull()
    with_defaults = decode.with_field_defaults(checked)
    timed = decode.with_frame_times(with_defaults, zone)
    # Times of rejected frames are meaningless: blank them so they never match.
    return timed.withColumns({
        "probe_time": F.when(valid, F.col("probe_time")), "obs_date": F.when(valid, F.col("obs_date")),
        # Parquet may store a variant's number in another type, so its text is taken before frames are ever written.
        "time_text": F.when(valid, numbers.variant_number_text(F.col(decode.V_TIME))),
    }).drop(decode.V_LOC, decode.V_TIME, decode.V_UNIT)


def attributed_frames(messages: DataFrame, index: asof.IntervalIndex, zone: str = "UTC") -> DataFrame:
    """Every message with pre-lookup reason and, for valid ones, the match columns."""
    return attribution.attribute(checked_frames(messages, zone), index)


def classify(messages: DataFrame, index: asof.IntervalIndex, zone: str = "UTC") -> DataFrame:
    """Every message with its final reject reason, outcome and export cells."""
    return with_outcome(attributed_frames(messages, index, zone))


def with_outcome(attributed: DataFrame) -> DataFrame:
    """Add the final reject reason, outcome and export cells to checked frames with their match columns."""
    cells = export.with_export_cells(attributed)
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("hospital_visit_id").isNull(), F.lit(decode.NO_MATCH)),
    )
    return cells.withColumn("reject_reason", reason).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit(EXPORTED)).otherwise(F.lit(REJECTED))
    )


# Columns of the written per-run rows table: everything the exports, the
# quarantine and the reports need, and nothing that must stay private.
def _row_table_columns():
    return [
        "message_id",
        "received_at",
        "reject_reason",
        "file_name",
        "csn",
        F.col("mrn_cell").alias("mrn"),
        "units",
        "samplingRate",
        "observationTime",
        "waveformData",
        "observation_time",
        "obs_date",
        "source_name",
        "unit_name",
        "sample_count",
        F.col("location_key").alias("location_string"),
        "probe_time",
        "hospital_visit_id",
        "channel",
    ]


# Columns of an export row, as the jobs return them.
QUARANTINE_COLUMNS = ["message_id", "received_at", "value", "reject_reason"]
EXPORT_ROW_COLUMNS = ["message_id", "file_name", "csn", "mrn", "units", "samplingRate", "observationTime", "waveformData"]


ROW_TABLE = (
    "message_id long, received_at timestamp, reject_reason string, file_name string, csn string, mrn string, units string, "
    "samplingRate string, observationTime string, waveformData string, observation_time double, obs_date date, "
    "source_name string, unit_name string, sample_count int, location_string string, probe_time timestamp_ntz, "
    "hospital_visit_id long, channel string, value string, outcome string"
)


def row_table(classified: DataFrame) -> DataFrame:
    """Project classified rows for storage; raw bodies kept only for rejects."""
    return classified.select(
        *_row_table_columns(),
        F.when(F.col("outcome") == REJECTED, F.col("value")).alias("value"),
        "outcome",
    )


def write_rows(classified: DataFrame, path: str) -> DataFrame:
    """Write the row table of classified messages and read it back."""
    return store_rows(row_table(classified), path)


def store_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write row-table rows by outcome and read them back."""
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return stored_rows(rows.sparkSession, path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a row table, also where an outcome or all rows are missing."""
    return spark.read.schema(ROW_TABLE).parquet(path)


def export_rows(classified: DataFrame) -> DataFrame:
    """The export rows: one per message with no reject reason, repeats kept."""
    return classified.filter(F.col("reject_reason").isNull()).select(
        "message_id",
        "file_name",
        "csn",
        F.col("mrn_cell").alias("mrn") if "mrn_cell" in classified.columns else F.col("mrn"),
        "units",
        "samplingRate",
        "observationTime",
        "waveformData",
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """The rejected messages, body and arrival time byte for byte, with reasons."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "message_id", "received_at", "value", "reject_reason"
    )
