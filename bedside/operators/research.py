"""Exported waveforms as a typed table without patient or encounter numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATASET = (
    "obs_date date, encounter_key string, patient_key string, source_system string, unit string, "
    "sampling_rate double, observation_time double, samples array<double>"
)
BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(number: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in lower-case hex.

    Query plans, and with them Spark's event logs, hold the key: guard them like the secret.
    """
    import hashlib

    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, number.cast("binary")), 256))), 256)


def research_rows(frames: DataFrame, secret: str) -> DataFrame:
    """Exported frames with keyed pseudonyms; an empty patient number has none."""
    mrn = F.when(F.col("mrn_cell") != "", F.col("mrn_cell"))
    return frames.select(
        "obs_date", pseudonym(F.col("csn"), secret).alias("encounter_key"), pseudonym(mrn, secret).alias("patient_key"),
        "source_system", "unit", "sampling_rate", "observation_time", "samples",
    )


def publish(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``research_rows`` by day to a new folder and read them back."""
    rows.hint("rebalance", "obs_date").write.partitionBy("obs_date").parquet(out_dir)
    return rows.sparkSession.read.schema(DATASET).parquet(out_dir).select(*rows.columns)
