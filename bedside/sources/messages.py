"""The raw waveform feed, read in batch or as a stream with a fixed schema.

Bodies are kept byte for byte as text, including ones that are not JSON; no
schema is ever inferred from them.  Later steps accept any DataFrame with the
``message_id``, ``received_at`` and ``value`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas


def messages_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/waveform_messages.parquet"


def stream_pattern(tables_dir: str) -> str:
    """The feed for a streaming read, which takes a single file only by a pattern: one that fits no other name."""
    path = messages_path(tables_dir)
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Batch read of the feed (Parquet) with the explicit message schema.

    With ``min_partitions``, an input that the scan splits into fewer
    partitions (a small feed in one large row group) is spread round-robin so
    that decoding uses the whole cluster.  A large feed already scans in many
    more partitions and is left alone.
    """
    df = spark.read.schema(schemas.MESSAGES).parquet(path)
    return spread(df, min_partitions) if min_partitions else df


def spread(messages: DataFrame, min_partitions: int) -> DataFrame:
    """Deal messages round-robin over ``min_partitions`` where their scan yields fewer."""
    return messages.repartition(min_partitions) if messages.rdd.getNumPartitions() < min_partitions else messages


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Messages saved as text, one body per line; they have no id or time of arrival."""
    none = [F.lit(None).cast(schemas.MESSAGES[name].dataType).alias(name) for name in ("message_id", "received_at")]
    return spark.read.text(path).select(*none, "value")


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the feed folder; new Parquet files become new batches."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
