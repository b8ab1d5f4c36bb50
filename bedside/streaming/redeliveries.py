"""Streamed messages without their redeliveries.

A message is delivered again when its id and body come a second time within some
hours of the delivery before.  Only the first of such a chain is passed on, in
whichever batch the others arrive; a body that changed is another message.
Messages without an id or a time of arrival are all passed on.

What is remembered are ids and hashes, one row per message, batch and slot of that many
hours, in a table whose folders are slots: a batch reads only those next to its own.
Repeats are counted before they are compared, so a message delivered any number of
times is no burden to one task, and the bodies of single deliveries aren't grouped.
A replayed batch overwrites what it had remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside import schemas

DELIVERIES = "message_id {id}, digest long, copies long, first long, last long, batch_id long, slot long"
KEY = ["message_id", "digest"]


def first_deliveries(batch: DataFrame, batch_id: int, state_dir: str, hours: float) -> DataFrame:
    """The messages of a batch that were not delivered in the ``hours`` before, nor in an earlier batch up to ``hours`` later."""
    spark, hold = batch.sparkSession, int(hours * 3_600_000_000)
    keyed = batch.withColumns({"digest": F.xxhash64("value"), "at": F.unix_micros("received_at")})
    keyed.filter("message_id IS NOT NULL AND at IS NOT NULL").groupBy(*KEY, F.floor(F.col("at") / hold).alias("slot")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("at").alias("first"), F.max("at").alias("last")
    ).write.mode("overwrite").partitionBy("slot").parquet(f"{state_dir}/delivered/batch_id={batch_id}")

    schema = DELIVERIES.format(id=batch.schema["message_id"].dataType.simpleString())
    delivered = spark.read.schema(schema).parquet(f"{state_dir}/delivered").filter(F.col("batch_id") <= batch_id)
    low, high = delivered.filter(F.col("batch_id") == batch_id).agg(F.min("slot"), F.max("slot")).first()
    if low is None:
        return batch
    earlier = F.col("batch_id") < batch_id
    message = Window.partitionBy(*KEY)
    in_order = message.orderBy("slot", "batch_id")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(earlier, F.col("first"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    repeats = F.coalesce(F.col("first") - before <= hold, F.lit(False)) | F.coalesce(after - F.col("first") <= hold, F.lit(False))
    delivered.filter(F.col("slot").between(low - 1, high + 1)).select(
        *KEY, F.col("first").alias("at"), earlier.alias("earlier"), F.sum("copies").over(message).alias("copies"),
        (~repeats).alias("is_first"),
    ).filter("copies > 1 AND NOT earlier").write.mode("overwrite").parquet(f"{state_dir}/repeated")
    repeated = spark.read.parquet(f"{state_dir}/repeated")

    columns = schemas.MESSAGES.fieldNames()
    timeless = keyed.filter("at IS NULL")
    single = keyed.filter("at IS NOT NULL").join(repeated, KEY, "left_anti")
    # Copies that arrived at the same moment are equal in all columns.
    again = keyed.join(repeated.filter("is_first"), [*KEY, "at"], "left_semi").groupBy("message_id", "received_at", "digest").agg(
        F.first("value").alias("value")
    )
    return single.select(columns).unionByName(timeless.select(columns)).unionByName(again.select(columns))
