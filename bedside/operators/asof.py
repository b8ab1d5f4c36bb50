"""Backward as-of join of probe rows to per-key validity intervals.

Spark has no as-of join, and a range join followed by ``row_number`` compares
every probe with every candidate of its key.  Here the right side is first
turned into disjoint intervals per key (``bed_visit_intervals``), so each probe
matches at most one interval.  The intervals are cut at the edges of
``BUCKET_DAYS``-day buckets, making the join an equi-join on ``(key, bucket)`` with
a small range check.  A bucket is long next to most intervals, so the table has
little more rows than there are intervals, whatever the number of probes.

The bucket table is written once as Parquet under the shared checkpoint folder,
read back and measured.  It is always broadcast, so probe rows, which may carry
large bodies, are never shuffled: a table of more than ``max_broadcast_bytes`` is
cut into slices below that size, which are joined one after another.  After every
``SLICES_AT_ONCE`` of them the probes are written and read back, so that executors
hold no more of the table at a time.  Probe rows are never grouped or windowed
either, so a key holding a third of all probes does not gather in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize, measured_bytes, new_run_dir, remove_run_dir, written

BUCKET_DAYS = 28
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024
SLICES_AT_ONCE = 8


@dataclass(frozen=True)
class IntervalIndex:
    """Bucketed intervals and the number of slices in which they are broadcast."""

    buckets: DataFrame
    slices: int
    path: str
    key: str
    start: str
    end: str
    stop: str
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES

    def slice(self, number: int) -> DataFrame:
        """One slice; a key's buckets are dealt over all of them."""
        place = F.pmod(F.xxhash64(self.key, "_bucket"), F.lit(self.slices))
        return self.buckets if self.slices == 1 else self.buckets.filter(place == number)

    def remove(self) -> None:
        """Delete the written table, once no job reads it any more."""
        remove_run_dir(self.buckets.sparkSession, self.path)


def bucket_of(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / BUCKET_DAYS).cast("int")


def cut_into_buckets(intervals: DataFrame, key: str, start: str, end: str, stop: str) -> DataFrame:
    """One row per interval and bucket it can match a probe in.

    An interval ``[start, end)`` can only match while the probe is also at or
    before ``stop``; buckets past either bound are not generated.
    """
    last = F.least(F.coalesce(F.col(end), F.col(stop)), F.col(stop))
    return intervals.filter(F.col(key).isNotNull() & (F.col(start) <= F.col(stop))).withColumn(
        "_bucket", F.explode(F.sequence(bucket_of(F.col(start)), bucket_of(last)))
    )


def store_index(
    buckets: DataFrame,
    key: str = "location_string",
    start: str = "interval_start",
    end: str = "interval_end",
    stop: str = "lookback_end",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> IntervalIndex:
    """Write and measure intervals that are cut into buckets already."""
    path = new_run_dir(buckets.sparkSession, "interval-index")
    stored = written(buckets, path)
    slices = max(1, -(-measured_bytes(stored) // max_broadcast_bytes))
    return IntervalIndex(stored, slices, path, key, start, end, stop, max_broadcast_bytes)


def build_index(
    intervals: DataFrame,
    key: str = "location_string",
    start: str = "interval_start",
    end: str = "interval_end",
    stop: str = "lookback_end",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> IntervalIndex:
    """Cut disjoint intervals into buckets, write and measure them."""
    return store_index(cut_into_buckets(intervals, key, start, end, stop), key, start, end, stop, max_broadcast_bytes)


def index_for(probes: DataFrame, probe_key: str, probe_time: str, index: IntervalIndex) -> IntervalIndex:
    """The part of an index that these probes can match: less to broadcast where an index is used for some of them at a time."""
    wanted = probes.groupBy(F.col(probe_key).alias("_key"), bucket_of(F.col(probe_time)).alias("_probe_bucket")).agg(
        F.min(probe_time).alias("_first"), F.max(probe_time).alias("_last")
    )
    start, end, stop = F.col(index.start), F.col(index.end), F.col(index.stop)
    within = (start <= F.col("_last")) & (end.isNull() | (end > F.col("_first"))) & (stop >= F.col("_first"))
    same = (F.col(index.key) == F.col("_key")) & (F.col("_bucket") == F.col("_probe_bucket"))
    reached = index.buckets.join(wanted, same & within, "left_semi")
    return store_index(reached, index.key, index.start, index.end, index.stop, index.max_broadcast_bytes)


def asof_join(probes: DataFrame, probe_key: str, probe_time: str, index: IntervalIndex) -> DataFrame:
    """Left-join each probe to the interval of its key that contains its time.

    Probe rows are kept one for one (duplicates stay duplicated); interval
    columns are null where nothing matches, including for a null key or time.
    A probe can match in one slice only, so the slices' columns are merged.  A
    stream goes through all slices in one pass.
    """
    bounds = {index.key: "_key", "_bucket": "_bucket"}
    found = [c for c in index.buckets.columns if c not in bounds and c not in probes.columns]
    joined = probes.withColumn("_probe_bucket", bucket_of(F.col(probe_time)))
    for number in range(index.slices):
        if number and number % SLICES_AT_ONCE == 0 and not probes.isStreaming:
            joined = materialize(joined, "partly-matched")
        part = index.slice(number)
        right = F.broadcast(part.select(*[F.col(c).alias(bounds.get(c, f"_found_{c}")) for c in [*bounds, *found]]))
        t, start, end, stop = (F.col(c) for c in (probe_time, *(f"_found_{x}" for x in (index.start, index.end, index.stop))))
        here = (
            (F.col(probe_key) == F.col("_key")) & (F.col("_probe_bucket") == F.col("_bucket"))
            & (start <= t) & (end.isNull() | (t < end)) & (t <= stop)
        )
        merged = [F.coalesce(c, f"_found_{c}") if number else F.col(f"_found_{c}") for c in found]
        joined = joined.join(right, here, "left").select(
            *probes.columns, "_probe_bucket", *[value.alias(c) for value, c in zip(merged, found)]
        )
    return joined.drop("_probe_bucket")
