"""Audits and summaries of an export run, for monitoring and requests.

Every report is a grouped aggregation whose partial aggregates run before the
shuffle, so a bed, file or encounter holding a large share of the rows is
reduced map-side instead of gathering in one task.  Distinct counts that a
dashboard only needs roughly use mergeable sketches (HLL, t-digest-like
``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.functions import times
from bedside.operators import asof, attribution, decode
from bedside.session import materialize, measured_bytes

# Stands for the bed or patient with the most rows where none is named.
BUSIEST = "<the one with most rows>"


def export_file_manifest(rows: DataFrame) -> DataFrame:
    """Per export file: its name parts, row and sample counts, time span, patients."""
    return rows.groupBy("file_name").agg(
        F.first("obs_date").alias("obs_date"),
        F.first("csn").alias("csn"),
        F.first("source_name").alias("source_name"),
        F.first("unit_name").alias("unit_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.coalesce(F.col("sample_count"), F.lit(0))).cast("bigint").alias("sample_count"),
        F.min("observation_time").alias("first_time"),
        F.max("observation_time").alias("last_time"),
        F.countDistinct("mrn").alias("mrn_count"),
    )


def export_reconciliation(messages: DataFrame, classified: DataFrame) -> DataFrame:
    """One row: input rows against exported rows and rejects by reason."""
    r = F.col("reject_reason")
    by_reason = classified.agg(
        F.count_if(r.isNull()).alias("exported_rows"),
        F.count_if(r == "bad_payload").alias("bad_payload"),
        F.count_if(r == "bad_time").alias("bad_time"),
        F.count_if(r == "no_match").alias("no_match"),
    )
    inputs = messages.agg(F.count(F.lit(1)).alias("input_rows"))
    # Two one-row aggregates side by side, joined on a constant key.
    return (
        inputs.withColumn("_k", F.lit(1))
        .join(by_reason.withColumn("_k", F.lit(1)), "_k")
        .select(
            "input_rows",
            F.col("exported_rows").cast("bigint"),
            F.col("bad_payload").cast("bigint"),
            F.col("bad_time").cast("bigint"),
            F.col("no_match").cast("bigint"),
        )
    )


def reject_summary_by_day(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per arrival day (UTC) and reason."""
    day = times.instant_to_local(F.col("received_at"), "UTC").cast("date")
    return (
        quarantine.withColumn("arrival_date", day)
        .groupBy("arrival_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("message_id").alias("distinct_messages"))
    )


def attribution_coverage_by_bed_day(attributed: DataFrame) -> DataFrame:
    """Per bed text and day: valid frames, matched, unmatched, distinct encounters."""
    matched = F.col("hospital_visit_id").isNotNull()
    return (
        attributed.groupBy(F.col("location_key").alias("location_string"), "obs_date")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if(matched).alias("matched"),
            F.countDistinct(F.when(matched, F.col("csn"))).alias("encounters"),
        )
        .select(
            "location_string",
            "obs_date",
            "frames",
            F.col("matched").cast("bigint"),
            (F.col("frames") - F.col("matched")).cast("bigint").alias("unmatched"),
            "encounters",
        )
    )


def encounter_signal_summary(rows: DataFrame) -> DataFrame:
    """Per encounter: frames, samples, days, sources, units and time span."""
    return rows.groupBy("csn").agg(
        F.max("mrn").alias("mrn"),
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.coalesce(F.col("sample_count"), F.lit(0))).cast("bigint").alias("samples"),
        F.countDistinct("obs_date").alias("days"),
        F.countDistinct("source_name").alias("sources"),
        F.countDistinct("unit_name").alias("units"),
        F.min("observation_time").alias("first_time"),
        F.max("observation_time").alias("last_time"),
    )


def source_unit_daily_volume(rows: DataFrame) -> DataFrame:
    """Daily export volume per source system and unit."""
    return rows.groupBy("obs_date", "source_name", "unit_name").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.coalesce(F.col("sample_count"), F.lit(0))).cast("bigint").alias("samples"),
        F.countDistinct("csn").alias("encounters"),
    )


def late_frame_report(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per observation day: frames, frames that arrived on a later day, worst delay."""
    arrival_day = times.instant_to_local(F.col("received_at"), zone).cast("date")
    delay = (F.unix_micros(F.col("received_at")) - times.epoch_micros(F.col("observation_time"))) / F.lit(1e6)
    return rows.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(arrival_day > F.col("obs_date")).cast("bigint").alias("late_frames"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def attribution_changes(exported: DataFrame, index: asof.IntervalIndex) -> DataFrame:
    """Frames of an earlier export whose encounter or patient cell would now differ, by day and change.

    ``exported`` are rows of that export's row table; frames that no visit claims any
    more have null new cells.
    """
    frames = exported.select(
        "obs_date", F.col("csn").alias("old_csn"), F.col("mrn").alias("old_mrn"),
        F.col("location_string").alias("location_key"), "probe_time",
    )
    now = attribution.attribute(frames, index)
    found = F.col("hospital_visit_id").isNotNull()
    cells = now.withColumns({"new_csn": F.col("csn"), "new_mrn": F.when(found, F.coalesce("mrn", F.lit("")))})
    same = F.col("old_csn").eqNullSafe(F.col("new_csn")) & F.col("old_mrn").eqNullSafe(F.col("new_mrn"))
    return cells.filter(~same).groupBy("obs_date", "old_csn", "old_mrn", "new_csn", "new_mrn").agg(
        F.count(F.lit(1)).alias("frames")
    )


def interleaved_channel_files(rows: DataFrame) -> DataFrame:
    """Export files mixing two or more monitor channels.

    ``collect_set`` is bounded by the few distinct channels of a file and is
    deduplicated map-side, so it never gathers a file's rows.
    """
    return (
        rows.groupBy("file_name")
        .agg(
            F.countDistinct("channel").alias("channels"),
            F.sort_array(F.collect_set("channel")).alias("channel_list"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("channels") >= 2)
    )


def approx_encounters_by_day(rows: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per day: exact frames, HLL estimates of distinct encounters and patients.

    DataSketches HLL keeps exact coupons for small counts, so estimates below
    a few hundred are exact in practice; at ``lg_config_k=12`` the relative error
    of larger counts is about 1.6 %.
    """
    patient = F.when(F.col("mrn") != F.lit(""), F.col("mrn"))
    return rows.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("frames"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("csn"), lg_config_k)).alias("encounters_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(patient, lg_config_k)).alias("patients_est"),
    )


def arrival_lag_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per observation day: frames and approximate p50, p95, p99 arrival lag (s)."""
    lag = F.unix_micros(F.col("received_at")) / F.lit(1e6) - F.col("observation_time")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (
        valid.groupBy("obs_date")
        .agg(F.count(F.lit(1)).alias("frames"), q.alias("_q"))
        .select(
            "obs_date",
            "frames",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with copies and distinct bodies.

    Ids are counted first; only the bodies of repeated ids then travel through
    the distinct count, so the large bodies of single deliveries never shuffle.
    """
    repeated = (
        messages.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("copies") >= 2)
    )
    bodies = (
        messages.join(repeated.select("message_id"), "message_id", "left_semi")
        .groupBy("message_id")
        .agg(F.countDistinct("value").alias("distinct_bodies"))
    )
    return repeated.join(bodies, "message_id").select(
        "message_id", "copies", "distinct_bodies", "first_received", "last_received"
    )


def message_field_census(messages: DataFrame) -> DataFrame:
    """Top-level keys and JSON types of well-formed bodies, with message counts."""
    is_object = F.col("value").rlike(r"^[ \t\r\n]*\{")
    fields = F.explode(F.try_variant_get(F.col("_body"), "$", "map<string,variant>"))
    exploded = (
        decode.with_body(messages).select("_body", is_object.alias("_obj"))
        .filter(F.col("_body").isNotNull() & F.col("_obj"))
        .select(fields.alias("field_name", "v"))
    )
    kind = F.schema_of_variant(F.col("v"))
    json_type = (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT<"), "object")
        .when(kind.startswith("ARRAY<"), "array")
        .otherwise("number")
    )
    return exploded.groupBy("field_name", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def patient_waveform_extract(rows: DataFrame, mrn: str | None, first_day: str, last_day: str) -> DataFrame:
    """Export rows of one patient (exact text) with observation day in range.

    A null ``mrn`` matches nothing.  For ``BUSIEST`` the patient with the most export rows is taken, joined in
    as a one-row table rather than collected.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    in_range = rows.filter(F.col("obs_date").between(lo, hi))
    cols = ["message_id", "file_name", "csn", "mrn", "units", "samplingRate", "observationTime", "waveformData"]
    if mrn is not BUSIEST:
        return in_range.filter(F.col("mrn") == F.lit(mrn)).select(*cols)
    top = (
        rows.filter(F.col("mrn") != "")
        .groupBy("mrn")
        .count()
        .orderBy(F.col("count").desc(), F.col("mrn"))
        .limit(1)
        .select("mrn")
    )
    return in_range.join(F.broadcast(top), "mrn", "left_semi").select(*cols)


def stays_by_visit_bed(location_visit: DataFrame, beds: DataFrame) -> DataFrame:
    """Per (visit, bed text): its stays' arrival and departure times, as an array.

    A visit has few stays per bed, so the array is small; grouping happens on
    the lookup data, never on frames.
    """
    stays = location_visit.join(beds, "location_id", "inner")
    return stays.groupBy("hospital_visit_id", "location_string").agg(
        F.collect_list(F.struct(F.col("admission_datetime").alias("a"), F.col("discharge_datetime").alias("d"))).alias(
            "stays"
        )
    )


def discharged_bed_attribution(
    matched: DataFrame, stays: DataFrame, max_broadcast_bytes: int = asof.DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Matched frames whose chosen visit was not in that bed at the probe time."""
    stays = materialize(stays, "visit-bed-stays")
    right = F.broadcast(stays) if measured_bytes(stays) <= max_broadcast_bytes else stays
    joined = matched.join(right, ["hospital_visit_id", "location_string"], "left")
    t = F.col("probe_time")
    covered = F.exists(
        F.coalesce(F.col("stays"), F.array()),
        lambda s: (s["a"] <= t) & (s["d"].isNull() | (t <= s["d"])),
    )
    last_discharge = F.array_max(
        F.transform(F.filter(F.coalesce(F.col("stays"), F.array()), lambda s: s["d"] < t), lambda s: s["d"])
    )
    return joined.filter(~F.coalesce(covered, F.lit(False))).select(
        "message_id", "location_string", "probe_time", "hospital_visit_id", "csn", last_discharge.alias("last_discharge")
    )


def lookback_miss_frames(unmatched: DataFrame, history: DataFrame) -> DataFrame:
    """Unmatched frames at beds that had a visit before, with its start and age in days.

    The last start up to each frame comes from the same as-of join as the
    attribution, over intervals that run from one start at a bed to the next with
    no look-back limit.
    """
    frames = materialize(unmatched.filter(F.col("location_string").isNotNull()), "unmatched-frames")
    newest = frames.agg(F.max("probe_time").cast("string")).first()[0]
    starts = history.filter(F.col("valid_from").isNotNull()).select("location_string", "valid_from").distinct()
    following = F.lead("valid_from").over(Window.partitionBy("location_string").orderBy("valid_from"))
    intervals = starts.select(
        F.col("location_string").alias("bed"), F.col("valid_from").alias("last_valid_from"),
        following.alias("next_start"), F.lit(newest).cast("timestamp_ntz").alias("newest"),
    )
    index = asof.build_index(intervals, key="bed", start="last_valid_from", end="next_start", stop="newest")
    found = asof.asof_join(frames, "location_string", "probe_time", index).filter(F.col("last_valid_from").isNotNull())
    gap = F.extract(F.lit("DAY"), F.col("probe_time") - F.col("last_valid_from")).cast("int")
    return found.select("message_id", "location_string", "probe_time", "last_valid_from", gap.alias("gap_days"))
