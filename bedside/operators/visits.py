"""The visit history the attribution searches, and the lookups over it.

The history is patients joined to their visits, to the visits' bed stays and to
the beds' names (all inner joins).  A visit with no patient row, a stay with no
visit and a stay with no bed all drop out, so an older visit can win a bed.
Bed text is compared exactly: case, spaces and code points all count.

Every function takes ``LookupTables`` or a history DataFrame and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.functions.times import LOOKBACK_DAYS
from bedside.sources.lookup import LookupTables

HISTORY_COLUMNS = [
    "location_visit_id",
    "hospital_visit_id",
    "location_id",
    "location_string",
    "mrn",
    "nhs_number",
    "encounter",
    "valid_from",
]


def patient_visit_join(tables: LookupTables) -> DataFrame:
    """Each hospital visit with its patient's record (inner join on ``mrn_id``)."""
    return tables.hospital_visit.join(tables.mrn, "mrn_id", "inner").select(
        "hospital_visit_id", "mrn_id", "mrn", "nhs_number", "encounter", "valid_from"
    )


def visit_stay_join(tables: LookupTables) -> DataFrame:
    """Every recorded bed stay of those visits; stays recorded twice stay twice."""
    stays = tables.location_visit.select("location_visit_id", "hospital_visit_id", "location_id")
    return stays.join(patient_visit_join(tables), "hospital_visit_id", "inner").select(
        "location_visit_id",
        "hospital_visit_id",
        "location_id",
        "mrn_id",
        "mrn",
        "nhs_number",
        "encounter",
        "valid_from",
    )


def stay_location_join(tables: LookupTables) -> DataFrame:
    """The visit history: each patient stay with its bed's exact text."""
    return visit_stay_join(tables).join(tables.bed_location, "location_id", "inner").select(
        *HISTORY_COLUMNS
    )


def location_filter(history: DataFrame, location) -> DataFrame:
    """History rows of one bed, matched by exact text; a null bed matches nothing.

    ``location`` is a string or a one-column DataFrame of bed texts, which is
    joined rather than collected.
    """
    cols = ["location_visit_id", "hospital_visit_id", "location_string", "encounter", "mrn", "valid_from"]
    if isinstance(location, DataFrame):
        beds = location.select(F.col(location.columns[0]).alias("location_string")).distinct()
        return history.join(F.broadcast(beds), "location_string", "inner").select(*cols)
    if location is None:
        return history.filter(F.lit(False)).select(*cols)
    return history.filter(F.col("location_string") == F.lit(location)).select(*cols)


def visit_time_filter(history: DataFrame, lo, hi) -> DataFrame:
    """History rows whose visit started in ``[lo, hi]``, fractions compared exactly."""
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    return history.filter(F.col("valid_from").between(lo_c, hi_c)).select(
        "location_visit_id", "hospital_visit_id", "location_string", "encounter", "mrn", "valid_from"
    )


def identity_project(history: DataFrame) -> DataFrame:
    """The identity triple the lookup returns, per history row."""
    return history.select(
        "location_visit_id", "mrn", "nhs_number", F.col("encounter").alias("csn")
    )


def distinct_visits(history: DataFrame) -> DataFrame:
    """One row per (bed text, visit) with a start time; repeated stays collapse.

    A visit's start, encounter and patient depend on the visit alone, so the
    grouping keeps them with ``first``.
    """
    return (
        history.filter(F.col("valid_from").isNotNull() & F.col("location_string").isNotNull())
        .groupBy("location_string", "hospital_visit_id")
        .agg(
            F.first("valid_from").alias("valid_from"),
            F.first("encounter").alias("csn"),
            F.first("mrn").alias("mrn"),
            F.first("nhs_number").alias("nhs_number"),
        )
    )


def visits_by_recency(history: DataFrame) -> DataFrame:
    """Rank each bed's visits from newest start, ties to the greater visit id."""
    w = Window.partitionBy("location_string").orderBy(
        F.col("valid_from").desc(), F.col("hospital_visit_id").desc()
    )
    return distinct_visits(history).select(
        "location_string",
        "hospital_visit_id",
        "valid_from",
        "csn",
        "mrn",
        F.row_number().over(w).cast("int").alias("recency_rank"),
    )


def latest_visit(history: DataFrame, at, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each bed's latest visit started in ``[at - lookback, at]``, ties to the greater id.

    A single aggregation with ``max_by`` over the (start, id) pair: the partial
    aggregate runs before the shuffle, so one bed never gathers its rows in one
    place.
    """
    at_c = F.lit(at).cast("timestamp_ntz")
    lo_c = at_c - F.make_dt_interval(F.lit(lookback_days))
    cand = history.filter(F.col("valid_from").between(lo_c, at_c) & F.col("location_string").isNotNull())
    key = F.struct(F.col("valid_from"), F.col("hospital_visit_id"))
    row = F.struct("hospital_visit_id", "valid_from", F.col("encounter").alias("csn"), "mrn", "nhs_number")
    best = cand.groupBy("location_string").agg(F.max_by(row, key).alias("w"))
    return best.select(
        "location_string",
        "w.hospital_visit_id",
        "w.valid_from",
        "w.csn",
        "w.mrn",
        "w.nhs_number",
    )


def start_winners(history: DataFrame) -> DataFrame:
    """Per bed and start time, the visit the tie-break picks (greatest id)."""
    visits = distinct_visits(history)
    row = F.struct("hospital_visit_id", "csn", "mrn", "nhs_number")
    return (
        visits.groupBy("location_string", "valid_from")
        .agg(F.max_by(row, F.col("hospital_visit_id")).alias("w"), F.count(F.lit(1)).alias("visit_count"))
        .select("location_string", "valid_from", "visit_count", "w.*")
    )


def visit_start_ties(history: DataFrame) -> DataFrame:
    """Beds and start times shared by two or more distinct visits."""
    return start_winners(history).filter(F.col("visit_count") >= 2).select(
        "location_string",
        "valid_from",
        F.col("visit_count").cast("bigint"),
        F.col("hospital_visit_id").alias("winner_visit_id"),
        F.col("csn").alias("winner_csn"),
    )


def bed_visit_intervals(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per bed, the interval in which each visit is the one attribution chooses.

    A visit owns ``[valid_from, next start at the bed)`` (open-ended for the
    latest), and only while the probe time is within ``lookback_days`` of its
    start (``lookback_end``).  The window runs over the lookup data only, one
    row per distinct start per bed, never over frames.
    """
    # One shuffle, by bed, serves both the grouping and the window.
    starts = history.filter(F.col("valid_from").isNotNull() & F.col("location_string").isNotNull()).repartition("location_string")
    visit = F.struct("hospital_visit_id", F.col("encounter").alias("csn"), "mrn", "nhs_number")
    winners = starts.groupBy("location_string", "valid_from").agg(F.max_by(visit, "hospital_visit_id").alias("w")).select(
        "location_string", "valid_from", "w.*"
    )
    w = Window.partitionBy("location_string").orderBy("valid_from")
    return winners.select(
        "location_string",
        F.col("valid_from").alias("interval_start"),
        "hospital_visit_id",
        "csn",
        "mrn",
        "nhs_number",
        F.lead("valid_from").over(w).alias("interval_end"),
        (F.col("valid_from") + F.make_dt_interval(F.lit(lookback_days))).alias("lookback_end"),
    )


def start_intervals(history: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """As ``bed_visit_intervals``, but with all ``visits`` that start at the same time, greatest id first.

    ``history`` also needs ``arrived_at``.
    """
    starts = history.filter(F.col("valid_from").isNotNull() & F.col("location_string").isNotNull()).repartition("location_string")
    visit = F.struct("hospital_visit_id", F.col("encounter").alias("csn"), "mrn", "nhs_number", "arrived_at")
    grouped = starts.groupBy("location_string", F.col("valid_from").alias("interval_start")).agg(
        F.sort_array(F.collect_set(visit), asc=False).alias("visits")
    )
    w = Window.partitionBy("location_string").orderBy("interval_start")
    return grouped.withColumns({
        "interval_end": F.lead("interval_start").over(w),
        "lookback_end": F.col("interval_start") + F.make_dt_interval(F.lit(lookback_days)),
    })


def lookup_orphans(tables: LookupTables) -> DataFrame:
    """Counts of lookup rows the attribution skips for a missing reference or start."""
    mrn_ids = tables.mrn.select("mrn_id").distinct()
    visit_ids = tables.hospital_visit.select("hospital_visit_id").distinct()
    bed_ids = tables.bed_location.select("location_id").distinct()
    no_patient = tables.hospital_visit.join(mrn_ids, "mrn_id", "left_anti")
    no_visit = tables.location_visit.join(visit_ids, "hospital_visit_id", "left_anti")
    no_bed = tables.location_visit.join(bed_ids, "location_id", "left_anti")
    no_start = tables.hospital_visit.filter(F.col("valid_from").isNull())

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check_name"), "rows")

    return (
        counted(no_patient, "visit_without_patient")
        .unionByName(counted(no_visit, "stay_without_visit"))
        .unionByName(counted(no_bed, "stay_without_bed"))
        .unionByName(counted(no_start, "visit_without_start"))
    )


def location_string_variants(beds: DataFrame) -> DataFrame:
    """Bed texts that differ only in case or surrounding white space."""
    keyed = beds.filter(F.col("location_string").isNotNull()).select(
        "location_id",
        "location_string",
        F.lower(F.regexp_replace(F.col("location_string"), r"^\s+|\s+$", "")).alias("variant_key"),
    )
    counts = keyed.groupBy("variant_key").agg(
        F.countDistinct("location_string").alias("variant_count")
    )
    return (
        keyed.join(counts, "variant_key", "inner")
        .filter(F.col("variant_count") >= 2)
        .select("location_id", "location_string", "variant_key", F.col("variant_count").cast("bigint"))
    )
