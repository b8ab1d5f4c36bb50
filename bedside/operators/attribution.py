"""Attribute valid frames to the encounter whose visit at the bed started last.

For a frame at bed text ``L`` with probe time ``t`` (local time cut to whole
seconds), the match is the visit-history row at exactly ``L`` with the greatest
``valid_from`` in ``[t - 364 days, t]``, ties to the greatest visit id.  Visit
starts keep their fractions, so a visit at ``12:00:00.5`` misses a frame at
``12:00:00.7`` and matches one at ``12:00:01``.

Bed arrival and discharge times are not consulted: a later visit that merely
used the bed wins, which can name the wrong patient.  ``discharged_bed`` in
``operators.reports`` lists the frames where that happens, and an index of bed
stays (``occupancy_index``) in place of the visits' avoids it.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.operators import asof, occupancy, visits
from bedside.session import materialize
from bedside.sources.lookup import LookupTables

MATCH_COLUMNS = ["hospital_visit_id", "csn", "mrn", "nhs_number", "valid_from"]


def visit_index(
    tables: LookupTables, max_broadcast_bytes: int = asof.DEFAULT_MAX_BROADCAST_BYTES
) -> asof.IntervalIndex:
    """The bucketed visit intervals of one lookup snapshot.

    Built anew on every call, so it always shows the tables as they are; a job
    builds it once and passes it on.
    """
    intervals = visits.bed_visit_intervals(visits.stay_location_join(tables))
    return asof.build_index(intervals, max_broadcast_bytes=max_broadcast_bytes)


def attribute(frames: DataFrame, index: asof.IntervalIndex, key: str = "location_key") -> DataFrame:
    """Add the match columns to each frame (null when no visit claims it).

    ``frames`` must carry ``key`` (the defaulted bed text) and ``probe_time``.
    """
    joined = asof.asof_join(frames, key, "probe_time", index)
    return joined.withColumn("valid_from", F.col("interval_start")).drop(
        "interval_start", "interval_end", "lookback_end"
    )


def occupancy_index(
    tables: LookupTables, max_broadcast_bytes: int = asof.DEFAULT_MAX_BROADCAST_BYTES
) -> asof.IntervalIndex:
    """As ``visit_index``, but a frame goes to the patient who was in the bed at its time."""
    return asof.store_index(occupancy.bed_pieces(occupancy.stays(tables)), max_broadcast_bytes=max_broadcast_bytes)


def arrival_index(
    tables: LookupTables, max_broadcast_bytes: int = asof.DEFAULT_MAX_BROADCAST_BYTES
) -> asof.IntervalIndex:
    """Visit intervals for ``attribute_as_known``; the visits need ``arrived_at``, the time their record came.

    As a stream builds them again and again, the joins shuffle these tables
    instead of sending them through the driver each time.
    """
    tables = dataclasses.replace(tables, **{
        name: getattr(tables, name).hint("merge") for name in ("hospital_visit", "mrn", "location_visit")
    })
    arrivals = tables.hospital_visit.select(F.col("hospital_visit_id").alias("_id"), "arrived_at").distinct()
    history = visits.stay_location_join(tables)
    arrived = history.join(arrivals, history["hospital_visit_id"] == arrivals["_id"])
    return asof.build_index(visits.start_intervals(arrived), max_broadcast_bytes=max_broadcast_bytes)


def attribute_as_known(frames: DataFrame, index: asof.IntervalIndex, known_by: str, key: str = "location_key") -> DataFrame:
    """As ``attribute``, but each frame only sees the visits that had arrived by its time ``known_by``.

    A frame whose latest visit had not arrived looks again just before that
    visit's start.  Each round takes only such frames, so there are as many as
    late records followed each other at a bed, and only the visits that these can
    match are broadcast.
    """
    columns, done = frames.columns, None
    waiting = frames.withColumn("_at", F.col("probe_time"))
    while True:
        part = asof.index_for(waiting, key, "_at", index)
        found = materialize(asof.asof_join(waiting, key, "_at", part), "known-visits")
        part.remove()
        known = F.try_element_at(F.filter("visits", lambda v: v["arrived_at"] <= F.col(known_by)), F.lit(1))
        # The look-back still counts from the frame's own time.
        reached = F.coalesce(F.col("probe_time") <= F.col("lookback_end"), F.lit(False))
        found = found.withColumn("_visit", F.when(reached, known))
        matches = [F.col("_visit")[c].alias(c) for c in MATCH_COLUMNS if c != "valid_from"]
        start = F.when(F.col("_visit").isNotNull(), F.col("interval_start")).alias("valid_from")
        again = reached & F.col("_visit").isNull()
        settled = found.filter(~again).select(*columns, *matches, start)
        done = settled if done is None else done.unionByName(settled)
        waiting = found.filter(again).select(*columns, (F.col("interval_start") - F.expr("INTERVAL 0.000001 SECOND")).alias("_at"))
        if waiting.isEmpty():
            return done
