"""The attribution's boundary cases and a brute-force comparison."""

import datetime as dt
import random

import cases
from pyspark.sql import functions as F

from bedside.operators import asof, attribution, visits
from bedside.plans import pipeline
from bedside.sources.lookup import LookupTables
from bedside import schemas


def test_join_cases(spark):
    bodies = [
        cases.body(mappedLocationString=loc, observationTime=t) for loc, t, _ in cases.JOIN_CASES
    ]
    index = attribution.visit_index(cases.lookup_tables(spark))
    got = pipeline.classify(cases.messages(spark, bodies), index).orderBy("message_id").collect()
    assert [r.csn for r in got] == [c for _, _, c in cases.JOIN_CASES]
    assert got[-1].file_name.startswith("2024-01-03.")


def test_slices_equal_one_broadcast(spark):
    tables = cases.lookup_tables(spark)
    bodies = [cases.body(mappedLocationString=loc, observationTime=t) for loc, t, _ in cases.JOIN_CASES]
    frames = pipeline.checked_frames(cases.messages(spark, bodies))
    small = attribution.visit_index(tables)
    big = attribution.visit_index(tables, max_broadcast_bytes=300)
    assert small.slices == 1 and big.slices > asof.SLICES_AT_ONCE
    a = attribution.attribute(frames, small).select("message_id", "csn").collect()
    b = attribution.attribute(frames, big).select("message_id", "csn").collect()
    assert sorted(a) == sorted(b)


def brute_force(history_rows, probes):
    """For each probe, scan every visit: latest start in [t - 364 d, t], ties to greater id."""
    out = []
    for pid, loc, t in probes:
        best = None
        for hv, bed, start, csn in history_rows:
            if bed != loc or start is None:
                continue
            if t - dt.timedelta(days=364) <= start <= t:
                key = (start, hv)
                if best is None or key > best[0]:
                    best = (key, csn)
        out.append((pid, best[1] if best else None))
    return sorted(out, key=lambda r: r[0])


def test_random_tables_match_brute_force(spark):
    rng = random.Random(5)
    beds = ["B1", "B2", "B3", " B1", "b1"]
    base = dt.datetime(2023, 6, 1)
    mrn = spark.createDataFrame([(i, f"M{i}", None) for i in range(1, 6)], schemas.MRN)
    hv_rows, lv_rows, history = [], [], []
    for hv in range(1, 80):
        start = None if rng.random() < 0.05 else base + dt.timedelta(seconds=rng.randrange(0, 500 * 86400), microseconds=rng.choice([0, 0, 500000]))
        if rng.random() < 0.1 and history:
            start = rng.choice(history)[2]  # a tie on the start time
        mrn_id = rng.choice([1, 2, 3, 4, 5, 42])
        hv_rows.append((hv, mrn_id, f"C{hv}", start))
        for _ in range(rng.choice([1, 1, 2])):
            bed_id = rng.randrange(0, len(beds))
            lv_rows.append((len(lv_rows) + 1, hv, bed_id, None, None))
            if mrn_id != 42:
                history.append((hv, beds[bed_id], start, f"C{hv}"))
    tables = LookupTables(
        mrn=mrn,
        hospital_visit=spark.createDataFrame(hv_rows, schemas.HOSPITAL_VISIT),
        location_visit=spark.createDataFrame(lv_rows, schemas.LOCATION_VISIT),
        bed_location=spark.createDataFrame(list(enumerate(beds)), schemas.BED_LOCATION),
    )
    probes = [
        (i, rng.choice(beds + ["B9"]), base + dt.timedelta(seconds=rng.randrange(0, 900 * 86400)))
        for i in range(400)
    ]
    probe_df = spark.createDataFrame(probes, "message_id long, location_key string, probe_time timestamp_ntz")
    for budget in (asof.DEFAULT_MAX_BROADCAST_BYTES, 20_000):
        index = attribution.visit_index(tables, max_broadcast_bytes=budget)
        got = sorted((r.message_id, r.csn) for r in attribution.attribute(probe_df, index).collect())
        assert got == brute_force(history, probes)


def test_latest_visit_matches_bed_intervals(spark):
    history = visits.stay_location_join(cases.lookup_tables(spark))
    at = "2024-01-02 12:00:00"
    got = {r.location_string: r.csn for r in visits.latest_visit(history, at).collect()}
    assert got == {"BED-A": "C11", "BED-B": "C12", "BED-D": "C15"}
    ranks = visits.visits_by_recency(history).filter(F.col("location_string") == "BED-A").orderBy("recency_rank")
    assert [r.csn for r in ranks.collect()] == ["C11", "C10"]


def test_an_index_is_cut_to_the_times_of_the_frames(spark):
    """Only one of 300 visits at two beds can match these frames, so no other is broadcast."""
    visits = [(bed, day, day + 1, 400) for bed in ("A", "B") for day in range(150)]
    at = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval({})"
    intervals = spark.createDataFrame(visits, "location_string string, a int, b int, c int").selectExpr(
        "location_string", "a AS visit", *[f"{at.format(x)} AS {name}" for x, name in (("a", "interval_start"), ("b", "interval_end"), ("c", "lookback_end"))]
    )
    frames = spark.createDataFrame([("A", 70, 3), ("A", 70, 9), ("C", 70, 3), (None, 70, 3)], "bed string, day int, hour int").selectExpr(
        "bed", "hour", f"{at.format('day, hour')} AS t"
    )
    index = asof.build_index(intervals)
    part = asof.index_for(frames, "bed", "t", index)
    assert [(r.location_string, r.visit) for r in part.buckets.collect()] == [("A", 70)]
    rows = [sorted(map(str, asof.asof_join(frames, "bed", "t", some).collect())) for some in (index, part)]
    assert rows[0] == rows[1]
