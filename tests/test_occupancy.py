"""Attribution by bed stay against a scan of all stays, over made-up tables."""

import datetime as dt
import random

from bedside import schemas
from bedside.operators import asof, attribution
from bedside.sources.lookup import LookupTables

START = dt.datetime(2023, 6, 1)


def made_up_tables(spark, rng):
    beds = ["B1", "B2", " B1", None]
    visits = [(v, rng.choice([1, 2, 3, 42]), f"C{v}", rng.choice([None, START])) for v in range(1, 90)]
    rows = []
    for _ in range(160):
        admission = START + dt.timedelta(seconds=rng.randrange(500 * 86_400), microseconds=rng.choice([0, 0, 500_000]))
        if rows and rng.random() < 0.2:
            admission = rng.choice(rows)[3] or admission  # a tie
        lasts = dt.timedelta(seconds=rng.choice([0, 0.25, 86_400, 3e6, 5e7, -9_000]) * rng.choice([1, rng.random()]))
        discharge = rng.choice([None, admission + lasts, admission + lasts])
        rows.append((len(rows), rng.randint(1, 95), rng.randrange(5), rng.choice([admission] * 9 + [None]), discharge))
    rows += [(200 + n, *row[1:]) for n, row in enumerate(rows[:20])]  # recorded twice
    tables = LookupTables(
        mrn=spark.createDataFrame([(i, f"M{i}", None) for i in (1, 2, 3)], schemas.MRN),
        hospital_visit=spark.createDataFrame(visits, schemas.HOSPITAL_VISIT),
        location_visit=spark.createDataFrame(rows, schemas.LOCATION_VISIT),
        bed_location=spark.createDataFrame(list(enumerate(beds)), schemas.BED_LOCATION),
    )
    known = {v: csn for v, mrn, csn, _ in visits if mrn != 42}
    return tables, [(beds[bed], v, known[v], a, b) for _, v, bed, a, b in rows if v in known and bed < 4]


def in_bed(stays, bed, t):
    best = None
    for where, visit, csn, admission, discharge in stays:
        if where == bed is not None and admission and t - dt.timedelta(days=364) <= admission <= t and (discharge is None or discharge >= t):
            best = max(best or (admission, visit, csn), (admission, visit, csn))
    return best and best[2]


def test_frames_go_to_the_patient_in_the_bed(spark):
    rng = random.Random(4)
    tables, stays = made_up_tables(spark, rng)
    moments = [t for stay in stays for t in stay[3:] if t]
    probes = []
    for n in range(1_500):
        t = rng.choice(moments) + dt.timedelta(seconds=rng.choice([-1, 0, 0, 1])) if n % 2 else START + dt.timedelta(seconds=rng.randrange(900 * 86_400))
        probes.append((n, rng.choice(["B1", "B2", " B1", "b1", None]), t.replace(microsecond=0)))
    expected = [(n, in_bed(stays, bed, t)) for n, bed, t in probes]
    frames = spark.createDataFrame(probes, "message_id long, location_key string, probe_time timestamp_ntz")
    for budget in (asof.DEFAULT_MAX_BROADCAST_BYTES, 30_000):
        index = attribution.occupancy_index(tables, max_broadcast_bytes=budget)
        assert sorted((r.message_id, r.csn) for r in attribution.attribute(frames, index).collect()) == expected
    assert len({csn for _, csn in expected}) > 30
