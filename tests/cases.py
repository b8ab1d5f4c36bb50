"""Hand-made lookup tables and messages for the boundary cases.

All patients, visits and beds are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from bedside import schemas
from bedside.sources.lookup import LookupTables

T = dt.datetime


def lookup_tables(spark) -> LookupTables:
    mrn = spark.createDataFrame(
        [(1, "M1", "9990000001"), (2, "M2", None), (3, "M3", "9990000003")], schemas.MRN
    )
    beds = spark.createDataFrame([(i, f"BED-{c}") for i, c in enumerate("ABCDE", start=1)], schemas.BED_LOCATION)
    visits = [
        (10, 1, "C10", T(2024, 1, 1, 8, 0, 0), [1, 1]),
        (11, 2, "C11", T(2024, 1, 2, 12, 0, 0), [1]),
        (12, 3, "C12", T(2023, 1, 3, 12, 0, 0), [2]),
        (13, 1, "C13", T(2024, 1, 2, 12, 0, 0, 500000), [3]),
        (14, 2, "C14", T(2024, 1, 1, 0, 0, 0), [4]),
        (15, 3, "C15", T(2024, 1, 1, 0, 0, 0), [4]),
        (16, 99, "C16", T(2024, 1, 2, 0, 0, 0), [1]),
        (17, 3, "C17", None, [1]),
    ]
    hv = spark.createDataFrame([v[:4] for v in visits], schemas.HOSPITAL_VISIT)
    stays, sid = [], 100
    for v in visits:
        for loc in v[4]:
            stays.append((sid, v[0], loc, v[3], None))
            sid += 1
    lv = spark.createDataFrame(stays, schemas.LOCATION_VISIT)
    return LookupTables(mrn=mrn, hospital_visit=hv, location_visit=lv, bed_location=beds)


# (location or None for absent, observationTime, expected csn)
JOIN_CASES = [
    ("BED-A", 1704196799, "C10"),
    ("BED-A", 1704196800, "C11"),
    ("BED-B", 1704196800, "C12"),
    ("BED-B", 1704196800.9, "C12"),
    ("BED-B", 1704196801, None),
    ("BED-C", 1704196800.7, None),
    ("BED-C", 1704196801, "C13"),
    ("BED-D", 1704196800, "C15"),
    ("BED-E", 1704196800, None),
    (None, 1704196800, None),
    ("bed-a", 1704196800, None),
    ("BED-A", 1704196799.9999998, "C11"),
    ("BED-A", 1704240000, "C11"),
]

BASE = {
    "mappedLocationString": "BED-A",
    "observationTime": 1704196800.25,
    "sourceSystem": "mon0",
    "unit": "mV",
    "samplingRate": 300,
    "numericValues": {"value": [0.5, 1, -2.25]},
}


def body(**changes) -> str:
    """The base message with fields replaced (``None`` drops a key)."""
    msg = dict(BASE)
    for key, value in changes.items():
        if value is None:
            msg.pop(key, None)
        else:
            msg[key] = value
    return json.dumps(msg)


def messages(spark, bodies: list[str]):
    received = T(2024, 1, 2, 12, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, received, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.MESSAGES)
