"""Results do not depend on input order or partitioning; missing tables fail by name."""

import shutil

import pytest
from pyspark.sql import functions as F

from bedside import queries
from bedside.operators import attribution
from bedside.plans import pipeline
from bedside.sources import lookup, messages as msg


def summary(df):
    cols = ["message_id", "reject_reason", "csn", "file_name", "waveformData"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_partitioning_and_order_change_nothing(spark, data_root):
    d = f"{data_root}/odd"
    m = msg.read_messages(spark, msg.messages_path(d))
    index = attribution.visit_index(lookup.read_lookup_tables(spark, d))
    one = pipeline.classify(m.repartition(1), index)
    many = pipeline.classify(m.repartition(7, "value").orderBy(F.rand(3)), index)
    assert summary(one) == summary(many)
    counts = {r["k"]: r["n"] for r in one.groupBy(F.coalesce("reject_reason", F.lit("ok")).alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == m.count()


def test_missing_lookup_table_is_named(spark, data_root, scratch):
    for name in ("waveform_messages", "mrn", "hospital_visit", "location_visit"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    with pytest.raises(lookup.MissingLookupTable) as err:
        queries.lookup_table_scan(spark, scratch)
    assert "bed_location" in str(err.value)
