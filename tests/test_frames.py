"""Payload, validation and export cases on hand-made messages."""

import datetime as dt
import json

import cases
from pyspark.sql import functions as F

from bedside.operators import attribution, decode, reports
from bedside.plans import pipeline


def classify(spark, bodies, zone="UTC"):
    index = attribution.visit_index(cases.lookup_tables(spark))
    return pipeline.classify(cases.messages(spark, bodies), index, zone)


def one(spark, body, zone="UTC"):
    rows = classify(spark, [body], zone).collect()
    assert len(rows) == 1
    return rows[0]


def test_base_message_line_and_file(spark):
    r = one(spark, cases.body())
    assert r.reject_reason is None
    assert r.file_name == "2024-01-02.C11.mon0.mV.csv"
    assert r.line == 'C11,M2,mV,300,1704196800.25,"[0.5, 1, -2.25]"\r\n'


def test_source_and_unit_defaults(spark):
    assert one(spark, cases.body(sourceSystem=None)).file_name == "2024-01-02.C11.None.mV.csv"
    r = one(spark, cases.body(unit=None))
    assert r.file_name == "2024-01-02.C11.mon0..csv" and r.units == ""
    null_unit = cases.body().replace('"unit": "mV"', '"unit": null')
    r = one(spark, null_unit)
    assert r.file_name == "2024-01-02.C11.mon0.None.csv" and r.units == ""
    null_source = cases.body().replace('"sourceSystem": "mon0"', '"sourceSystem": null')
    assert one(spark, null_source).file_name == "2024-01-02.C11.None.mV.csv"
    assert one(spark, cases.body(unit="mL/s")).file_name == "2024-01-02.C11.mon0.mL/s.csv"


def test_rates_and_samples(spark):
    assert one(spark, cases.body(samplingRate=None)).samplingRate == ""
    assert one(spark, cases.body(samplingRate=300.0)).samplingRate == "300.0"
    assert one(spark, cases.body(numericValues=None)).waveformData == ""
    assert one(spark, cases.body(numericValues={})).waveformData == ""
    assert one(spark, cases.body(numericValues={"value": []})).line.endswith(",[]\r\n")
    assert one(spark, cases.body(numericValues={"value": [1.0]})).line.endswith(",[1.0]\r\n")
    raw = cases.body().replace("[0.5, 1, -2.25]", "[1.50, null, 0.00001]")
    assert one(spark, raw).waveformData == "[1.5, None, 1e-05]"
    null_values = cases.body().replace('{"value": [0.5, 1, -2.25]}', "null")
    assert one(spark, null_values).waveformData == ""


def test_reject_reasons(spark):
    bad_payload = [
        "{bad",
        "[1, 2]",
        "{'mappedLocationString': 'BED-A'}",
        cases.body(numericValues=[0.5]),
        cases.body(numericValues=""),
        cases.body(observationTime="1704196800"),
        cases.body(samplingRate="300"),
        cases.body(numericValues={"value": [1, "x"]}),
    ]
    bad_time = [
        cases.body(observationTime=None),
        cases.body().replace("1704196800.25", "null"),
        cases.body(observationTime=0),
        cases.body(observationTime=1704196800250),
    ]
    no_match = [cases.body().replace('"BED-A"', "null"), cases.body(mappedLocationString="bed-a")]
    rows = classify(spark, bad_payload + bad_time + no_match).orderBy("message_id").collect()
    reasons = [r.reject_reason for r in rows]
    assert reasons == ["bad_payload"] * len(bad_payload) + ["bad_time"] * len(bad_time) + ["no_match"] * 2


def test_duplicates_stay(spark):
    rows = classify(spark, [cases.body(), cases.body()]).collect()
    assert [r.reject_reason for r in rows] == [None, None]


def test_zone_moves_the_day(spark):
    r = one(spark, cases.body(observationTime=1719790200), zone="Europe/London")
    assert r.obs_date == dt.date(2024, 7, 1)


def test_unicode_escapes_decode(spark):
    raw = cases.body(unit="µV").replace("µ", "\\u00b5")
    r = one(spark, raw)
    assert r.units == "µV"


def test_decode_flags(spark):
    df = decode.decode_frames(cases.messages(spark, ["{bad", "[1]", cases.body(), cases.body(unit=5)]))
    got = [(r.decode_ok, r.type_ok) for r in df.orderBy("message_id").collect()]
    assert got == [(False, False), (False, False), (True, True), (True, False)]
    assert df.filter(~F.col("type_ok")).filter(F.col("location_string").isNotNull()).count() == 0


def test_sampling_rate_prints_its_token(spark):
    rates = {
        "300": "300", "300.0": "300.0", "123456789012345678901": "123456789012345678901", "-0.0": "-0.0",
        "1.50": "1.5", "1e-5": "1e-05", "1E400": "inf", "null": "",
    }
    feed = cases.messages(spark, [f'{{"samplingRate": {rate}}}' for rate in rates])
    got = decode.field_defaults(decode.decode_frames(feed)).orderBy("message_id").collect()
    assert [r.sampling_rate_text for r in got] == list(rates.values())


def test_census_counts_bodies_with_repeated_keys_in_any_session(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    bodies = ['{"a": 1, "b": [], "b": []}', '{"a": "x", "c": null}', "[1]", "{bad", '{"a": true, "d": {}}']
    found = reports.message_field_census(cases.messages(spark, bodies)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "boolean", 1), ("a", "number", 1), ("a", "string", 1), ("b", "array", 1), ("c", "null", 1), ("d", "object", 1),
    ]


def test_ordinary_numbers_are_not_parsed_again(spark):
    def body(samples, rate="300"):
        return cases.body().replace("[0.5, 1, -2.25]", samples).replace('"samplingRate": 300', f'"samplingRate": {rate}')

    ordinary = ["[0.50, -2.25, null]", "[1, -2, 30]", "[]", "[null]", "[" + ", ".join(["0.25"] * 20_000) + "]"]
    others = ["[0.5, 1]", "[0.5, 1.0]", "[1.0]", "[0.00001, 0.5]", "[0.12345678901234567]"]
    bodies = [body(samples) for samples in ordinary + others] + [body("[0.5]", "1.5"), body("[0.5]", "300.0")]
    frames = pipeline.checked_frames(cases.messages(spark, bodies)).orderBy("message_id").collect()
    known = [frame[decode.SAMPLES_TEXT] is not None for frame in frames]
    assert known == [True] * len(ordinary) + [False] * len(others) + [True] * 2
    assert [frame[decode.RATE_TEXT] for frame in frames][-3:] == ["300", "1.5", None]
    rows = classify(spark, bodies).orderBy("message_id").collect()
    for row, text in zip(rows, bodies):
        sent = json.loads(text)
        samples = sent["numericValues"]["value"]
        assert (row.waveformData, row.samplingRate) == (str(samples), str(sent["samplingRate"]))
        assert row.sample_count == len(samples)
    assert one(spark, body('"[0.5]"')).reject_reason == "bad_payload"
