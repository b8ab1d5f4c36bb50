"""Export lines and file names of hand-made messages, written out by hand."""

import json

from cases import lookup_tables

from bedside.operators import attribution
from bedside.plans import batch, pipeline
from bedside.sinks import files
from bedside.streaming import export as stream
from bedside.streaming.compaction import publish_daily_files

# 2024-01-02 12:00:01 UTC and some readings, all made up for the tests.
FRAMES = [
    ('"unit": "mL/s", "samplingRate": 300, "numericValues": {"value": [0.5, 1, null]}',
     "C11,M2,mL/s,300,1704196801,\"[0.5, 1, None]\"\r\n", "2024-01-02.C11.S.mL/s.csv"),
    ('"samplingRate": 300.0', "C11,M2,,300.0,1704196801,\r\n", "2024-01-02.C11.S..csv"),
    ('"unit": "a\\"b", "numericValues": {"value": []}', "C11,M2,\"a\"\"b\",,1704196801,[]\r\n", "2024-01-02.C11.S.a\"b.csv"),
    ('"unit": null, "numericValues": {}', "C11,M2,,,1704196801,\r\n", "2024-01-02.C11.S.None.csv"),
    ('"unit": "x", "unit": "y"', "C11,M2,y,,1704196801,\r\n", "2024-01-02.C11.S.y.csv"),
]
HEAD = '{"mappedLocationString": "BED-A", "observationTime": 1704196801, "sourceSystem": "S", '


def messages(spark, bodies):
    rows = spark.createDataFrame([(n, body) for n, body in enumerate(bodies)], "message_id long, value string")
    return rows.selectExpr("message_id", "timestamp'2024-01-03 00:00:00' AS received_at", "value")


def test_lines_and_names(spark):
    index = attribution.visit_index(lookup_tables(spark))
    feed = messages(spark, [HEAD + fields + "}" for fields, _, _ in FRAMES])
    rows = pipeline.classify(feed, index).orderBy("message_id").select("line", "file_name", "reject_reason").collect()
    assert [tuple(r) for r in rows] == [(line, name, None) for _, line, name in FRAMES]


def test_exports_without_rejects_exports_or_rows(spark, scratch):
    tables, good = lookup_tables(spark), HEAD + '"unit": "x"}'
    for name, bodies, counts in (("clean", [good], (1, 0)), ("bad", ["{bad"], (0, 1)), ("none", [], (0, 0))):
        run = batch.run_batch_export(spark, messages(spark, bodies), tables, f"{scratch}/{name}")
        assert (run.exports.count(), run.quarantine.count()) == counts
        again = batch.run_backfill(spark, messages(spark, bodies), tables, f"{scratch}/{name}", "2023-01-01", "2023-01-02")
        assert again.count() == 0


def test_stream_publishes_the_batch_files(spark, scratch):
    """With an empty arrival, a late frame and a second checkpoint."""
    tables, out = lookup_tables(spark), stream.StreamOutput(f"{scratch}/out")
    frame = lambda seconds: json.dumps(
        {"mappedLocationString": "BED-A", "observationTime": 1704196801 + seconds, "sourceSystem": "S", "unit": "x"}
    )
    arrivals = [[frame(86_400), frame(0)], [], [frame(5)], [frame(90_000)]]
    schema = messages(spark, []).schema
    for n, bodies in enumerate(arrivals):
        inbox, checkpoint = (f"{scratch}/{name}-{n == 3}" for name in ("inbox", "checkpoint"))
        messages(spark, bodies).coalesce(1).write.mode("append").parquet(inbox)
        feed = spark.readStream.schema(schema).parquet(inbox)
        stream.start_stream_export(spark, feed, lambda: tables, out.out_dir, checkpoint, available_now=True).awaitTermination()
        manifest = publish_daily_files(spark, out, f"{scratch}/published")
        unchanged = publish_daily_files(spark, out, f"{scratch}/published")
        assert sorted(manifest.collect()) == sorted(unchanged.collect())
    whole = batch.run_batch_export(spark, messages(spark, sum(arrivals, [])), tables, f"{scratch}/batch")
    read = lambda folder, rows: {r.file_name: open(f"{folder(r)}/{r.path}", newline="").read() for r in rows.collect()}
    published = read(lambda r: f"{scratch}/published/files/{r.generation}", manifest)
    assert published == read(lambda r: whole.files_dir, whole.manifest) and len(published) == 2


def test_a_changed_visit_is_seen(spark, scratch):
    from bedside.sources import lookup

    folder, tables = f"{scratch}/my tables", lookup_tables(spark)
    for name, df in tables.as_dict().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    feed = messages(spark, [HEAD + '"unit": "x"}'])
    csn = lambda: pipeline.classify(feed, attribution.visit_index(lookup.read_lookup_tables(spark, folder))).first().csn
    assert csn() == "C11"
    tables.hospital_visit.filter("encounter != 'C11'").write.mode("overwrite").parquet(f"{folder}/hospital_visit.parquet")
    assert csn() == "C10"


def test_paths_without_a_scheme_are_qualified(spark):
    assert files.qualified(spark, "/some/folder") == "file:/some/folder"
