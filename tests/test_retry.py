"""Retries of the quarantine, changed attributions, text archives, pseudonyms and the audit of late frames."""

import dataclasses
import hashlib
import hmac

from pyspark.sql import functions as F

import cases
from bedside import queries
from bedside.operators import attribution, reports, research
from bedside.plans import batch, pipeline, retry
from bedside.sources import messages as msg

# Made-up messages: two at a bed whose visit is recorded late, one that no visit ever claims, one that is broken.
BODIES = [
    cases.body(mappedLocationString="BED-A", observationTime=1704196799),
    cases.body(mappedLocationString="BED-A", observationTime=1704196800),
    cases.body(mappedLocationString="BED-D", observationTime=1704196800),
    cases.body(mappedLocationString="BED-D", observationTime=1704196800),
    cases.body(mappedLocationString="BED-E", observationTime=1704196800),
    "{bad",
]


def without_visits(tables, *ids):
    return dataclasses.replace(tables, hospital_visit=tables.hospital_visit.filter(~F.col("hospital_visit_id").isin(*ids)))


def file_lines(spark, out_dir):
    return {
        r["file_name"]: open(f"{r['folder']}/{r['path']}".removeprefix("file:"), newline="").read().splitlines()
        for r in batch.current_manifest(spark, out_dir).collect()
    }


def test_retry_adds_lines_once(spark, scratch):
    tables, messages = cases.lookup_tables(spark), cases.messages(spark, BODIES)
    out = f"{scratch}/export"
    first = batch.run_batch_export(spark, messages, without_visits(tables, 14, 15), out)
    before = file_lines(spark, out)
    assert first.exports.count() == 2 and batch.open_rejects(spark, out).count() == 4

    retried = retry.retry_unmatched(spark, tables, out)
    assert sorted((r["message_id"], r["csn"]) for r in retried.collect()) == [(3, "C15"), (4, "C15")]
    after = file_lines(spark, out)
    assert before.items() < after.items() and sum(map(len, after.values())) == 4
    waiting = batch.open_rejects(spark, out)
    assert sorted((r["message_id"], r["reject_reason"]) for r in waiting.collect()) == [(5, "no_match"), (6, "bad_payload")]

    assert retry.retry_unmatched(spark, tables, out).isEmpty()
    assert file_lines(spark, out) == after


def test_retry_joins_the_lines_of_its_file(spark, scratch):
    tables = cases.lookup_tables(spark)
    bodies = [cases.body(mappedLocationString=bed, observationTime=1704196801) for bed in ("BED-C", "bed-c")]
    late = dataclasses.replace(
        tables,
        bed_location=tables.bed_location.unionByName(spark.createDataFrame([(6, "bed-c")], tables.bed_location.schema)),
        location_visit=tables.location_visit.unionByName(
            spark.createDataFrame([(900, 13, 6, None, None)], tables.location_visit.schema)
        ),
    )
    out = f"{scratch}/export"
    batch.run_batch_export(spark, cases.messages(spark, bodies), tables, out)
    (name, lines), = file_lines(spark, out).items()
    retry.retry_unmatched(spark, late, out)
    assert file_lines(spark, out) == {name: lines * 2}
    # A backfill of the day starts from the tables it is given and sets the message aside again.
    batch.run_backfill(spark, cases.messages(spark, bodies), tables, out, "2024-01-02", "2024-01-02")
    assert file_lines(spark, out) == {name: lines} and batch.open_rejects(spark, out).count() == 1


def test_changed_attributions(spark, scratch):
    tables, messages = cases.lookup_tables(spark), cases.messages(spark, BODIES)
    before = pipeline.classify(messages, attribution.visit_index(without_visits(tables, 15)))
    exported = pipeline.write_rows(before, f"{scratch}/rows").filter(F.col("outcome") == pipeline.EXPORTED)
    changes = reports.attribution_changes(exported, attribution.visit_index(tables)).collect()
    assert [tuple(r)[1:] for r in changes] == [("C14", "M2", "C15", "M3", 2)]
    same = reports.attribution_changes(exported, attribution.visit_index(without_visits(tables, 15)))
    assert same.isEmpty()


def test_row_table_schema(spark):
    classified = pipeline.classify(cases.messages(spark, BODIES), attribution.visit_index(cases.lookup_tables(spark)))
    declared = spark.createDataFrame([], pipeline.ROW_TABLE).dtypes
    assert pipeline.row_table(classified).dtypes == declared


def test_archive_of_text_lines(spark, scratch):
    with open(f"{scratch}/archive.txt", "w", encoding="utf-8") as f:
        f.write(f"{BODIES[0]}\n\n {BODIES[1]} \n{BODIES[0]}\n")
    archive = msg.read_text_archive(spark, f"{scratch}/archive.txt")
    assert sorted(r["value"] for r in archive.collect()) == sorted([BODIES[0], "", f" {BODIES[1]} ", BODIES[0]])
    run = batch.run_batch_export(spark, archive, cases.lookup_tables(spark), f"{scratch}/out")
    assert sorted(r["csn"] for r in run.exports.collect()) == ["C10", "C10", "C11"]
    assert [(r["value"], r["reject_reason"]) for r in run.quarantine.collect()] == [("", "bad_payload")]


def test_pseudonyms_are_hmacs(spark):
    numbers = ["007", "7", " 7", "µ", ""]
    for secret in ("made-up key", "k" * 70, "ключ"):
        rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", research.pseudonym(F.col("n"), secret)).collect()
        assert {r[0]: r[1] for r in rows} == {n: hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in numbers}


def test_research_rows_are_the_exported_ones(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = queries.research_dataset(spark, d)
    assert rows.count() == queries.export_row(spark, d).count()
    assert rows.filter("encounter_key IS NULL OR length(encounter_key) != 64").isEmpty()


def test_audit_adds_up_to_the_late_frame_report(spark, data_root):
    d = f"{data_root}/sf0.01"
    audit = queries.stream_late_frame_audit(spark, d).groupBy("obs_date").agg(F.sum("late_frames").alias("n"))
    report = queries.late_frame_report(spark, d).filter("late_frames > 0").select("obs_date", "late_frames")
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, report.collect())) != []
