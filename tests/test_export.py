"""Batch export: files, quarantine, reconciliation, reruns and the CSV sink."""

import csv
import io
import os
import time

import cases
from pyspark.sql import functions as F

from bedside.functions.export import csv_line
from bedside.plans import batch
from bedside.sinks import files
from bedside.sources import lookup, messages as msg


def read_file(path):
    with open(path, "rb") as fh:
        return fh.read()


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_hand_made_export(spark, scratch):
    bodies = [
        cases.body(),
        cases.body(observationTime=1704196800.5),
        cases.body(unit="mL/s"),
        "{bad",
        cases.body(observationTime=0),
        cases.body(mappedLocationString="BED-E"),
        cases.body(),
    ]
    run = batch.run_batch_export(spark, cases.messages(spark, bodies), cases.lookup_tables(spark), scratch)
    assert run.counts == {"input_rows": 7, "exported_rows": 4, "bad_payload": 1, "bad_time": 1, "no_match": 1}
    manifest = {r.file_name: r for r in run.manifest.collect()}
    assert set(manifest) == {"2024-01-02.C11.mon0.mV.csv", "2024-01-02.C11.mon0.mL/s.csv"}
    assert manifest["2024-01-02.C11.mon0.mL/s.csv"].path == "2024-01-02.C11.mon0.mL%2Fs.csv"
    data = read_file(os.path.join(scratch, "files", "2024-01-02.C11.mon0.mV.csv"))
    line = b'C11,M2,mV,300,1704196800.25,"[0.5, 1, -2.25]"\r\n'
    later = b'C11,M2,mV,300,1704196800.5,"[0.5, 1, -2.25]"\r\n'
    assert data == line + line + later
    assert manifest["2024-01-02.C11.mon0.mV.csv"].byte_count == len(data)
    # Python's csv module reads the same cells back.
    cells = list(csv.reader(io.StringIO(data.decode("utf-8"), newline="")))
    assert cells[0] == ["C11", "M2", "mV", "300", "1704196800.25", "[0.5, 1, -2.25]"]
    q = sorted((r.message_id, r.reject_reason) for r in run.quarantine.collect())
    assert q == [(4, "bad_payload"), (5, "bad_time"), (6, "no_match")]
    assert run.quarantine.filter(F.col("message_id") == 4).first().value == "{bad"
    assert "nhs_number" not in run.rows.columns


def test_rerun_gives_same_bytes(spark, scratch, data_root):
    d = f"{data_root}/sf0.001"
    m = msg.read_messages(spark, msg.messages_path(d))
    t = lookup.read_lookup_tables(spark, d)
    first = batch.run_batch_export(spark, m, t, f"{scratch}/a")
    second = batch.run_batch_export(spark, m, t, f"{scratch}/b")
    names = sorted(os.listdir(f"{scratch}/a/files"))
    assert names == sorted(os.listdir(f"{scratch}/b/files")) and names
    for name in names:
        assert read_file(f"{scratch}/a/files/{name}") == read_file(f"{scratch}/b/files/{name}")
    counts = first.counts
    assert counts["input_rows"] == sum(v for k, v in counts.items() if k != "input_rows")
    assert first.exports.count() == second.exports.count() == counts["exported_rows"]
    # Each file holds exactly its rows' lines, ordered by time then text.
    exported = first.rows.filter(F.col("outcome") == "exported")
    rows = exported.select("file_name", "observation_time", csv_line().alias("line")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.observation_time, r.line))
    for m_row in first.manifest.collect():
        expected = "".join(line for _, line in sorted(by_file[m_row.file_name])).encode("utf-8")
        assert read_file(f"{scratch}/a/files/{m_row.path}") == expected


def test_partitioned_csv_round_trip(spark, scratch, data_root):
    d = f"{data_root}/sf0.001"
    run = batch.run_batch_export(
        spark, msg.read_messages(spark, msg.messages_path(d)), lookup.read_lookup_tables(spark, d), f"{scratch}/run"
    )
    rows = run.rows.filter(F.col("outcome") == "exported")
    files.write_partitioned_csv(rows, f"{scratch}/csv")
    files.write_partitioned_csv(rows, f"{scratch}/csv")
    back = files.read_partitioned_csv(spark, f"{scratch}/csv")
    cells = ["csn", "mrn", "units", "samplingRate", "observationTime", "waveformData"]
    expected = sorted(tuple(r) for r in rows.select(*cells, "obs_date").collect()) * 1
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(expected + expected)


def test_backfill_replaces_only_its_days(spark, scratch, data_root):
    d = f"{data_root}/sf0.001"
    m = msg.read_messages(spark, msg.messages_path(d))
    t = lookup.read_lookup_tables(spark, d)
    run = batch.run_batch_export(spark, m, t, f"{scratch}/run")
    before = {n: read_file(f"{scratch}/run/files/{n}") for n in os.listdir(f"{scratch}/run/files")}
    rows = batch.run_backfill(spark, m, t, f"{scratch}/run", "2024-02-01", "2024-02-07")
    expected = run.rows.filter(
        (F.col("outcome") == "exported") & F.col("obs_date").between("2024-02-01", "2024-02-07")
    )
    assert sorted(r.message_id for r in rows.collect()) == sorted(r.message_id for r in expected.collect())
    after = {n: read_file(f"{scratch}/run/files/{n}") for n in os.listdir(f"{scratch}/run/files")}
    assert after == before
    assert batch.current_manifest(spark, f"{scratch}/run").count() == run.manifest.count()


def test_backfills_chain(spark, scratch):
    day = 86_400
    bodies = [cases.body(observationTime=1704196800 + n * day) for n in range(3)]  # 2 to 4 January
    tables = cases.lookup_tables(spark)
    batch.run_batch_export(spark, cases.messages(spark, bodies), tables, scratch)
    one_more = cases.messages(spark, [*bodies, bodies[0]])
    batch.run_backfill(spark, one_more, tables, scratch, "2024-01-02", "2024-01-02")
    emptied = cases.messages(spark, bodies[:2])
    assert batch.run_backfill(spark, emptied, tables, scratch, "2024-01-04", "2024-01-04").count() == 0
    current = {r.file_name[:10]: r for r in batch.current_manifest(spark, scratch).collect()}
    assert {k: r.row_count for k, r in current.items()} == {"2024-01-02": 2, "2024-01-03": 1}
    assert read_file(f"{local(current['2024-01-02'].folder)}/{current['2024-01-02'].path}").count(b"\r\n") == 2


def test_a_second_export_into_a_folder_is_its_next_generation(spark, scratch):
    tables, feed = cases.lookup_tables(spark), cases.messages(spark, [cases.body(), cases.body(mappedLocationString="BED-E"), "{bad"])
    batch.run_batch_export(spark, feed, tables, scratch)
    batch.run_backfill(spark, feed, tables, scratch, "2024-01-02", "2024-01-02")
    again = feed.filter("message_id != 3").unionByName(cases.messages(spark, [cases.body(unit="kPa")]))
    run = batch.run_batch_export(spark, again, tables, scratch)
    listed = batch.current_manifest(spark, scratch).collect()
    assert {r.file_name for r in listed} == {"2024-01-02.C11.mon0.mV.csv", "2024-01-02.C11.mon0.kPa.csv"} == {
        r.file_name for r in run.manifest.collect()
    }
    assert all(os.path.getsize(f"{r.folder}/{r.path}") == r.byte_count for r in listed)
    assert [r.message_id for r in batch.open_rejects(spark, scratch).collect()] == [2]


def test_many_partition_folders_are_written_quickly_and_named_as_by_spark(spark, scratch):
    """3,000 folders, some keys with characters that are escaped in paths, against Spark's own writer."""
    names = ["mon0", "a/b", "100%", "x=y", "q?*:'\"#", "[t]^{", "back\\slash", "tab\there", "é ü", "", None]
    keys = [("2024-01-02", f"C{n}", names[n % len(names)], "mV") for n in range(3_000)] * 2
    rows = spark.createDataFrame([(*k, f"line {k[1]}\r\n") for k in keys], "obs_date string, csn string, source_name string, unit_name string, line string")
    folders = rows.selectExpr(
        "rtrim('\r\n', line) AS value", "obs_date", "csn AS csn_key", "source_name AS source_key", "unit_name AS unit_key"
    ).repartition(8, "csn_key")

    def contents(root):
        found = {}
        for folder, _, parts in os.walk(root):
            found[os.path.relpath(folder, root)] = b"".join(read_file(f"{folder}/{p}") for p in sorted(parts) if p[0] not in "._")
        return {folder: data for folder, data in found.items() if data}

    files.write_partitioned_csv(rows.limit(10), f"{scratch}/ours", mode="overwrite")
    start = time.monotonic()
    files.write_partitioned_csv(rows, f"{scratch}/ours", mode="overwrite")
    ours = time.monotonic() - start
    folders.write.partitionBy("obs_date", "csn_key", "source_key", "unit_key").option("lineSep", "\r\n").text(f"{scratch}/spark")
    assert contents(f"{scratch}/ours") == contents(f"{scratch}/spark")
    assert ours < (time.monotonic() - start - ours) / 2
    files.write_partitioned_csv(rows.limit(0), f"{scratch}/none")
    assert files.read_partitioned_csv(spark, f"{scratch}/none").count() == 0
