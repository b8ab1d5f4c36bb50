"""Streaming export equals batch, survives restarts and replays."""

import dataclasses
import os

import cases
from pyspark.sql import functions as F

from bedside.plans import batch
from bedside.sources import lookup, messages as msg
from bedside.streaming import compaction, export as stream


def export_rows(df):
    cols = ["message_id", "file_name", "csn", "mrn", "units", "samplingRate", "observationTime", "waveformData"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_with_restarts_equals_batch(spark, scratch, data_root):
    d = f"{data_root}/sf0.001"
    m = msg.read_messages(spark, msg.messages_path(d))
    tables = lookup.read_lookup_tables(spark, d)
    expected = batch.run_batch_export(spark, m, tables, f"{scratch}/batch")

    staged = stream.arrival_slices(m, 3)
    inbox, ckpt, out = f"{scratch}/inbox", f"{scratch}/ckpt", stream.StreamOutput(f"{scratch}/out")

    def run():
        q = stream.start_stream_export(
            spark, msg.read_message_stream(spark, inbox, 1), lambda: tables, out.out_dir, ckpt, available_now=True
        )
        q.awaitTermination()

    stream.deliver(staged, 0, inbox)
    run()
    stream.deliver(staged, 1, inbox)
    stream.deliver(staged, 2, inbox)
    run()
    # A crash after the last batch wrote but before it committed: replay it.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()
    run()
    got = out.exports(spark)
    assert export_rows(got) == export_rows(expected.rows.filter(F.col("outcome") == "exported"))
    q_got = sorted(tuple(r) for r in out.quarantine(spark).collect())
    q_exp = sorted(tuple(r) for r in expected.quarantine.collect())
    assert q_got == q_exp


def test_a_batch_from_one_file_is_exported_by_many_tasks(spark, scratch):
    cases.messages(spark, [cases.body()] * 100).coalesce(1).write.parquet(f"{scratch}/inbox")
    out, tables = stream.StreamOutput(f"{scratch}/out"), cases.lookup_tables(spark)
    stream.start_stream_export(
        spark, msg.read_message_stream(spark, f"{scratch}/inbox"), lambda: tables, out.out_dir, f"{scratch}/ckpt", available_now=True
    ).awaitTermination()
    assert out.exports(spark).count() == 100
    assert len(out.exports(spark).inputFiles()) > 1


def test_a_filtered_batch_from_one_file_is_exported_by_many_tasks(spark, scratch):
    feed = cases.messages(spark, [cases.body()] * 100)
    feed.coalesce(1).write.parquet(f"{scratch}/inbox")
    out, tables = stream.StreamOutput(f"{scratch}/out"), cases.lookup_tables(spark)
    stream.start_stream_export(
        spark, msg.read_message_stream(spark, f"{scratch}/inbox"), lambda: tables, out.out_dir, f"{scratch}/ckpt",
        available_now=True, repeat_hours=24,
    ).awaitTermination()
    assert out.exports(spark).count() == feed.distinct().count()
    assert len(out.exports(spark).inputFiles()) > spark.sparkContext.defaultParallelism


def test_restarts_do_not_shuffle_the_feed(spark, scratch, data_root, monkeypatch):
    """Each part of the feed is picked from all of it, so a shuffle would come once for every restart."""
    from bedside import queries

    plans, arrival_slices = [], stream.arrival_slices

    def recorded(messages, slices):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return arrival_slices(messages, slices)

    monkeypatch.setattr(stream, "arrival_slices", recorded)
    d = f"{data_root}/sf0.001"
    resumed, whole = queries.stream_resume(spark, d), queries.waveform_batch_export(spark, d)
    assert export_rows(resumed) == export_rows(whole)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_stream_attribution_equals_batch(spark, scratch, data_root):
    from bedside import queries

    d = f"{data_root}/sf0.001"
    streamed = queries.stream_attribution(spark, d)
    batched = queries.asof_attribution(spark, d).drop("nhs_number")
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batched.collect())


def file_bytes(folder):
    return {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if not name.startswith(".")}


def published_bytes(spark, publish_dir):
    manifest = compaction.newest_manifest(spark, publish_dir).collect()
    return {r.path: open(f"{publish_dir}/files/{r.generation}/{r.path}", "rb").read() for r in manifest}


def test_published_files_equal_the_batch_export_and_siblings_are_not_read(spark, scratch, data_root):
    """The feed arrives in parts, with late frames in the later ones."""
    d = f"{data_root}/sf0.001"
    m, tables = msg.read_messages(spark, msg.messages_path(d)), lookup.read_lookup_tables(spark, d)
    batch.run_batch_export(spark, m, tables, f"{scratch}/batch")
    feed = stream.arrival_slices(m, 2)
    out = stream.StreamOutput(f"{scratch}/out")
    for part in (0, 1):
        feed.filter(F.col("slice") == part).drop("slice").write.mode("append").parquet(msg.messages_path(scratch))
        if part == 0:
            m.write.parquet(f"{msg.messages_path(scratch)}.old")  # lies next to the feed
        stream.start_stream_export(
            spark, msg.read_message_stream(spark, msg.stream_pattern(scratch)), lambda: tables, out.out_dir,
            f"{scratch}/ckpt", available_now=True,
        ).awaitTermination()
        compaction.publish_daily_files(spark, out, f"{scratch}/published")
    assert published_bytes(spark, f"{scratch}/published") == file_bytes(f"{scratch}/batch/files")


def test_a_visit_added_between_batches_is_seen(spark, scratch):
    tables = cases.lookup_tables(spark)
    early = dataclasses.replace(tables, hospital_visit=tables.hospital_visit.filter("hospital_visit_id != 11"))
    snapshots = iter([early, tables])
    frame = cases.messages(spark, [cases.body(observationTime=1704240000)]).coalesce(1)
    for _ in range(2):
        frame.write.mode("append").parquet(f"{scratch}/inbox")
    out = stream.StreamOutput(f"{scratch}/out")
    stream.start_stream_export(
        spark, msg.read_message_stream(spark, f"{scratch}/inbox", 1), lambda: next(snapshots), out.out_dir, f"{scratch}/ckpt",
        refresh_tables=True, available_now=True,
    ).awaitTermination()
    assert sorted(r.csn for r in out.exports(spark).collect()) == ["C10", "C11"]
