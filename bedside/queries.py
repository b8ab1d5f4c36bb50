"""Named jobs over a folder of tables, one function per job.

Each function takes a ``SparkSession`` and the folder holding
``waveform_messages.parquet`` and the four lookup tables, plus optional
parameters, and returns a DataFrame.  Jobs that write (exports, quarantine,
streams) put their output in a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.functions import times
from bedside.operators import attribution, decode, export, reports, research, visits
from bedside.plans import batch, pipeline
from bedside.session import new_run_dir, written
from bedside.sinks import files
from bedside.sources import lookup, messages as msg

DEFAULT_ZONE = "UTC"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.read_messages(
        spark, msg.messages_path(tables_dir), min_partitions=2 * spark.sparkContext.defaultParallelism
    )


def _tables(spark: SparkSession, tables_dir: str) -> lookup.LookupTables:
    return lookup.read_lookup_tables(spark, tables_dir)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.stay_location_join(_tables(spark, tables_dir))


def _checked(spark, tables_dir, zone) -> DataFrame:
    return pipeline.checked_frames(_messages(spark, tables_dir), zone)


def _classified(spark, tables_dir, zone) -> DataFrame:
    index = attribution.visit_index(_tables(spark, tables_dir))
    return pipeline.classify(_messages(spark, tables_dir), index, zone)


def _valid(spark, tables_dir, zone) -> DataFrame:
    return _checked(spark, tables_dir, zone).filter(F.col("reject_reason").isNull())


# Sources


def frame_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with its fixed schema, bodies unchanged."""
    return _messages(spark, tables_dir)


def lookup_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four lookup tables; fails naming a missing table."""
    return lookup.lookup_table_counts(_tables(spark, tables_dir))


# Decoding and validation


def frame_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.frame_fields(decode.decode_frames(_messages(spark, tables_dir)))


def field_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.field_defaults(decode.decode_frames(_messages(spark, tables_dir)))


def sample_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.sample_extract(decode.decode_frames(_messages(spark, tables_dir)))


def time_validate(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    checked = decode.with_reject_reason(decode.decode_frames(_messages(spark, tables_dir)), zone)
    return checked.select("message_id", "observation_time", "reject_reason")


def epoch_to_local(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _valid(spark, tables_dir, zone).select("message_id", "observation_time", "local_time")


def lookback_start(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _valid(spark, tables_dir, zone).select("message_id", "probe_time", "window_start")


def second_bounds(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _valid(spark, tables_dir, zone).select(
        "message_id",
        times.bound_text(F.col("window_start")).alias("start_text"),
        times.bound_text(F.col("probe_time")).alias("end_text"),
    )


def observation_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _valid(spark, tables_dir, zone).select(
        "message_id", "obs_date", times.day_text(F.col("obs_date")).alias("day_text")
    )


def samples_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode.with_number_tokens(decode.well_typed(decode.decode_frames(_messages(spark, tables_dir))))
    return decoded.select("message_id", decode.waveform_text().alias("waveform_data"))


# Visit history


def patient_visit_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.patient_visit_join(_tables(spark, tables_dir))


def visit_stay_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_stay_join(_tables(spark, tables_dir))


def stay_location_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def busiest_bed(history: DataFrame) -> DataFrame:
    """The bed text with the most history rows (ties to the smallest text)."""
    counts = history.filter(F.col("location_string").isNotNull()).groupBy("location_string").count()
    return counts.orderBy(F.col("count").desc(), F.col("location_string")).limit(1).select("location_string")


def location_filter(spark: SparkSession, tables_dir: str, location: str | None = reports.BUSIEST) -> DataFrame:
    """History rows of one bed, none for a null; by default of the bed with the most history rows."""
    history = _history(spark, tables_dir)
    return visits.location_filter(history, busiest_bed(history) if location is reports.BUSIEST else location)


def visit_time_filter(
    spark: SparkSession, tables_dir: str, lo: str = "2024-01-01 00:00:00", hi: str = "2024-01-31 23:59:59.999999"
) -> DataFrame:
    return visits.visit_time_filter(_history(spark, tables_dir), lo, hi)


def identity_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.identity_project(_history(spark, tables_dir))


def visits_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visits_by_recency(_history(spark, tables_dir))


def latest_visit(spark: SparkSession, tables_dir: str, at: str = "2024-02-15 12:00:00") -> DataFrame:
    return visits.latest_visit(_history(spark, tables_dir), at)


def bed_visit_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.bed_visit_intervals(_history(spark, tables_dir)).drop("nhs_number")


def visit_start_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_start_ties(_history(spark, tables_dir))


def lookup_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.lookup_orphans(_tables(spark, tables_dir))


def location_string_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.location_string_variants(_tables(spark, tables_dir).bed_location)


# Attribution


def _attributed_valid(spark, tables_dir, zone) -> DataFrame:
    index = attribution.visit_index(_tables(spark, tables_dir))
    frames = _valid(spark, tables_dir, zone)
    return attribution.attribute(frames, index)


def asof_attribution(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _attributed_valid(spark, tables_dir, zone).select(
        "message_id",
        F.col("location_key").alias("location_string"),
        "probe_time",
        *attribution.MATCH_COLUMNS,
    )


def unmatched_frames(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return (
        _attributed_valid(spark, tables_dir, zone)
        .filter(F.col("hospital_visit_id").isNull())
        .select("message_id", F.col("location_key").alias("location_string"), "probe_time")
    )


# Export cells


def _matched_cells(spark, tables_dir, zone) -> DataFrame:
    cells = export.with_export_cells(_attributed_valid(spark, tables_dir, zone))
    return cells.filter(F.col("hospital_visit_id").isNotNull())


def export_row(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return export.export_row(_matched_cells(spark, tables_dir, zone))


def export_file_name(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _matched_cells(spark, tables_dir, zone).select("message_id", "file_name")


def csv_line(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return _matched_cells(spark, tables_dir, zone).select("message_id", "line")


# Export jobs


def run_export(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> batch.ExportRun:
    out_dir = new_run_dir(spark, "export")
    return batch.run_batch_export(spark, _messages(spark, tables_dir), _tables(spark, tables_dir), out_dir, zone)


def waveform_batch_export(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Run the full batch export into a fresh folder; return the export rows."""
    return run_export(spark, tables_dir, zone).exports


def bed_occupancy_export(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The batch export with each frame given to the patient who was in the bed at its time; return the export rows."""
    return batch.run_batch_export(
        spark, _messages(spark, tables_dir), _tables(spark, tables_dir), new_run_dir(spark, "occupancy-export"), zone,
        make_index=attribution.occupancy_index,
    ).exports


def frame_reject_quarantine(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Run the batch export; return its quarantine table."""
    return run_export(spark, tables_dir, zone).quarantine


def named_file_export(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Run the batch export; return the manifest of the named files it wrote."""
    return run_export(spark, tables_dir, zone).manifest


def csv_append_sink(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, appends: int = 1) -> DataFrame:
    """Append the export rows ``appends`` times as partitioned CSV; read them back."""
    classified = _classified(spark, tables_dir, zone)
    out_dir = new_run_dir(spark, "csv-sink")
    rows_dir = f"{out_dir}/rows"
    pipeline.row_table(classified).filter(F.col("outcome") == pipeline.EXPORTED).write.parquet(rows_dir)
    rows = spark.read.parquet(rows_dir)
    for _ in range(appends):
        files.write_partitioned_csv(rows, f"{out_dir}/csv")
    return files.read_partitioned_csv(spark, f"{out_dir}/csv")


def waveform_backfill_range(
    spark: SparkSession,
    tables_dir: str,
    first_day: str = "2024-02-01",
    last_day: str = "2024-02-07",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run a batch export, then re-export one range of days; return the range's rows."""
    run = run_export(spark, tables_dir, zone)
    return batch.run_backfill(
        spark, _messages(spark, tables_dir), _tables(spark, tables_dir), run.out_dir, first_day, last_day, zone
    )


def patient_waveform_extract(
    spark: SparkSession,
    tables_dir: str,
    mrn: str | None = reports.BUSIEST,
    first_day: str = "2024-01-01",
    last_day: str = "2024-03-31",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Export rows of one patient in a day range, none for a null; by default the patient with most rows."""
    classified = _classified(spark, tables_dir, zone)
    rows = classified.filter(F.col("reject_reason").isNull()).withColumn("mrn", F.col("mrn_cell"))
    return reports.patient_waveform_extract(rows, mrn, first_day, last_day)


def research_dataset(
    spark: SparkSession, tables_dir: str, secret: str = "example-key", zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Publish the exported waveforms by day under keyed pseudonyms; pass a ``secret`` of your own."""
    rows = research.research_rows(decode.with_samples(_exported(spark, tables_dir, zone)), secret)
    return research.publish(rows, new_run_dir(spark, "research"))


# Signals


def _exported(spark, tables_dir, zone) -> DataFrame:
    return _classified(spark, tables_dir, zone).filter(F.col("reject_reason").isNull())


# Reports over an export run


def _export_rows(spark, tables_dir, zone) -> DataFrame:
    rows = pipeline.row_table(_classified(spark, tables_dir, zone))
    return rows.filter(F.col("outcome") == pipeline.EXPORTED)


def export_file_manifest(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.export_file_manifest(_export_rows(spark, tables_dir, zone))


def export_reconciliation(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.export_reconciliation(_messages(spark, tables_dir), _classified(spark, tables_dir, zone))


def reject_summary_by_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.reject_summary_by_day(pipeline.quarantine_rows(_classified(spark, tables_dir, zone)))


def attribution_coverage_by_bed_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.attribution_coverage_by_bed_day(_attributed_valid(spark, tables_dir, zone))


def encounter_signal_summary(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.encounter_signal_summary(_export_rows(spark, tables_dir, zone))


def source_unit_daily_volume(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.source_unit_daily_volume(_export_rows(spark, tables_dir, zone))


def late_frame_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.late_frame_report(_export_rows(spark, tables_dir, zone), zone)


def interleaved_channel_files(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.interleaved_channel_files(_export_rows(spark, tables_dir, zone))


def approx_encounters_by_day(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.approx_encounters_by_day(_export_rows(spark, tables_dir, zone))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return reports.arrival_lag_quantiles(_valid(spark, tables_dir, zone))


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_redeliveries(_messages(spark, tables_dir))


def message_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.message_field_census(_messages(spark, tables_dir))


def discharged_bed_attribution(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    tables = _tables(spark, tables_dir)
    matched = (
        _attributed_valid(spark, tables_dir, zone)
        .filter(F.col("hospital_visit_id").isNotNull())
        .withColumn("location_string", F.col("location_key"))
    )
    stays = reports.stays_by_visit_bed(tables.location_visit, tables.bed_location)
    return reports.discharged_bed_attribution(matched, stays)


def lookback_miss_frames(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    unmatched = (
        _attributed_valid(spark, tables_dir, zone)
        .filter(F.col("hospital_visit_id").isNull())
        .select("message_id", F.col("location_key").alias("location_string"), "probe_time")
    )
    return reports.lookback_miss_frames(unmatched, _history(spark, tables_dir))


# Streaming jobs: the feed is streamed from where it lies, with an available-now trigger.

BATCH_FILES = 1_000
RESTARTS = 4


def _stream_once(spark, tables_dir, feed_dir, run, zone, refresh_tables=False, repeat_hours=None):
    from bedside.streaming import export as stream
    from bedside.streaming.compaction import publish_daily_files

    out = stream.StreamOutput(f"{run}/out")
    query = stream.start_stream_export(
        spark, msg.read_message_stream(spark, feed_dir, BATCH_FILES), lambda: _tables(spark, tables_dir),
        out.out_dir, f"{run}/checkpoint", zone, refresh_tables=refresh_tables, available_now=True,
        repeat_hours=repeat_hours,
    )
    query.awaitTermination()
    publish_daily_files(spark, out, f"{out.out_dir}/published")
    return out


def _run_stream_export(spark, tables_dir, zone, refresh_tables, label):
    return _stream_once(
        spark, tables_dir, msg.stream_pattern(tables_dir), new_run_dir(spark, label), zone, refresh_tables
    )


def waveform_stream_export(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream the feed through the export and publish its daily files; return the rows it exported."""
    out = _run_stream_export(spark, tables_dir, zone, False, "stream-export")
    return out.exports(spark).select(*pipeline.EXPORT_ROW_COLUMNS)


def stream_resume(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream the feed as it arrives in parts, with a restart after each and one with nothing new."""
    from bedside.streaming.export import arrival_slices, deliver

    run = new_run_dir(spark, "stream-resume")
    # Not dealt over more tasks: every slice reads the feed, and the stream deals its batches itself.
    feed = arrival_slices(msg.read_messages(spark, msg.messages_path(tables_dir)), RESTARTS)
    for part in range(RESTARTS):
        deliver(feed, part, f"{run}/inbox")
        _stream_once(spark, tables_dir, f"{run}/inbox", run, zone)
    out = _stream_once(spark, tables_dir, f"{run}/inbox", run, zone)
    return out.exports(spark).select(*pipeline.EXPORT_ROW_COLUMNS)


def stream_redelivery_filter(
    spark: SparkSession, tables_dir: str, repeat_hours: float = 24, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Stream export in which messages delivered again within ``repeat_hours`` count once."""
    run = new_run_dir(spark, "stream-redeliveries")
    out = _stream_once(spark, tables_dir, msg.stream_pattern(tables_dir), run, zone, repeat_hours=repeat_hours)
    return out.exports(spark).select(*pipeline.EXPORT_ROW_COLUMNS)


def stream_table_refresh(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream export that re-reads the lookup tables for every batch."""
    out = _run_stream_export(spark, tables_dir, zone, True, "stream-refresh")
    return out.exports(spark).select(*pipeline.EXPORT_ROW_COLUMNS)


def stream_daily_rollover(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each streamed export row with its observation day, arrival day and file."""
    out = _run_stream_export(spark, tables_dir, zone, False, "stream-rollover")
    arrival = times.instant_to_local(F.col("received_at"), zone).cast("date")
    return out.exports(spark).select("message_id", "obs_date", arrival.alias("arrival_date"), "file_name")


def file_compaction(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream the feed, publish its rows as named daily files and return their manifest."""
    from bedside.streaming.compaction import newest_manifest

    out = _run_stream_export(spark, tables_dir, zone, False, "file-compaction")
    return newest_manifest(spark, f"{out.out_dir}/published")


def stream_late_frame_audit(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream the feed through the audit of late frames; return the audit."""
    from bedside.streaming import audit

    run = new_run_dir(spark, "late-frame-audit")
    source = msg.read_message_stream(spark, msg.stream_pattern(tables_dir), BATCH_FILES)
    audit.start_late_frame_audit(
        source, _tables(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", zone, available_now=True
    ).awaitTermination()
    return audit.read_late_frame_audit(spark, f"{run}/out")


def stream_attribution(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stream-static attribution of every valid frame; return what the sink holds."""
    from bedside.streaming import export as stream

    run = new_run_dir(spark, "stream-attribution")
    source = msg.read_message_stream(spark, msg.stream_pattern(tables_dir), BATCH_FILES)
    query = stream.start_stream_attribution(
        source, _tables(spark, tables_dir), f"{run}/out", f"{run}/checkpoint", zone, available_now=True
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/out")
