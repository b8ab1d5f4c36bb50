"""Every job that has expected-result SQL returns the same rows as DuckDB does."""

import pytest

import oracle
from bedside import queries
from bedside.operators import frames_sql, visits_sql

CHECKS = {
    "frame_source": visits_sql.FRAME_SOURCE_SQL,
    "lookup_table_scan": visits_sql.LOOKUP_TABLE_COUNTS_SQL,
    "patient_visit_join": visits_sql.PATIENT_VISIT_JOIN_SQL,
    "visit_stay_join": visits_sql.VISIT_STAY_JOIN_SQL,
    "stay_location_join": visits_sql.STAY_LOCATION_JOIN_SQL,
    "identity_project": visits_sql.IDENTITY_PROJECT_SQL,
    "location_filter": visits_sql.LOCATION_FILTER_SQL,
    "visit_time_filter": visits_sql.VISIT_TIME_FILTER_SQL,
    "visits_by_recency": visits_sql.VISITS_BY_RECENCY_SQL,
    "latest_visit": visits_sql.LATEST_VISIT_SQL,
    "visit_start_ties": visits_sql.VISIT_START_TIES_SQL,
    "bed_visit_intervals": visits_sql.BED_VISIT_INTERVALS_SQL,
    "lookup_orphans": visits_sql.LOOKUP_ORPHANS_SQL,
    "location_string_variants": visits_sql.LOCATION_STRING_VARIANTS_SQL,
    "message_redeliveries": visits_sql.MESSAGE_REDELIVERIES_SQL,
    "time_validate": frames_sql.TIME_VALIDATE_SQL,
    "epoch_to_local": frames_sql.EPOCH_TO_LOCAL_SQL,
    "lookback_start": frames_sql.LOOKBACK_START_SQL,
    "second_bounds": frames_sql.SECOND_BOUNDS_SQL,
    "observation_day": frames_sql.OBSERVATION_DAY_SQL,
    "asof_attribution": frames_sql.ASOF_ATTRIBUTION_SQL,
    "unmatched_frames": frames_sql.UNMATCHED_FRAMES_SQL,
    "attribution_coverage_by_bed_day": frames_sql.ATTRIBUTION_COVERAGE_BY_BED_DAY_SQL,
    "export_reconciliation": frames_sql.EXPORT_RECONCILIATION_SQL,
    "reject_summary_by_day": frames_sql.REJECT_SUMMARY_BY_DAY_SQL,
    "lookback_miss_frames": frames_sql.LOOKBACK_MISS_FRAMES_SQL,
    "message_field_census": frames_sql.MESSAGE_FIELD_CENSUS_SQL,
    "export_file_name": frames_sql.EXPORT_FILE_NAME_SQL,
    "source_unit_daily_volume": frames_sql.SOURCE_UNIT_DAILY_VOLUME_SQL,
    "encounter_signal_summary": frames_sql.ENCOUNTER_SIGNAL_SUMMARY_SQL,
    "export_file_manifest": frames_sql.EXPORT_FILE_MANIFEST_SQL,
    "late_frame_report": frames_sql.LATE_FRAME_REPORT_SQL,
    "interleaved_channel_files": frames_sql.INTERLEAVED_CHANNEL_FILES_SQL,
    "discharged_bed_attribution": frames_sql.DISCHARGED_BED_ATTRIBUTION_SQL,
    "sample_extract": frames_sql.SAMPLE_EXTRACT_SQL,
    "approx_encounters_by_day": frames_sql.APPROX_ENCOUNTERS_BY_DAY_SQL,
    "export_row": frames_sql.EXPORT_ROW_SQL,
    "csv_line": frames_sql.CSV_LINE_SQL,
    "waveform_batch_export": frames_sql.WAVEFORM_BATCH_EXPORT_SQL,
    "patient_waveform_extract": frames_sql.PATIENT_WAVEFORM_EXTRACT_SQL,
    "samples_to_text": frames_sql.SAMPLES_TO_TEXT_SQL,
    "field_defaults": frames_sql.FIELD_DEFAULTS_SQL,
    "frame_decode": frames_sql.FRAME_DECODE_SQL,
    "frame_reject_quarantine": frames_sql.FRAME_REJECT_QUARANTINE_SQL,
    "named_file_export": frames_sql.NAMED_FILE_EXPORT_SQL,
    "csv_append_sink": frames_sql.CSV_APPEND_SINK_SQL,
    "stream_redelivery_filter": frames_sql.STREAM_REDELIVERY_FILTER_SQL,
    "arrival_lag_quantiles": frames_sql.ARRIVAL_LAG_QUANTILES_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_equals_expected_sql(spark, data_root, dataset, name):
    d = f"{data_root}/{dataset}"
    spark_rows, duck_rows = oracle.compare(getattr(queries, name)(spark, d), oracle.duck(d), CHECKS[name])
    assert spark_rows == duck_rows
