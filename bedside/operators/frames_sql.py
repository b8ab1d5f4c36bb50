"""Expected-result SQL (DuckDB dialect) for the frame and attribution jobs.

Each constant states in plain SQL what the DataFrame job of the same name in
``bedside.queries`` returns for the default zone (UTC), over views named after
the tables.  The attribution uses DuckDB's ``ASOF JOIN``.  The tests run both and
compare the rows.
"""

from bedside.operators.visits_sql import DISTINCT_VISITS, VISIT_HISTORY

_NUMBER = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_TEXT = "('NULL', 'VARCHAR')"

def _number_text(path: str, missing: str = "''") -> str:
    """Python-style text of the JSON number at ``path`` (DuckDB prints doubles as repr does)."""
    return (
        f"CASE json_type(value, '{path}') WHEN 'DOUBLE' THEN CAST(CAST(json_extract(value, '{path}') AS DOUBLE) AS VARCHAR) "
        f"WHEN 'BIGINT' THEN CAST(json_extract(value, '{path}') AS VARCHAR) "
        f"WHEN 'UBIGINT' THEN CAST(json_extract(value, '{path}') AS VARCHAR) ELSE {missing} END"
    )


_WAVEFORM_TEXT = (
    "CASE WHEN json_type(value, '$.numericValues.value') = 'ARRAY' THEN '[' || array_to_string("
    "list_transform(json_extract(value, '$.numericValues.value[*]'), lambda x: CASE json_type(x) "
    "WHEN 'NULL' THEN 'None' WHEN 'DOUBLE' THEN CAST(CAST(x AS DOUBLE) AS VARCHAR) ELSE CAST(x AS VARCHAR) END), ', ') "
    "|| ']' ELSE '' END"
)


def _cell(c: str) -> str:
    return f"""CASE WHEN regexp_matches({c}, '[,"\r\n]') THEN '"' || replace({c}, '"', '""') || '"' ELSE {c} END"""


CHECKED_FRAMES = f"""
raw AS (
  SELECT message_id, received_at, value,
         coalesce(json_valid(value), false) AND regexp_matches(value, '^[ \\t\\r\\n]*\\{{') AS decode_ok
  FROM waveform_messages),
typed AS (
  SELECT *, CASE WHEN decode_ok THEN
      coalesce(json_type(value, '$.mappedLocationString'), 'NULL') IN {_TEXT}
      AND coalesce(json_type(value, '$.sourceSystem'), 'NULL') IN {_TEXT}
      AND coalesce(json_type(value, '$.unit'), 'NULL') IN {_TEXT}
      AND coalesce(json_type(value, '$.observationTime'), 'NULL') IN {_NUMBER}
      AND coalesce(json_type(value, '$.samplingRate'), 'NULL') IN {_NUMBER}
      AND (coalesce(json_type(value, '$.numericValues'), 'NULL') = 'NULL'
           OR (json_type(value, '$.numericValues') = 'OBJECT'
               AND (coalesce(json_type(value, '$.numericValues.value'), 'NULL') = 'NULL'
                    OR (json_type(value, '$.numericValues.value') = 'ARRAY'
                        AND len(list_filter(json_type(value, '$.numericValues.value[*]'),
                                            lambda x: x NOT IN {_NUMBER})) = 0))))
    ELSE false END AS type_ok
  FROM raw),
frames AS (
  SELECT message_id, received_at, value, decode_ok, type_ok,
         CASE WHEN type_ok THEN json_extract_string(value, '$.mappedLocationString') END AS location_string,
         CASE WHEN type_ok THEN CAST(json_extract_string(value, '$.observationTime') AS DOUBLE) END AS observation_time,
         CASE WHEN type_ok AND json_type(value, '$.mappedLocationString') IS NULL THEN 'unknown'
              WHEN type_ok THEN json_extract_string(value, '$.mappedLocationString') END AS location_key
  FROM typed),
timed AS (
  SELECT *, CASE WHEN observation_time <> 0 AND isfinite(observation_time)
                  AND observation_time BETWEEN -62135596800 AND 253402300800
             THEN CAST(floor(observation_time) AS BIGINT) * 1000000
                  + CAST(round_even((observation_time - floor(observation_time)) * 1e6, 0) AS BIGINT) END AS obs_us
  FROM frames),
checked AS (
  SELECT *,
    CASE WHEN NOT (decode_ok AND type_ok) THEN 'bad_payload'
         WHEN obs_us IS NULL OR obs_us < -62135596800000000 OR obs_us >= 253402300800000000 THEN 'bad_time'
    END AS reject_reason
  FROM timed),
valid AS (
  SELECT *, make_timestamp(obs_us) AS local_time,
         coalesce(json_extract_string(value, '$.sourceSystem'), 'None') AS source_name,
         CASE WHEN json_type(value, '$.unit') IS NULL THEN ''
              WHEN json_type(value, '$.unit') = 'NULL' THEN 'None'
              ELSE json_extract_string(value, '$.unit') END AS unit_name,
         CASE WHEN json_type(value, '$.sourceStreamId') = 'VARCHAR'
              THEN json_extract_string(value, '$.sourceStreamId') END AS channel,
         CASE WHEN json_type(value, '$.numericValues.value') = 'ARRAY'
              THEN json_array_length(value, '$.numericValues.value') END AS sample_count,
         coalesce(json_extract_string(value, '$.unit'), '') AS unit_cell,
         {_number_text('$.samplingRate')} AS sampling_rate_text,
         {_number_text('$.observationTime')} AS time_text,
         {_WAVEFORM_TEXT} AS waveform_data,
         make_timestamp(obs_us - ((obs_us % 1000000) + 1000000) % 1000000) AS probe_time
  FROM checked WHERE reject_reason IS NULL)"""

ATTRIBUTED = f"""
{VISIT_HISTORY}, {DISTINCT_VISITS},
latest AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY location_string, valid_from ORDER BY hospital_visit_id DESC) = 1),
matched AS (
  SELECT f.message_id, f.received_at, f.location_key, f.probe_time, f.local_time, f.observation_time,
         f.obs_us, f.source_name, f.unit_name, f.channel, f.sample_count,
         f.unit_cell, f.sampling_rate_text, f.time_text, f.waveform_data,
         l.hospital_visit_id, l.csn, l.mrn, l.nhs_number, l.valid_from
  FROM valid f ASOF LEFT JOIN latest l
    ON f.location_key = l.location_string AND f.probe_time >= l.valid_from),
attributed AS (
  SELECT message_id, received_at, location_key AS location_string, probe_time, local_time, observation_time,
         obs_us, source_name, unit_name, channel, sample_count,
         unit_cell, sampling_rate_text, time_text, waveform_data,
         CAST(local_time AS DATE) AS obs_date,
         CASE WHEN ok THEN hospital_visit_id END AS hospital_visit_id,
         CASE WHEN ok THEN csn END AS csn,
         CASE WHEN ok THEN mrn END AS mrn,
         CASE WHEN ok THEN nhs_number END AS nhs_number,
         CASE WHEN ok THEN valid_from END AS valid_from
  FROM (SELECT *, coalesce(valid_from + INTERVAL 364 DAY >= probe_time, false) AS ok FROM matched))"""

EXPORTED = f"""
exported AS (
  SELECT *, coalesce(mrn, '') AS mrn_cell,
         strftime(local_time, '%Y-%m-%d') || '.' || csn || '.' || source_name || '.' || unit_name || '.csv' AS file_name,
         {_cell('csn')} || ',' || {_cell("coalesce(mrn, '')")} || ',' || {_cell('unit_cell')} || ','
           || {_cell('sampling_rate_text')} || ',' || {_cell('time_text')} || ',' || {_cell('waveform_data')}
           || chr(13) || chr(10) AS line
  FROM attributed WHERE hospital_visit_id IS NOT NULL)"""

TIME_VALIDATE_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, CASE WHEN decode_ok AND type_ok THEN observation_time END AS observation_time, reject_reason
FROM checked
"""

EPOCH_TO_LOCAL_SQL = f"WITH {CHECKED_FRAMES} SELECT message_id, observation_time, local_time FROM valid"

LOOKBACK_START_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, probe_time, probe_time - INTERVAL 364 DAY AS window_start FROM valid
"""

SECOND_BOUNDS_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, strftime(probe_time - INTERVAL 364 DAY, '%Y-%m-%d:%H:%M:%S') AS start_text,
       strftime(probe_time, '%Y-%m-%d:%H:%M:%S') AS end_text
FROM valid
"""

OBSERVATION_DAY_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, CAST(local_time AS DATE) AS obs_date, strftime(local_time, '%Y-%m-%d') AS day_text FROM valid
"""

ASOF_ATTRIBUTION_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT message_id, location_string, probe_time, hospital_visit_id, csn, mrn, nhs_number, valid_from
FROM attributed
"""

STREAM_ATTRIBUTION_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT message_id, location_string, probe_time, hospital_visit_id, csn, mrn, valid_from
FROM attributed
"""

UNMATCHED_FRAMES_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT message_id, location_string, probe_time FROM attributed WHERE hospital_visit_id IS NULL
"""

ATTRIBUTION_COVERAGE_BY_BED_DAY_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT location_string, obs_date, count(*) AS frames, count(hospital_visit_id) AS matched,
       count(*) - count(hospital_visit_id) AS unmatched, count(DISTINCT csn) AS encounters
FROM attributed GROUP BY location_string, obs_date
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT (SELECT count(*) FROM waveform_messages) AS input_rows,
       (SELECT count(*) FROM attributed WHERE hospital_visit_id IS NOT NULL) AS exported_rows,
       (SELECT count(*) FROM checked WHERE reject_reason = 'bad_payload') AS bad_payload,
       (SELECT count(*) FROM checked WHERE reject_reason = 'bad_time') AS bad_time,
       (SELECT count(*) FROM attributed WHERE hospital_visit_id IS NULL) AS no_match
"""

REJECT_SUMMARY_BY_DAY_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED},
rejects AS (
  SELECT message_id, received_at, reject_reason FROM checked WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT message_id, received_at, 'no_match' FROM attributed WHERE hospital_visit_id IS NULL)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, reject_reason,
       count(*) AS rows, count(DISTINCT message_id) AS distinct_messages
FROM rejects GROUP BY ALL
"""

LOOKBACK_MISS_FRAMES_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED},
starts AS (SELECT DISTINCT location_string, valid_from FROM history WHERE valid_from IS NOT NULL),
unmatched AS (SELECT message_id, location_string, probe_time FROM attributed
              WHERE hospital_visit_id IS NULL AND location_string IS NOT NULL),
last_start AS (
  SELECT u.message_id, u.location_string, u.probe_time, s.valid_from AS last_valid_from
  FROM unmatched u ASOF JOIN starts s ON u.location_string = s.location_string AND u.probe_time >= s.valid_from)
SELECT message_id, location_string, probe_time, last_valid_from,
       CAST(floor(epoch(probe_time - last_valid_from) / 86400) AS INTEGER) AS gap_days
FROM last_start
"""

MESSAGE_FIELD_CENSUS_SQL = """
WITH objs AS (
  SELECT value FROM waveform_messages
  WHERE coalesce(json_valid(value), false) AND regexp_matches(value, '^[ \\t\\r\\n]*\\{')),
fields AS (
  SELECT k AS field_name, json_type(json_extract(value, '$."' || k || '"')) AS t
  FROM objs, unnest(json_keys(value)) AS u(k))
SELECT field_name,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS messages
FROM fields GROUP BY ALL
"""

EXPORT_FILE_NAME_SQL = f"WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED} SELECT message_id, file_name FROM exported"

SOURCE_UNIT_DAILY_VOLUME_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT obs_date, source_name, unit_name, count(*) AS frames, sum(coalesce(sample_count, 0)) AS samples,
       count(DISTINCT csn) AS encounters
FROM exported GROUP BY ALL
"""

ENCOUNTER_SIGNAL_SUMMARY_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT csn, max(mrn_cell) AS mrn, count(*) AS frames, sum(coalesce(sample_count, 0)) AS samples,
       count(DISTINCT obs_date) AS days, count(DISTINCT source_name) AS sources,
       count(DISTINCT unit_name) AS units, min(observation_time) AS first_time, max(observation_time) AS last_time
FROM exported GROUP BY csn
"""

EXPORT_FILE_MANIFEST_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT file_name, any_value(obs_date) AS obs_date, any_value(csn) AS csn, any_value(source_name) AS source_name,
       any_value(unit_name) AS unit_name, count(*) AS row_count, sum(coalesce(sample_count, 0)) AS sample_count,
       min(observation_time) AS first_time, max(observation_time) AS last_time, count(DISTINCT mrn_cell) AS mrn_count
FROM exported GROUP BY file_name
"""

LATE_FRAME_REPORT_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT obs_date, count(*) AS frames,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) > obs_date) AS late_frames,
       max((epoch_us(received_at) - obs_us) / 1e6) AS max_delay_seconds
FROM exported GROUP BY obs_date
"""

INTERLEAVED_CHANNEL_FILES_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT file_name, count(DISTINCT channel) AS channels,
       list_sort(array_agg(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)) AS channel_list,
       count(*) AS rows
FROM exported GROUP BY file_name HAVING count(DISTINCT channel) >= 2
"""

DISCHARGED_BED_ATTRIBUTION_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED},
stays AS (
  SELECT lv.hospital_visit_id, b.location_string, lv.admission_datetime AS a, lv.discharge_datetime AS d
  FROM location_visit lv JOIN bed_location b ON lv.location_id = b.location_id)
SELECT x.message_id, x.location_string, x.probe_time, x.hospital_visit_id, x.csn,
       (SELECT max(s.d) FROM stays s
        WHERE s.hospital_visit_id = x.hospital_visit_id AND s.location_string = x.location_string
          AND s.d < x.probe_time) AS last_discharge
FROM attributed x
WHERE x.hospital_visit_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stays s
                  WHERE s.hospital_visit_id = x.hospital_visit_id AND s.location_string = x.location_string
                    AND s.a <= x.probe_time AND (s.d IS NULL OR x.probe_time <= s.d))
"""

SAMPLE_EXTRACT_SQL = f"""
WITH {CHECKED_FRAMES},
samples AS (
  SELECT message_id,
         CASE WHEN json_type(value, '$.numericValues.value') = 'ARRAY'
              THEN CAST(json_extract(value, '$.numericValues.value') AS DOUBLE[]) END AS samples
  FROM checked WHERE type_ok)
SELECT message_id, samples, CAST(len(samples) AS INTEGER) AS sample_count,
       CAST(len(list_filter(samples, lambda x: x IS NULL)) AS INTEGER) AS null_samples
FROM samples
"""

# Exact distinct counts; the job's sketches must equal them below 100 and stay within 10 % above.
APPROX_ENCOUNTERS_BY_DAY_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT obs_date, count(*) AS frames, count(DISTINCT csn) AS encounters_est,
       count(DISTINCT CASE WHEN mrn_cell <> '' THEN mrn_cell END) AS patients_est
FROM exported GROUP BY obs_date
"""

EXPORT_ROW_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT message_id, csn, mrn_cell AS mrn, unit_cell AS units, sampling_rate_text AS "samplingRate",
       time_text AS "observationTime", waveform_data AS "waveformData"
FROM exported
"""

WAVEFORM_BATCH_EXPORT_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT message_id, file_name, csn, mrn_cell AS mrn, unit_cell AS units, sampling_rate_text AS "samplingRate",
       time_text AS "observationTime", waveform_data AS "waveformData"
FROM exported
"""

# The batch export of the messages that were not delivered in the 24 hours before.
STREAM_REDELIVERY_FILTER_SQL = """
WITH first_deliveries AS (
  SELECT message_id, received_at, value
  FROM (SELECT *, lag(received_at) OVER (PARTITION BY message_id, value ORDER BY received_at) AS delivered_before
        FROM waveform_messages)
  WHERE message_id IS NULL OR received_at IS NULL OR delivered_before IS NULL
     OR epoch_us(received_at) - epoch_us(delivered_before) > 86400000000),
""" + WAVEFORM_BATCH_EXPORT_SQL.strip().removeprefix("WITH").replace("FROM waveform_messages", "FROM first_deliveries")

CSV_LINE_SQL = f"WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED} SELECT message_id, line FROM exported"

# The default patient: most export rows, ties to the smallest record number.
PATIENT_WAVEFORM_EXTRACT_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED},
top AS (SELECT mrn_cell FROM exported WHERE mrn_cell <> '' GROUP BY mrn_cell ORDER BY count(*) DESC, mrn_cell LIMIT 1)
SELECT message_id, file_name, csn, mrn_cell AS mrn, unit_cell AS units, sampling_rate_text AS "samplingRate",
       time_text AS "observationTime", waveform_data AS "waveformData"
FROM exported
WHERE mrn_cell = (SELECT mrn_cell FROM top) AND obs_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""

SAMPLES_TO_TEXT_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, {_WAVEFORM_TEXT} AS waveform_data FROM typed WHERE type_ok
"""

FIELD_DEFAULTS_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id,
       CASE WHEN json_type(value, '$.mappedLocationString') IS NULL THEN 'unknown'
            ELSE json_extract_string(value, '$.mappedLocationString') END AS location_string,
       coalesce(json_extract_string(value, '$.sourceSystem'), 'None') AS source_name,
       coalesce(json_extract_string(value, '$.unit'), '') AS unit_cell,
       CASE WHEN json_type(value, '$.unit') IS NULL THEN ''
            WHEN json_type(value, '$.unit') = 'NULL' THEN 'None'
            ELSE json_extract_string(value, '$.unit') END AS unit_name,
       {_number_text('$.samplingRate')} AS sampling_rate_text
FROM typed WHERE type_ok
"""

FRAME_DECODE_SQL = f"""
WITH {CHECKED_FRAMES}
SELECT message_id, decode_ok, type_ok,
       CASE WHEN type_ok THEN json_extract_string(value, '$.mappedLocationString') END AS location_string,
       CASE WHEN type_ok THEN CAST(json_extract_string(value, '$.observationTime') AS DOUBLE) END AS observation_time,
       CASE WHEN type_ok THEN json_extract_string(value, '$.sourceSystem') END AS source_system,
       CASE WHEN type_ok THEN json_extract_string(value, '$.unit') END AS unit,
       CASE WHEN type_ok THEN CAST(json_extract_string(value, '$.samplingRate') AS DOUBLE) END AS sampling_rate,
       CASE WHEN type_ok AND json_type(value, '$.numericValues.value') = 'ARRAY'
            THEN CAST(json_extract(value, '$.numericValues.value') AS DOUBLE[]) END AS samples
FROM typed
"""

STREAM_DAILY_ROLLOVER_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT message_id, obs_date, CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, file_name FROM exported
"""

CSV_APPEND_SINK_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT csn, mrn_cell AS mrn, unit_cell AS units, sampling_rate_text AS "samplingRate",
       time_text AS "observationTime", waveform_data AS "waveformData", obs_date
FROM exported
"""

FRAME_REJECT_QUARANTINE_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}
SELECT message_id, received_at, value, reject_reason FROM checked WHERE reject_reason IS NOT NULL
UNION ALL
SELECT v.message_id, v.received_at, v.value, 'no_match'
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.location_string = v.location_key AND l.valid_from <= v.probe_time
                    AND l.valid_from + INTERVAL 364 DAY >= v.probe_time)
"""

# Path: '/' and ASCII control characters as upper-case %XX.
_PATH = "replace(file_name, '/', '%2F')" + "".join(
    f", chr({c}), '%{c:02X}')" for c in list(range(32)) + [127]
)
_PATH = "replace(" * 33 + _PATH

NAMED_FILE_EXPORT_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT file_name, {_PATH} AS path, count(*) AS row_count, sum(strlen(line)) AS byte_count
FROM exported GROUP BY file_name
"""

WAVEFORM_BACKFILL_RANGE_SQL = f"""
WITH {CHECKED_FRAMES}, {ATTRIBUTED}, {EXPORTED}
SELECT message_id, file_name, csn, mrn_cell AS mrn, unit_cell AS units, sampling_rate_text AS "samplingRate",
       time_text AS "observationTime", waveform_data AS "waveformData"
FROM exported WHERE obs_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
"""

# Exact quantiles at rank ceil(q * n); the job's estimates must lie within one percent of rank.
ARRIVAL_LAG_QUANTILES_SQL = f"""
WITH {CHECKED_FRAMES},
lags AS (SELECT CAST(local_time AS DATE) AS obs_date,
                epoch_us(received_at) / 1e6 - observation_time AS lag FROM valid)
SELECT obs_date, count(*) AS frames,
       list_sort(list(lag))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(lag))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95,
       list_sort(list(lag))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99
FROM lags GROUP BY obs_date
"""
