"""Expected-result SQL (DuckDB dialect) for the visit-history jobs.

Each constant states in plain SQL what the DataFrame job of the same name in
``bedside.queries`` returns, over views named after the tables.  The tests run
both and compare the rows.
"""

VISIT_HISTORY = """
history AS (
  SELECT lv.location_visit_id, lv.hospital_visit_id, lv.location_id, b.location_string,
         p.mrn, p.nhs_number, v.encounter, v.valid_from
  FROM location_visit lv
  JOIN hospital_visit v ON lv.hospital_visit_id = v.hospital_visit_id
  JOIN mrn p ON v.mrn_id = p.mrn_id
  JOIN bed_location b ON lv.location_id = b.location_id)"""

DISTINCT_VISITS = """
visits AS (
  SELECT DISTINCT location_string, hospital_visit_id, valid_from, encounter AS csn, mrn, nhs_number
  FROM history WHERE valid_from IS NOT NULL AND location_string IS NOT NULL)"""

LOOKUP_TABLE_COUNTS_SQL = """
SELECT 'mrn' AS table_name, count(*) AS row_count FROM mrn
UNION ALL SELECT 'hospital_visit', count(*) FROM hospital_visit
UNION ALL SELECT 'location_visit', count(*) FROM location_visit
UNION ALL SELECT 'bed_location', count(*) FROM bed_location
"""

PATIENT_VISIT_JOIN_SQL = """
SELECT v.hospital_visit_id, v.mrn_id, p.mrn, p.nhs_number, v.encounter, v.valid_from
FROM hospital_visit v JOIN mrn p ON v.mrn_id = p.mrn_id
"""

VISIT_STAY_JOIN_SQL = """
SELECT lv.location_visit_id, lv.hospital_visit_id, lv.location_id, v.mrn_id, p.mrn, p.nhs_number,
       v.encounter, v.valid_from
FROM location_visit lv
JOIN hospital_visit v ON lv.hospital_visit_id = v.hospital_visit_id
JOIN mrn p ON v.mrn_id = p.mrn_id
"""

STAY_LOCATION_JOIN_SQL = f"WITH {VISIT_HISTORY} SELECT * FROM history"

IDENTITY_PROJECT_SQL = f"WITH {VISIT_HISTORY} SELECT location_visit_id, mrn, nhs_number, encounter AS csn FROM history"

# The busiest bed: most history rows, ties to the smallest text.
LOCATION_FILTER_SQL = f"""
WITH {VISIT_HISTORY},
bed AS (SELECT location_string FROM history WHERE location_string IS NOT NULL
        GROUP BY location_string ORDER BY count(*) DESC, location_string LIMIT 1)
SELECT location_visit_id, hospital_visit_id, location_string, encounter, mrn, valid_from
FROM history WHERE location_string = (SELECT location_string FROM bed)
"""

VISIT_TIME_FILTER_SQL = f"""
WITH {VISIT_HISTORY}
SELECT location_visit_id, hospital_visit_id, location_string, encounter, mrn, valid_from
FROM history
WHERE valid_from BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-31 23:59:59.999999'
"""

VISITS_BY_RECENCY_SQL = f"""
WITH {VISIT_HISTORY}, {DISTINCT_VISITS}
SELECT location_string, hospital_visit_id, valid_from, csn, mrn,
       CAST(row_number() OVER (PARTITION BY location_string
                               ORDER BY valid_from DESC, hospital_visit_id DESC) AS INTEGER) AS recency_rank
FROM visits
"""

LATEST_VISIT_SQL = f"""
WITH {VISIT_HISTORY}, {DISTINCT_VISITS}
SELECT location_string, hospital_visit_id, valid_from, csn, mrn, nhs_number
FROM visits
WHERE valid_from BETWEEN TIMESTAMP '2024-02-15 12:00:00' - INTERVAL 364 DAY AND TIMESTAMP '2024-02-15 12:00:00'
QUALIFY row_number() OVER (PARTITION BY location_string ORDER BY valid_from DESC, hospital_visit_id DESC) = 1
"""

VISIT_START_TIES_SQL = f"""
WITH {VISIT_HISTORY}, {DISTINCT_VISITS}
SELECT location_string, valid_from, count(*) AS visit_count,
       max(hospital_visit_id) AS winner_visit_id, arg_max(csn, hospital_visit_id) AS winner_csn
FROM visits GROUP BY location_string, valid_from HAVING count(*) >= 2
"""

BED_VISIT_INTERVALS_SQL = f"""
WITH {VISIT_HISTORY}, {DISTINCT_VISITS},
winners AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY location_string, valid_from ORDER BY hospital_visit_id DESC) = 1)
SELECT location_string, valid_from AS interval_start, hospital_visit_id, csn, mrn,
       lead(valid_from) OVER (PARTITION BY location_string ORDER BY valid_from) AS interval_end,
       valid_from + INTERVAL 364 DAY AS lookback_end
FROM winners
"""

LOOKUP_ORPHANS_SQL = """
SELECT 'visit_without_patient' AS check_name, count(*) AS rows FROM hospital_visit v
  WHERE NOT EXISTS (SELECT 1 FROM mrn p WHERE p.mrn_id = v.mrn_id)
UNION ALL SELECT 'stay_without_visit', count(*) FROM location_visit lv
  WHERE NOT EXISTS (SELECT 1 FROM hospital_visit v WHERE v.hospital_visit_id = lv.hospital_visit_id)
UNION ALL SELECT 'stay_without_bed', count(*) FROM location_visit lv
  WHERE NOT EXISTS (SELECT 1 FROM bed_location b WHERE b.location_id = lv.location_id)
UNION ALL SELECT 'visit_without_start', count(*) FROM hospital_visit WHERE valid_from IS NULL
"""

LOCATION_STRING_VARIANTS_SQL = """
WITH keyed AS (
  SELECT location_id, location_string,
         lower(regexp_replace(location_string, '^\\s+|\\s+$', '', 'g')) AS variant_key
  FROM bed_location WHERE location_string IS NOT NULL),
counts AS (SELECT variant_key, count(DISTINCT location_string) AS variant_count FROM keyed GROUP BY variant_key)
SELECT k.location_id, k.location_string, k.variant_key, c.variant_count
FROM keyed k JOIN counts c USING (variant_key) WHERE c.variant_count >= 2
"""

MESSAGE_REDELIVERIES_SQL = """
SELECT message_id, count(*) AS copies, count(DISTINCT value) AS distinct_bodies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM waveform_messages GROUP BY message_id HAVING count(*) >= 2
"""

FRAME_SOURCE_SQL = "SELECT message_id, received_at, value FROM waveform_messages"
