"""Reference SQL for the body-map jobs, written for DuckDB over the raw ``marker_trials`` view.

Each constant states in plain SQL what one job in :mod:`trialspark.plans.marker` returns; the
tests run both and compare them.  The SQL is a statement of the result, not the Spark plan.
"""

_LINES = """
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM marker_trials),
firsts AS (
  SELECT source_file, participant FROM (
    SELECT source_file, participant,
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id) AS rn
    FROM marker_trials) WHERE rn = 1),
labelled AS (
  SELECT row_id, source_file, row_pos,
    CASE WHEN Navon_corr IS NOT NULL THEN 'Navon'
         WHEN OBW_overestimation_percent IS NOT NULL THEN 'OBW'
         WHEN orientation_response IS NOT NULL THEN 'Orientation'
         WHEN size_error_percent IS NOT NULL THEN 'Size' END AS task,
    CAST((Navon_corr IS NOT NULL)::INT + (OBW_overestimation_percent IS NOT NULL)::INT
       + (orientation_response IS NOT NULL)::INT + (size_error_percent IS NOT NULL)::INT AS INT)
      AS markers,
    Navon_corr, Navon_rt, OBW_overestimation_percent, OBWtrialKey_rt, orientation_error,
    size_error_percent, congruence AS raw_congruence, report AS raw_report, subcond AS raw_subcond
  FROM lines),
trials AS (
  SELECT row_id, source_file, row_pos, task, markers,
    CASE WHEN task = 'Navon' THEN Navon_rt WHEN task = 'OBW' THEN OBWtrialKey_rt END AS rt,
    CASE WHEN task = 'Navon' THEN Navon_corr END AS accuracy,
    CASE WHEN task = 'OBW' THEN OBW_overestimation_percent
         WHEN task = 'Size' THEN size_error_percent END AS overestimation,
    CASE WHEN task = 'Orientation' THEN orientation_error END AS error_degrees,
    CASE WHEN task = 'Navon' THEN raw_congruence END AS congruence,
    CASE WHEN task = 'Navon' THEN raw_report END AS report,
    CASE WHEN task = 'OBW' THEN raw_subcond END AS subcond
  FROM labelled WHERE task IS NOT NULL),
moments AS (
  SELECT source_file, task,
    avg(rt) AS rt_m, stddev_samp(rt) AS rt_s,
    avg(accuracy) AS ac_m, stddev_samp(accuracy) AS ac_s,
    avg(overestimation) AS ov_m, stddev_samp(overestimation) AS ov_s,
    avg(error_degrees) AS ed_m, stddev_samp(error_degrees) AS ed_s
  FROM trials GROUP BY source_file, task),
flagged AS (
  SELECT t.*,
    coalesce(rt >= rt_m + 3 * rt_s OR rt <= rt_m - 3 * rt_s, false) AS flag_rt,
    coalesce(accuracy >= ac_m + 3 * ac_s OR accuracy <= ac_m - 3 * ac_s, false) AS flag_accuracy,
    coalesce(overestimation >= ov_m + 3 * ov_s OR overestimation <= ov_m - 3 * ov_s, false)
      AS flag_overestimation,
    coalesce(error_degrees >= ed_m + 3 * ed_s OR error_degrees <= ed_m - 3 * ed_s, false)
      AS flag_error_degrees
  FROM trials t JOIN moments m USING (source_file, task)),
decided AS (
  SELECT *, CASE WHEN task = 'Navon' THEN flag_rt WHEN task = 'OBW' THEN flag_accuracy
                 WHEN task = 'Orientation' THEN flag_overestimation
                 WHEN task = 'Size' THEN flag_error_degrees ELSE false END AS deleted
  FROM flagged),
kept AS (SELECT * FROM decided WHERE NOT deleted),
cells AS (
  SELECT source_file, task, congruence, report, subcond, count(*) AS n_rows,
    avg(rt) AS mean_rt, avg(accuracy) AS mean_accuracy,
    avg(overestimation) AS mean_overestimation, avg(error_degrees) AS mean_error_degrees,
    CASE WHEN task = 'Navon' THEN 'Navon - ' || coalesce(congruence, 'NA') || '-' || coalesce(report, 'NA')
         WHEN task = 'OBW' THEN 'OBW - ' || coalesce(subcond, 'NA')
         WHEN task = 'Orientation' THEN 'Orientation' END AS cell_key
  FROM kept GROUP BY source_file, task, congruence, report, subcond),
scores AS (
  SELECT c.source_file, f.participant, c.cell_key, s.measure, s.value
  FROM cells c
  JOIN firsts f USING (source_file)
  CROSS JOIN LATERAL (
    SELECT 'Mean RT' AS measure, c.mean_rt AS value WHERE c.task IN ('Navon', 'OBW')
    UNION ALL SELECT 'Mean Accuracy', c.mean_accuracy WHERE c.task = 'Navon'
    UNION ALL SELECT 'Mean Overestimation', c.mean_overestimation WHERE c.task = 'OBW'
    UNION ALL SELECT 'Mean Error Degrees', c.mean_error_degrees WHERE c.task = 'Orientation') s
  WHERE c.cell_key IS NOT NULL)
"""

MARKER_HARMONIZED_TRIALS_SQL = _LINES + """
SELECT t.row_id, t.source_file, t.row_pos, f.participant, t.task, t.rt, t.accuracy,
       t.overestimation, t.error_degrees, t.congruence, t.report, t.subcond, t.markers
FROM trials t LEFT JOIN firsts f USING (source_file)
"""

MARKER_UNLABELLED_ROWS_SQL = _LINES + """
SELECT row_id, source_file, row_pos, markers AS n_markers,
       CASE WHEN markers = 0 THEN 'no_marker' ELSE 'multiple_markers' END AS reason
FROM labelled WHERE markers <> 1
"""

MARKER_OUTLIER_FLAGS_SQL = _LINES + """
SELECT row_id, source_file, task, flag_rt, flag_accuracy, flag_overestimation,
       flag_error_degrees, deleted
FROM decided
"""

MARKER_PARTICIPANT_SCORES_SQL = _LINES + "SELECT * FROM scores"

MARKER_CELL_SUMMARY_SQL = _LINES + """
SELECT source_file, task, congruence, report, subcond, cell_key, n_rows, mean_rt,
       mean_accuracy, mean_overestimation, mean_error_degrees
FROM cells
"""

MARKER_FILE_PARTICIPANT_SQL = _LINES + """
SELECT l.source_file, f.participant,
       regexp_replace(f.participant, '^\\s+|\\s+$', '', 'g') AS participant_trimmed,
       count(*) AS n_lines,
       count(*) FILTER (WHERE task = 'Navon') AS n_navon,
       count(*) FILTER (WHERE task = 'OBW') AS n_obw,
       count(*) FILTER (WHERE task = 'Orientation') AS n_orientation,
       count(*) FILTER (WHERE task = 'Size') AS n_size,
       (SELECT min(received_at) FROM marker_trials m WHERE m.source_file = l.source_file)
         AS first_received
FROM labelled l JOIN firsts f USING (source_file)
GROUP BY l.source_file, f.participant
"""

MARKER_DUPLICATE_DELIVERIES_SQL = """
SELECT source_file, count(*) AS n_rows, count(DISTINCT row_id) AS n_distinct,
       count(*) - count(DISTINCT row_id) AS n_repeated
FROM marker_trials GROUP BY source_file HAVING count(*) > count(DISTINCT row_id)
"""

PARTICIPANT_CODE_AUDIT_SQL = _LINES + """
, files AS (
  SELECT f.source_file, f.participant,
         regexp_replace(f.participant, '^\\s+|\\s+$', '', 'g') AS code,
         min(m.received_at) AS first_received, max(m.received_at) AS last_received
  FROM firsts f JOIN marker_trials m USING (source_file)
  WHERE f.participant IS NOT NULL
  GROUP BY f.source_file, f.participant)
SELECT code AS participant, count(*) AS n_files, count(DISTINCT participant) AS n_spellings,
       min(first_received) AS first_received, max(last_received) AS last_received
FROM files GROUP BY code HAVING count(*) >= 2
"""

MARKER_SCORE_COLUMNS_SQL = _LINES + """
SELECT cell_key || ' - ' || measure AS column_name, count(value) AS n_filled
FROM scores GROUP BY 1 HAVING count(value) > 0
"""

MARKER_SCORES_BY_PARTICIPANT_SQL = _LINES + """
SELECT regexp_replace(participant, '^\\s+|\\s+$', '', 'g') AS participant, cell_key, measure,
       count(value) AS n_files, avg(value) AS mean_value
FROM scores
WHERE participant IS NOT NULL AND regexp_replace(participant, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY 1, 2, 3
"""

MARKER_TRIAL_POSITIONS_SQL = _LINES + """
SELECT l.row_id, l.source_file,
       row_number() OVER (PARTITION BY l.source_file ORDER BY l.row_pos, l.row_id) AS pos_raw,
       CASE WHEN k.row_id IS NOT NULL THEN row_number() OVER (
         PARTITION BY l.source_file, k.row_id IS NOT NULL ORDER BY l.row_pos, l.row_id) END
         AS pos_kept
FROM labelled l LEFT JOIN kept k USING (row_id)
"""

MARKER_CELL_HALF_SIZES_SQL = _LINES + """
SELECT source_file, task, congruence, report, subcond, count(*) AS n, count(*) / 2.0 AS half_size,
       CAST(round_even(count(*) / 2.0, 0) AS BIGINT) AS first_half,
       count(*) - CAST(round_even(count(*) / 2.0, 0) AS BIGINT) AS second_half
FROM kept GROUP BY source_file, task, congruence, report, subcond
"""

MARKER_HALF_COMPLEMENT_SQL = _LINES + """
SELECT row_id, source_file, task FROM kept
QUALIFY row_number() OVER (PARTITION BY source_file, task, congruence, report, subcond
                           ORDER BY md5('1234:' || row_id), row_id)
        > round_even(count(*) OVER (PARTITION BY source_file, task, congruence, report, subcond) / 2.0, 0)
"""

MARKER_REPROCESS_LATE_FILES_SQL = MARKER_PARTICIPANT_SCORES_SQL
