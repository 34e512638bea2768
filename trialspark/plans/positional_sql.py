"""Reference SQL for the insight-study and cross-study jobs, for DuckDB over the raw views."""

_LINES = """
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM positional_trials),
labelled AS (
  SELECT row_id, source_file, row_pos,
    CASE WHEN row_pos BETWEEN 1 AND 71 THEN 'Cue' WHEN row_pos BETWEEN 72 AND 121 THEN 'CRA'
         WHEN row_pos BETWEEN 122 AND 188 THEN 'Navon' WHEN row_pos BETWEEN 189 AND 218 THEN 'Faces'
         WHEN row_pos BETWEEN 219 AND 314 THEN 'OBW' END AS task,
    * EXCLUDE (row_id, source_file, row_pos)
  FROM lines),
trials AS (
  SELECT row_id, source_file, row_pos, task,
    CAST(nullif(CASE task WHEN 'Cue' THEN cueTaskResponseKey_rt WHEN 'CRA' THEN CRApresentationResponseKey_rt
         WHEN 'Navon' THEN resp_rt WHEN 'Faces' THEN facesResponseKey_rt WHEN 'OBW' THEN 0 END, 'NaN'::DOUBLE)
         AS DOUBLE) AS rt,
    CAST(nullif(CASE task WHEN 'Cue' THEN cueTaskResponseKey_corr WHEN 'CRA' THEN answerKey_corr
         WHEN 'Navon' THEN resp_corr END, 'NaN'::DOUBLE) AS DOUBLE) AS accuracy,
    CAST(nullif(CASE task WHEN 'CRA' THEN insightReportKey_keys WHEN 'Faces' THEN facesRatingKey_keys END,
         'NaN'::DOUBLE) AS DOUBLE) AS response,
    CASE WHEN task = 'OBW' AND nullif(spacing, 'NaN'::DOUBLE) <> 0
         THEN (nullif(curSep, 'NaN'::DOUBLE) - spacing) / spacing END AS overestimation,
    CAST(CASE WHEN task = 'Cue' THEN CASE WHEN cueCondition IN (0, 3) THEN 0
         WHEN cueCondition IN (1, 2) THEN 1 END END AS INT) AS cue_condition,
    CAST(CASE cueFocus WHEN 'big' THEN 0 WHEN 'small' THEN 1 END AS INT) AS cue_focus,
    CASE WHEN task = 'Navon' THEN congruence END AS congruence,
    CASE WHEN task = 'Navon' THEN report END AS report,
    CASE WHEN task = 'OBW' THEN subcond END AS subcond
  FROM labelled WHERE task IS NOT NULL),
moments AS (
  SELECT source_file, task, avg(rt) AS task_mean, stddev_samp(rt) AS task_sd
  FROM trials GROUP BY source_file, task),
flagged AS (
  SELECT t.*, task_mean, task_sd,
    coalesce(rt >= task_mean + 3 * task_sd OR rt <= task_mean - 3 * task_sd, false) AS outlier
  FROM trials t JOIN moments USING (source_file, task)),
decided AS (
  SELECT *, coalesce((rt IS NULL OR outlier) AND task <> 'OBW', false) AS deleted FROM flagged),
kept AS (
  SELECT *,
    CASE task WHEN 'Navon' THEN 'Navon - ' || coalesce(congruence, 'NA') || '-' || coalesce(report, 'NA')
      WHEN 'Cue' THEN 'Cue - ' || coalesce(CAST(cue_condition AS VARCHAR), 'NA') || ' - Focus '
                      || coalesce(CAST(cue_focus AS VARCHAR), 'NA')
      WHEN 'OBW' THEN 'OBW - ' || coalesce(subcond, 'NA')
      WHEN 'Faces' THEN 'Faces' WHEN 'CRA' THEN 'CRA' END AS cell_key
  FROM decided WHERE NOT deleted)
"""

POSITIONAL_HARMONIZED_TRIALS_SQL = _LINES + """
SELECT row_id, source_file, row_pos, task, rt, accuracy, response, overestimation, cue_condition,
       cue_focus, congruence, report, subcond FROM trials
"""

POSITIONAL_OUTLIER_FLAGS_SQL = _LINES + """
SELECT row_id, source_file, task, task_mean, task_sd, outlier, deleted FROM decided
"""

POSITIONAL_CELL_SUMMARY_SQL = _LINES + """
SELECT source_file, task, cue_condition, cue_focus, congruence, report, subcond, cell_key,
       count(*) AS n_rows, avg(rt) AS mean_rt, avg(accuracy) AS mean_accuracy,
       avg(response) AS mean_response, avg(overestimation) AS mean_overestimation
FROM kept GROUP BY ALL
"""

POSITIONAL_MISSING_CELLS_SQL = _LINES + """
, required(cell_key) AS (VALUES ('CRA'), ('Cue - 0 - Focus 0'), ('Cue - 0 - Focus 1'),
    ('Cue - 1 - Focus 0'), ('Cue - 1 - Focus 1'), ('Faces'), ('Navon - consistent-small'),
    ('Navon - consistent-big'), ('Navon - conflicting-small'), ('Navon - conflicting-big'),
    ('OBW - none'), ('OBW - object')),
files AS (SELECT DISTINCT source_file FROM positional_trials)
SELECT f.source_file, r.cell_key FROM files f CROSS JOIN required r
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.source_file = f.source_file AND k.cell_key = r.cell_key)
"""

POSITIONAL_CORRECT_RT_SCORES_SQL = _LINES + """
SELECT source_file, cell_key,
       avg(CASE WHEN accuracy = 0 THEN NULL ELSE rt END) AS mean_rt_correct,
       count(CASE WHEN accuracy = 0 THEN NULL ELSE rt END) AS n_correct,
       count(*) FILTER (WHERE accuracy = 0) AS n_errors
FROM kept WHERE task IN ('Cue', 'Navon') GROUP BY source_file, cell_key
"""

POSITIONAL_FILE_QUALITY_SQL = """
WITH firsts AS (
  SELECT source_file, participant FROM (
    SELECT source_file, participant,
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id) AS rn
    FROM positional_trials) WHERE rn = 1),
raw AS (SELECT source_file, count(*) AS n_rows, min(received_at) AS first_received
        FROM positional_trials GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n_lines, max(row_pos) AS max_pos,
             count(*) FILTER (WHERE row_pos > 314) AS "trailing"
      FROM (SELECT DISTINCT ON (row_id) * FROM positional_trials) GROUP BY source_file)
SELECT source_file, participant, n_rows, n_lines, max_pos, max_pos >= 314 AS complete, "trailing",
       first_received
FROM raw JOIN d USING (source_file) JOIN firsts USING (source_file)
"""

OBW_RELATIVE_ERROR_SQL = """
SELECT row_id, source_file, subcond,
       CASE WHEN nullif(spacing, 'NaN'::DOUBLE) <> 0
            THEN (nullif(curSep, 'NaN'::DOUBLE) - spacing) / spacing END AS rel_error
FROM (SELECT DISTINCT ON (row_id) * FROM positional_trials) WHERE row_pos BETWEEN 219 AND 314
"""

_FILE_CODES = """
codes AS (
  SELECT 'm' AS t, source_file, regexp_replace(participant, '^\\s+|\\s+$', '', 'g') AS code FROM (
    SELECT source_file, participant,
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id) AS rn
    FROM marker_trials) WHERE rn = 1
  UNION ALL
  SELECT 'p', source_file, regexp_replace(participant, '^\\s+|\\s+$', '', 'g') FROM (
    SELECT source_file, participant,
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id) AS rn
    FROM positional_trials) WHERE rn = 1)
"""

PARTICIPANT_STUDY_OVERVIEW_SQL = "WITH " + _FILE_CODES + """
SELECT code AS participant, count(*) FILTER (WHERE t = 'm') AS marker_files,
       count(*) FILTER (WHERE t = 'p') AS positional_files,
       count(*) FILTER (WHERE t = 'm') > 0 AND count(*) FILTER (WHERE t = 'p') > 0 AS in_both
FROM codes WHERE code IS NOT NULL AND code <> '' GROUP BY code
"""

_STAMP_FILES = """
WITH f AS (
  SELECT study, source_file, date, received FROM (
    SELECT 'bodymap' AS study, source_file, date,
           min(received_at) OVER (PARTITION BY source_file) AS received,
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id) AS rn
    FROM marker_trials
    UNION ALL
    SELECT 'insight', source_file, date, min(received_at) OVER (PARTITION BY source_file),
           row_number() OVER (PARTITION BY source_file ORDER BY row_pos, row_id)
    FROM positional_trials) WHERE rn = 1),
p AS (SELECT *, try_strptime(date, '%Y-%m-%d_%Hh%M.%S.%g') AS local_start FROM f)
"""

FILE_ARRIVAL_LATENESS_SQL = _STAMP_FILES + """
SELECT study, source_file, timezone('UTC', local_start) AS session_start, received,
       (epoch_us(received) - epoch_us(timezone('UTC', local_start))) / 3600000000.0 AS delay_hours,
       (epoch_us(received) - epoch_us(timezone('UTC', local_start))) / 3600000000.0 > 24 AS late
FROM p
"""
