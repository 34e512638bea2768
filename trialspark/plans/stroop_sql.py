"""Plain SQL statements of the Stroop jobs whose results SQL can state, used to test them.

The statements read the stored tables as views named after them (``session_trials``) and are
written for DuckDB.  They restate each result from its definition, independently of the Spark
plans.
"""

# Distinct lines of well-named files, tagged with subject and session from the base name.
_TAGGED = r"""
WITH lines AS (
    SELECT DISTINCT ON (row_id) * FROM session_trials
),
named AS (
    SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM lines
),
tagged AS (
    SELECT row_id,
           regexp_extract(base, '^stroop_(.+)_([12])\.csv$', 1) AS subject,
           CAST(regexp_extract(base, '^stroop_(.+)_([12])\.csv$', 2) AS INTEGER) AS session,
           Block AS block, Trial AS trial, Condition AS condition, Correct AS correct, RT AS rt
    FROM named
    WHERE regexp_matches(base, '^stroop_(.+)_([12])\.csv$')
)
"""

_EFFECTS = _TAGGED + r""",
effects AS (
    SELECT subject, session,
           CASE WHEN count(*) FILTER (WHERE condition = 2) > 0
                 AND count(*) FILTER (WHERE condition = 0) > 0
                 AND count(rt) FILTER (WHERE condition = 2) = count(*) FILTER (WHERE condition = 2)
                 AND count(rt) FILTER (WHERE condition = 0) = count(*) FILTER (WHERE condition = 0)
                THEN avg(rt) FILTER (WHERE condition = 2) - avg(rt) FILTER (WHERE condition = 0)
           END AS effect
    FROM tagged
    GROUP BY subject, session
)
"""

SESSION_TRIALS_INGEST_SQL = _TAGGED + """
SELECT row_id, subject, session, block, trial, condition, correct, rt FROM tagged
"""

SESSION_FILE_PAIRS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM session_trials),
named AS (SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM lines),
tagged AS (
    SELECT row_id, file_name,
           regexp_extract(base, '^stroop_(.+)_([12])\.csv$', 1) AS subject,
           CAST(regexp_extract(base, '^stroop_(.+)_([12])\.csv$', 2) AS INTEGER) AS session
    FROM named WHERE regexp_matches(base, '^stroop_(.+)_([12])\.csv$')
)
SELECT subject,
       max(file_name) FILTER (WHERE session = 1) AS file_t1,
       max(file_name) FILTER (WHERE session = 2) AS file_t2,
       count(*) FILTER (WHERE session = 1) AS n_t1,
       count(*) FILTER (WHERE session = 2) AS n_t2
FROM tagged GROUP BY subject
"""

STROOP_CONDITION_SUMMARY_SQL = _TAGGED + """
SELECT subject, session, condition,
       count(*) AS n_trials,
       count(*) FILTER (WHERE correct = 1) AS n_correct,
       count(*) FILTER (WHERE rt IS NULL) AS n_missing_rt,
       avg(rt) AS mean_rt
FROM tagged GROUP BY subject, session, condition
"""

SESSION_TRIAL_SEQUENCE_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT ON (row_id) * FROM session_trials),
per_file AS (
    SELECT file_name, count(*) AS n_trials, max(Trial) AS max_trial,
           count(*) FILTER (WHERE Trial IS NULL) AS null_trials
    FROM lines GROUP BY file_name
),
repeats AS (
    SELECT file_name, count(*) AS repeated_trials
    FROM (SELECT file_name, Trial FROM lines WHERE Trial IS NOT NULL
          GROUP BY file_name, Trial HAVING count(*) > 1)
    GROUP BY file_name
),
expected AS (
    SELECT file_name, unnest(range(1, max_trial + 1)) AS t FROM per_file WHERE max_trial >= 1
),
missing AS (
    SELECT e.file_name, count(*) AS missing_trials
    FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.file_name = e.file_name AND l.Trial = e.t)
    GROUP BY e.file_name
)
SELECT p.file_name, p.n_trials, p.max_trial,
       coalesce(r.repeated_trials, 0) AS repeated_trials,
       coalesce(m.missing_trials, 0) AS missing_trials,
       p.null_trials,
       coalesce(r.repeated_trials, 0) = 0 AND coalesce(m.missing_trials, 0) = 0
           AND p.null_trials = 0 AS valid
FROM per_file p
LEFT JOIN repeats r USING (file_name)
LEFT JOIN missing m USING (file_name)
"""

STROOP_EFFECT_SCORES_SQL = _EFFECTS + """
SELECT subject, session, effect FROM effects
"""

EFFECT_DESCRIPTIVES_SQL = _EFFECTS + """
SELECT session, count(*) AS n,
       CASE WHEN count(effect) = count(*) THEN avg(effect) END AS mean,
       CASE WHEN count(effect) = count(*) THEN stddev_samp(effect) END AS sd
FROM effects GROUP BY session
"""

EFFECT_DESCRIPTIVES_DISPLAY_SQL = _EFFECTS + """
SELECT session, count(*) AS n,
       round_even(CASE WHEN count(effect) = count(*) THEN avg(effect) END, 3) AS mean,
       round_even(CASE WHEN count(effect) = count(*) THEN stddev_samp(effect) END, 3) AS sd
FROM effects GROUP BY session
"""

RETEST_WIDE_SQL = _EFFECTS + """
SELECT subject, 'No' AS pooled, 'Sample Mean' AS "Replication",
       max(effect) FILTER (WHERE session = 1) AS "Stroop_T1",
       max(effect) FILTER (WHERE session = 2) AS "Stroop_T2"
FROM effects GROUP BY subject
"""

FIRST_EFFECT_SCORES_SQL = _EFFECTS + """
SELECT CAST(row_number() OVER (ORDER BY subject, session) AS INTEGER) AS rank,
       subject, session, effect
FROM effects ORDER BY subject, session LIMIT 6
"""

EFFECT_CODED_TRIALS_SQL = _TAGGED + """
SELECT row_id, subject, session, trial, CASE WHEN condition = 0 THEN -1 ELSE 1 END AS code, rt
FROM tagged WHERE condition IN (0, 2)
"""

STROOP_TRIAL_PAIRS_SQL = _TAGGED + """,
c0 AS (SELECT subject, session, rt,
              row_number() OVER (PARTITION BY subject, session ORDER BY trial, row_id) AS k
       FROM tagged WHERE condition = 0),
c2 AS (SELECT subject, session, rt,
              row_number() OVER (PARTITION BY subject, session ORDER BY trial, row_id) AS k
       FROM tagged WHERE condition = 2)
SELECT c0.subject, c0.session, CAST(c0.k AS INTEGER) AS k, c0.rt AS rt0, c2.rt AS rt2,
       c2.rt - c0.rt AS rt_diff
FROM c0 JOIN c2 USING (subject, session, k)
"""

# Twenty hash-defined permutations of the congruent and incongruent strata, sessions pooled.
SPLIT_HALF_DIFFERENCE_SEEDED_SQL = _TAGGED + """,
used AS (SELECT * FROM tagged WHERE condition IN (0, 2) AND rt IS NOT NULL),
sizes AS (SELECT subject, condition, count(*) AS m FROM used GROUP BY subject, condition),
eligible AS (
    SELECT subject FROM sizes GROUP BY subject
    HAVING count(*) FILTER (WHERE condition = 0 AND m >= 2) = 1
       AND count(*) FILTER (WHERE condition = 2 AND m >= 2) = 1
),
perms AS (SELECT unnest(range(1, 21)) AS p),
ranked AS (
    SELECT u.subject, u.condition, u.rt, p.p,
           row_number() OVER (PARTITION BY p.p, u.subject, u.condition
                              ORDER BY md5('1234:' || p.p || ':' || u.row_id), u.row_id) AS pos,
           count(*) OVER (PARTITION BY p.p, u.subject, u.condition) AS m
    FROM used u JOIN eligible USING (subject), perms p
),
halves AS (
    SELECT p, subject,
           avg(rt) FILTER (WHERE condition = 2 AND pos <= m // 2)
             - avg(rt) FILTER (WHERE condition = 0 AND pos <= m // 2) AS h1,
           avg(rt) FILTER (WHERE condition = 2 AND pos > m // 2)
             - avg(rt) FILTER (WHERE condition = 0 AND pos > m // 2) AS h2
    FROM ranked GROUP BY p, subject
),
per_perm AS (
    SELECT p, count(*) AS n, corr(h1, h2) AS r FROM halves GROUP BY p
),
sb AS (SELECT *, 2 * r / (1 + abs(r)) AS sb FROM per_perm)
SELECT max(n) AS n, avg(r) AS splithalf,
       quantile_cont(r, 0.025) AS low, quantile_cont(r, 0.975) AS high,
       avg(sb) AS spearman_brown,
       quantile_cont(sb, 0.025) AS sb_low, quantile_cont(sb, 0.975) AS sb_high
FROM sb
"""
