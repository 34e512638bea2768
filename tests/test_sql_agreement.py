"""Each job whose result plain SQL can state is compared with that statement, row for row.

The statements run in DuckDB over the same Parquet tables; the comparison ignores row order and
allows a relative error of 1e-6 in floating-point values.  Both the small scale and the odd
copy (nulls, repeated lines, repeated keys) are checked.
"""

import pytest

import oracle
from trialspark.plans import (marker, marker_sql, positional, positional_sql, stroop, stroop_sql,
                              studies)

_SQL_MODULES = (marker_sql, positional_sql, stroop_sql)
_JOB_MODULES = (marker, positional, stroop, studies)


def _cases():
    cases = []
    for sql_mod in _SQL_MODULES:
        for const in dir(sql_mod):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[:-4].lower()
            job = next((getattr(m, name) for m in _JOB_MODULES if hasattr(m, name)), None)
            assert job is not None, f"no job for {const}"
            cases.append((name, job, getattr(sql_mod, const)))
    return sorted(cases, key=lambda c: c[0])


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    base = oracle.scale_dir(scale)
    diff = oracle.compare(job(spark, base), sql, base)
    assert diff is None, f"{name} on {scale}: {diff}"
