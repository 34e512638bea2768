"""Spark-native scoring and reliability analysis of trial-level experiment logs.

The package turns per-participant trial logs into participant scores and then measures how
reliable those scores are.  Every function takes and returns Spark DataFrames, so the work is
planned by Catalyst and runs wherever the session runs.

Layout:

* ``sources``    -- reading the trial tables and CSV folders, writing exports and versioned tables.
* ``functions``  -- column expressions: labels, recodes, keys, dates, distribution functions.
* ``operators``  -- DataFrame-to-DataFrame building blocks: outlier flags, cell summaries,
  reshaping, exact stratified halves, permutation split-half, tests, ICC and mixed models.
* ``plans``      -- the study jobs built from those blocks, one function per query.
* ``streaming``  -- Structured Streaming ingest and incremental score maintenance.
"""

__version__ = "0.1.0"
