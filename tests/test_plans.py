"""Physical plans: per-file and per-subject jobs move the trial table across the network once.

All later steps of these jobs (de-duplication, outlier moments, positions, cell and condition
summaries) are keyed by the run file or the subject, so the only exchange is the one that
partitions the lines by that unit.
"""

import re

import pytest

from trialspark.plans import marker, positional, stroop

SINGLE_SHUFFLE = [
    (marker.harmonized_trials, "source_file"),
    (marker.participant_scores, "source_file"),
    (marker.marker_outlier_flags, "source_file"),
    (marker.marker_trial_positions, "source_file"),
    (marker.marker_cell_summary, "source_file"),
    (positional.positional_outlier_flags, "source_file"),
    (positional.positional_cell_summary, "source_file"),
    (positional.positional_scores, "source_file"),
    (stroop.stroop_condition_summary, "subject"),
    (stroop.stroop_effect_scores, "subject"),
]


def _exchanges(plan_text: str) -> list[str]:
    """Arguments of every shuffle exchange (broadcasts excluded) in a formatted plan."""
    sections = re.split(r"^\(\d+\) ", plan_text, flags=re.M)
    return [re.search(r"^Arguments: (.*)$", s, re.M).group(1)
            for s in sections if s.startswith("Exchange\n")]


@pytest.mark.parametrize("job,unit", SINGLE_SHUFFLE, ids=[j.__name__ for j, _ in SINGLE_SHUFFLE])
def test_one_shuffle_by_unit(spark, small_dir, capsys, job, unit):
    job(spark, small_dir).explain("formatted")
    exchanges = _exchanges(capsys.readouterr().out)
    assert len(exchanges) == 1, exchanges
    assert exchanges[0].startswith(f"hashpartitioning({unit}#"), exchanges
