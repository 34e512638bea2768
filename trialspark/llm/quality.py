"""Quality rules: fixed limits on a document's statistics, then boosted trees over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.boosted_trees import Trees, fit
from trialspark.llm.tables import add_columns, texts

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: What the trees read, and whether more of it may only lower (-1) the score or is free (0).
FEATURES = {
    "words": 0, "letters_per_word": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "marks_per_word": 0, "capitals": 0, "digits": 0,
}
STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean")


def repeated_words(words: list) -> tuple[int, int]:
    """Words inside three-word windows found twice or more in the text, and distinct words."""
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(ids) < 3:
        return 0, len(number)
    window = ids[:-2] * len(number) + ids[1:-1]
    if len(number) ** 3 >= 2 ** 63:
        window = np.unique(window, return_inverse=True)[1]
    window = window * len(number) + ids[2:]
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    start = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(3):
        covered[start + k] = True
    return int(covered.sum()), len(number)


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The five counts that the fixed limits use, and the trees' features."""
    words = text.encode().split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    dup_lines = len(lines) - len(set(lines))
    repeats, distinct = repeated_words(words)
    per = max(n, 1)
    features = [np.log1p(n), word_chars / per, symbols / per, dup_lines / max(len(lines), 1), repeats / per,
                distinct / per, sum(map(text.count, ".,;:!?")) / per, _share_of_capitals(text),
                sum(map(text.count, "0123456789")) / per]
    return [n, word_chars, symbols, dup_lines, repeats], features


def _share_of_capitals(text: str) -> float:
    points = np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)
    upper = ((points >= 65) & (points <= 90)) | ((points >= 192) & (points <= 222))
    return float(upper.sum() / max(len(points), 1))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Trees:
    """Fit the trees on ``sample`` labelled documents, those whose ids have the lowest hashes.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are left out.  The ids
    of the sample are few enough to send to every task, so the texts are read in place.
    Without any labelled document the trees score everything alike, just above one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batch: pa.RecordBatch) -> dict:
        return {"features": [statistics(t)[1] for t in texts(batch)]}

    found = (add_columns(rows, "features array<double>", measure)
             .select("doc_id", "quality", "features").toPandas().sort_values("doc_id", kind="stable"))
    if found.empty:
        return fit(np.zeros((1, len(FEATURES))), np.ones(1), list(FEATURES.values()), trees=1)
    return fit(np.stack(found["features"]), found["quality"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees, least_score: float = 0.5,
                  least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, ``score`` and ``kept`` to documents with a ``text``.

    ``base_failed`` holds for texts under ``least_words`` words and for those of whose words more than
    ``most_repeated`` lie in repeated three-word windows.  The others are kept if the trees score them
    ``least_score`` or more.  Rows are judged where they are read.  A null text counts as empty, which
    fails.  Repeated rows are judged alike.  New columns replace input columns of the same names.
    """
    def judge(batch: pa.RecordBatch) -> dict:
        found = [statistics(t) for t in texts(batch)]
        counts = np.array([c for c, _ in found], dtype=np.int64)
        score = trees.score(np.array([f for _, f in found]))
        failed = (counts[:, 0] < least_words) | (counts[:, 4] > most_repeated * counts[:, 0])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return dict(zip(names, counts.T)) | {
            "base_failed": failed, "score": score, "kept": ~failed & (score >= least_score)}

    return add_columns(docs, STATISTICS + ", score double, kept boolean", judge)
