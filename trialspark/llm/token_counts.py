"""Token counts of whole texts by byte-pair merging, without making token ids."""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trialspark.llm.tables import add_columns, texts
from trialspark.llm.vocabulary import StretchValues


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every adjacent pair that has a rank is merged, lowest first.

    The symbols form a linked list and their mergeable pairs a heap, so a word of n symbols takes
    n log n steps however long it is.  A pair that an earlier merge broke up is skipped when popped.
    """
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j == n or symbols[j] != b:
            continue
        symbols[i], symbols[j] = a + b, ""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        left -= 1
        for k in (before[i], i):
            if k >= 0 and after[k] < n and (rank := ranks.get((symbols[k], symbols[after[k]]))) is not None:
                heapq.heappush(heap, (rank, k, symbols[k], symbols[after[k]]))
    return left


class TokenCounts(StretchValues):
    """Token count of every space-free stretch of text."""

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file, 0)
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._suffix = model.get("end_of_word_suffix") or ""

    def of_word(self, word: str) -> int:
        return merged_length([*word[:-1], word[-1] + self._suffix], self._ranks)

    def of_special(self, token_id: int) -> int:
        return 1


_counts: dict[str, TokenCounts] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to documents with a ``text`` column.

    ``tokenizer_file`` is a byte-level BPE vocabulary that the ``tokenizers`` library reads; every
    worker opens it by this path.  Its normalizer and split pattern cut a text into words, which
    never reach across a space, so each worker merges a word once and then remembers its count.
    The rows never leave their partition.  A null text counts as empty: no bytes, no tokens.
    Repeated rows are counted each.  The three columns replace input columns of the same names.
    """
    def count(batch: pa.RecordBatch) -> dict:
        if tokenizer_file not in _counts:
            _counts[tokenizer_file] = TokenCounts(tokenizer_file)
        of_text = _counts[tokenizer_file].of_text
        tokens = [sum(of_text(t)) for t in texts(batch)]
        return {"n_bytes": pc.binary_length(pc.fill_null(batch.column("text"), "")).cast(pa.int64()),
                "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", count)
