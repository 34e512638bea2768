"""Passages that repeat themselves back to back, found by common extensions on suffix trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialspark.llm.passage_dedup import window_hashes
from trialspark.llm.tables import add_columns, texts


class SuffixTree:
    """Ukkonen's suffix tree of a list of positive numbers, behind which a zero marks the end.

    ``extension`` tells how far the suffixes from two places agree: the depth of their leaves' lowest common
    ancestor, which is the least depth between them on an Euler tour, looked up in constant time.
    """

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]
        self._grow()
        tour, at = [], np.zeros(len(self.symbols), np.int64)
        for suffix, depth in self._visits(1):
            if suffix is not None:
                at[suffix] = len(tour)
            tour.append(depth)
        self._at, self._least = at, [np.array(tour, np.int32)]
        while 2 << len(self._least) - 1 <= len(tour):
            half, last = 1 << len(self._least) - 1, self._least[-1]
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _grow(self) -> None:
        symbols, size = self.symbols, len(self.symbols)
        start, end, link, below = [0], [0], [0], [{}]

        def node(first: int, last: int) -> int:
            start.append(first)
            end.append(last)
            link.append(0)
            below.append({})
            return len(start) - 1

        here, edge, along, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(symbols):
            waiting, unlinked = waiting + 1, 0
            while waiting:
                if not along:
                    edge = i
                child = below[here].get(symbols[edge])
                if child is None:
                    below[here][symbols[edge]] = node(i, size)
                    reached = here
                else:
                    length = end[child] - start[child]
                    if along >= length:
                        here, edge, along = child, edge + length, along - length
                        continue
                    if symbols[start[child] + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = here
                        break
                    reached = node(start[child], start[child] + along)
                    below[here][symbols[edge]] = reached
                    start[child] += along
                    below[reached] = {symbols[start[child]]: child, symbol: node(i, size)}
                if unlinked:
                    link[unlinked] = reached
                unlinked, waiting = reached, waiting - 1
                if here:
                    here = link[here]
                elif along:
                    along, edge = along - 1, i - waiting + 1
        self._start, self._end, self._below = start, end, below

    def _visits(self, sign: int) -> Iterator[tuple[int | None, int]]:
        """Places of an Euler tour as (suffix, depth); inner nodes, met before each child, have no suffix.

        Children come by rising symbols, or by falling ones if ``sign`` is -1; the end always comes first.
        """
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node is None:
                yield None, depth
            elif self._below[node]:
                below = self._below[node]
                for symbol in sorted(below, key=lambda s: sign * s if s else -math.inf, reverse=True):
                    child = below[symbol]
                    stack.append((child, depth + self._end[child] - self._start[child]))
                    stack.append((None, depth))
            else:
                yield len(self.symbols) - depth, depth

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` equal those from places ``b``, which differ from them."""
        low, high = np.minimum(self._at[a], self._at[b]), np.maximum(self._at[a], self._at[b])
        level = np.frexp(high - low + 1)[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            rows, least = level == k, self._least[k]
            out[rows] = np.minimum(least[low[rows]], least[high[rows] + 1 - (1 << int(k))])
        return out

    def lyndon_ends(self, sign: int) -> np.ndarray:
        """Where the longest Lyndon word from each place ends: at the next suffix that sorts lower."""
        size = len(self.symbols)
        rank, ends = [0] * size, [size] * size
        for place, suffix in enumerate(s for s, _ in self._visits(sign) if s is not None):
            rank[suffix] = place
        for i in range(size - 2, -1, -1):
            j = i + 1
            while rank[j] > rank[i]:
                j = ends[j]
            ends[i] = j
        return np.array(ends[:-1], np.int64)


def runs_of(symbols: list[int], least: int, turns: int) -> np.ndarray:
    """Rows (start, period, length) of all runs with ``turns`` periods and ``least`` symbols or more.

    Every run holds a Lyndon word of its period, for rising or for falling symbols, that is the longest one
    from its place.  So each such word is a candidate, extended to both sides by the two trees.
    """
    size, ahead, behind = len(symbols), SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for sign in (1, -1):
        first, after = np.arange(size), ahead.lyndon_ends(sign)
        start = first - behind.extension(size - first, size - after)
        period, length = after - first, after + ahead.extension(first, after) - start
        found.append(np.stack([start, period, length], axis=1)[length >= np.maximum(least, turns * period)])
    return np.unique(np.concatenate(found), axis=0)


def repetitive_stretches(words: list[bytes], least: int, turns: int) -> Iterator[tuple[int, int]]:
    """Stretches of words outside which no run can lie, so that ordinary prose needs no tree.

    Any ``least`` // 3 words in a run occur again within one period, which is at most the stretch's length
    divided by ``turns``.  A stretch in which that fails somewhere is cut there.
    """
    width = max(least // 3, 1)
    if len(words) < least:
        return
    hashes, = window_hashes(words, (width,))
    order = np.argsort(hashes, kind="stable")
    gap = np.where(np.diff(hashes[order]) == 0, np.diff(order), len(words))
    nearest = np.empty(len(hashes), np.int64)
    nearest[order] = np.minimum(np.r_[gap, len(words)], np.r_[len(words), gap])
    open_ = [(0, len(hashes))]
    while open_:
        first, last = open_.pop()
        near = nearest[first:last] <= (last - first + width - 1) // turns
        for a, b in (first + np.flatnonzero(np.diff(np.r_[False, near, False]))).reshape(-1, 2).tolist():
            if b - a + width - 1 >= least:
                if (a, b) == (first, last):
                    yield a, b + width - 1
                else:
                    open_.append((a, b))


def periodic_runs(words: list[bytes], least: int = 24, turns: int = 3) -> np.ndarray:
    """Rows (start, period, length) of all runs in a text's words, by start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    for a, b in repetitive_stretches(words, least, turns):
        numbers: dict[bytes, int] = {}
        runs = runs_of([numbers.setdefault(w, len(numbers) + 1) for w in words[a:b]], least, turns)
        found.append(runs + [a, 0, 0])
    return np.unique(np.concatenate(found), axis=0)


def collapse_runs(docs: DataFrame, least: int = 24, turns: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``.

    A run is a stretch of words with a smallest period that neither neighbouring word continues, at least ``least``
    words and ``turns`` periods long (``turns`` is 3 or more).  ``runs`` lists their start (from 0),
    length and period, by start, then period.  ``collapsed`` is the text's words, joined by one space, without those that
    some run holds after its first period.

    Words are separated by ASCII white space.  Documents are handled one by one, whatever their id: repeated rows get equal
    results, null and texts without words no runs and an empty ``collapsed``, an empty table no rows.  A worker
    holds the trees of one repetitive stretch at a time, some hundred bytes a word, so a very long text
    costs memory only where it repeats itself.  Other columns stay, but for ones named like the new ones.
    """
    if turns < 3:
        raise ValueError("runs need three turns or more")

    def make(batch: pa.RecordBatch) -> dict:
        runs, collapsed = [], []
        for text in texts(batch):
            words = text.encode().split()
            found = periodic_runs(words, least, turns)
            if len(found):
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, found[:, 0] + found[:, 1], 1)
                np.add.at(steps, found[:, 0] + found[:, 2], -1)
                words = [words[i] for i in np.flatnonzero(steps.cumsum()[:-1] == 0).tolist()]
            runs.append([{"start": s, "length": n, "period": p} for s, p, n in found.tolist()])
            collapsed.append(b" ".join(words).decode())
        return {"runs": runs, "collapsed": collapsed}

    return add_columns(docs, "runs array<struct<start: long, length: long, period: long>>, collapsed string", make)
