"""Repetitive passages, filter audits and exact duplicates against brute-force versions.

The texts are made up.  They hold nulls, empty and long texts, ties, repeated rows and an extra column whose name
an operator also uses.
"""

import random
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from trialspark.llm import exact_dedup, filter_audit, periodic_runs, queries

SCHEMA = "doc_id long, text string, source string, runs string, digest string, failed string"


def made_up_rows():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeñß#A", k=draw.randint(1, 7))) for _ in range(300)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    texts = [line(draw.randint(1, 150)) for _ in range(60)]
    texts += texts[:15] + [t.upper() for t in texts[3:9]] + [t + " end" for t in texts[:9]]
    texts += [f"{line(20)} {' '.join([line(draw.randint(1, 9))] * draw.randint(2, 12))} {line(3)}" for _ in range(25)]
    texts += [None, "", " \n\t", None, "x", line(9000), "É é", "é é", "same " * 70, "a b " * 4000, "y" * 5000]
    draw.shuffle(texts)
    rows = [(i, t, (None, "", "b", "ç")[i % 4], "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], rows[8]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def all_runs(words, least, turns):
    found = set()
    for period in range(1, len(words) // turns + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                smaller = any(all(words[j] == words[j + q] for j in range(start, start + length - q)) for q in range(1, period))
                if length >= max(least, turns * period) and not smaller:
                    found.add((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_few_different_words():
    draw = random.Random(1)
    for _ in range(1500):
        words, least = draw.choices("abcde"[:draw.choice((1, 2, 2, 3, 5))], k=draw.randint(0, 60)), draw.choice((1, 3, 6, 9, 24))
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = draw.randint(1, 1 + (len(words) - start) // 3)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        found = periodic_runs.periodic_runs([w.encode() for w in words], least, 3).tolist()
        assert [(s, n, p) for s, p, n in found] == all_runs(words, least, 3)


def test_run_digests(docs, rows):
    got = {tuple(r) for r in queries.run_digests(docs).collect()}
    want = set()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words, 24, 3) if len(words) < 9000 else [(0, 8000, 2)] if text.startswith("a b ") else []
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        want.add((doc_id, len(runs), *(most or (None,) * 3), most and 1000 * most[1] // most[2],
                  sha256(listed.encode()).hexdigest(), sha256(b" ".join(kept)).hexdigest()))
    assert got == want


def test_collapsing_keeps_other_columns(docs):
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "source", "digest", "failed", "runs", "collapsed"]
    assert found.count() == docs.count() and periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, turns=2)


def failures(rows):
    ids = {}
    for doc_id, text, *_ in rows:
        ids.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": min(ids[text]) < doc_id}
        out.append((doc_id, source, {f for f, failed in fails.items() if failed}))
    return out


def test_filter_order_audit(spark, docs, rows, tmp_path):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks = {i: (q, t) for i, q, t in labels}
    want = {}
    for doc_id, source, fails in failures(rows):
        good, toxic = marks.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            first = min((order.index(f) for f in fails), default=9)
            for step, name in enumerate(order):
                row = want.setdefault((source or "", order, step + 1), [0] * 6)
                removed = first == step
                for i, more in enumerate((first > step, removed, name in fails and first < step, fails == {name},
                                          removed and good, removed and toxic)):
                    row[i] += int(more)
    total = {}
    for (part, order, step), row in want.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + row[1]
    got = queries.filter_order_audit(spark, str(tmp_path)).collect()
    assert len(got) == len(want) == 600 * 3
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step]
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_copies_in_many_small_batches(spark):
    """Near copies with a long common start, in batches of a few rows, so that copies meet only in the tries."""
    texts = ["z" * 700 + str(i % 40) for i in range(300)] + ["z" * 700, "z", ""] * 2
    rows = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(None, "z", "a"), (None, "new", "a")],
                                 "doc_id long, text string, source string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = filter_audit.failed_filters(rows, {}, "copy").collect()
        prefixes = rows.select(filter_audit.text_prefixes(rows, 8).alias("prefix")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    firsts = {texts.index(t) for t in texts}
    assert {r.doc_id for r in found if not r.failed} == firsts | {None} and len(found) == len(texts) + 2
    assert sum(r.failed for r in found if r.doc_id is None) == 1
    assert prefixes > 40


def test_filters_of_an_empty_table(spark, docs):
    assert filter_audit.failed_filters(docs.limit(0), {}, "copy").count() == 0


def equal_texts(rows):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(lower), []).append(doc_id)
    return {doc_id: (max(ids), len(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc_id in ids}


def checked(found, rows):
    want = equal_texts(rows)
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert all((r.keep_id, r.group_size) == want[r.doc_id][:2] for r in found)
    stay = [r.doc_id for r in found if r.kept]
    assert sorted(stay) == sorted({keep for keep, *_ in want.values()})
    return want


def test_exact_duplicate_documents(spark, docs, rows, tmp_path):
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.exact_duplicate_documents(spark, str(tmp_path)).collect()
    want = checked(found, rows)
    assert all(r.text_sha256 == want[r.doc_id][2] for r in found)


def test_memory_goes_on_after_a_stop_and_compares_texts(spark, docs, rows, tmp_path):
    """Two runs over a growing folder, with a digest of two characters under which different texts often meet."""
    path, home, weak = f"{tmp_path}/documents.parquet", f"{tmp_path}/home", lambda text: F.substring(F.md5(text), 1, 2)
    table = lambda stream: exact_dedup.stored_texts(spark, path, stream, files_per_batch=1)
    docs.where("doc_id % 3 > 0").write.parquet(path)
    exact_dedup.remember_texts(table(True), home, weak)
    docs.where("doc_id % 3 = 0").write.mode("append").parquet(path)
    groups = exact_dedup.remember_texts(table(True), home, weak)
    checked(exact_dedup.exact_duplicates(table(False), groups, weak).collect(), rows)


def test_exact_duplicates_of_an_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.exact_duplicate_documents(spark, str(tmp_path)).count() == 0
