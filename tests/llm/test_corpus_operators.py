"""The corpus operators against brute-force versions, on small rows that the tests build.

The texts are made up.  They hold nulls, empty and long texts, ties, repeated rows and an extra column whose
name an operator also uses.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trialspark.llm import (boosted_trees, embedding_dedup, line_dedup, mixing, packing, passage_dedup,
                            quality, sharding, simhash, token_counts, unions, url_filter)
from trialspark.llm.tables import saved

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, kept string"


def made_up_rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeñß", k=draw.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    shared = line(60)
    texts = ["\n".join(line(draw.randint(3, 40)) for _ in range(draw.randint(1, 6))) for _ in range(60)]
    texts += [t + " end" for t in texts[:8]] + texts[8:12] + [f"{line(9)}\n{shared} {line(5)}" for _ in range(9)]
    texts += [None, "", " \n\t", "x", line(9000), "Same\x1cWORD same\x85word", "<|endoftext|> don't 12 ½", "y" * 5000]
    rows = [(i, t, (None, "a", "b", "ç")[i % 4], "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[5], "a", None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def roots(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in linked:
        a, b = (root[a], root[b])
        root = {n: min(a, b) if r in (a, b) else r for n, r in root.items()}
    return root


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, n) for n in range(101, 160)]
    found = unions.components(spark.createDataFrame(path + star, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == (
        {n: 0 for n in range(41)} | {n: 100 for n in range(100, 160)})


def test_token_counts_equal_the_library(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t, *_ in rows)
    found = token_counts.count_tokens(docs, TOKENIZER, limit=100).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in found)
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_url_rules(spark):
    rules = [url_filter.site_rule("com/", "allow"), url_filter.site_rule("example.com/en/", "block"),
             url_filter.site_rule("www.example.com/en/", "allow"), url_filter.word_rule("casino")]
    cases = [("http://EXAMPLE.com/en/1?x", "example.com", "/en/1", "example.com/en/", "block"),
             ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("https://m.example.com/EN/", "m.example.com", "/EN/", "com/", "allow"),
             ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
             ("http://example.com", "example.com", "", None, "allow"),
             ("http://example.org/casino#a", "example.org", "/casino", None, "block"),
             ("http://example.org/a/Casino", "example.org", "/a/Casino", None, "block"),
             ("http://com/casino", "com", "/casino", "com/", "allow"),
             ("a://b://c/d", "b:", "//c/d", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(c[0], "clash") for c in cases] * 2, "url string, rule string")
    found = url_filter.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, found)) == Counter(cases * 2)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_on_random_addresses(spark):
    """Rules from a table, some of them without an ASCII word, against every rule tried on every address."""
    draw = random.Random(2)
    bits = ["a", "B", "ab", "Ab", "é", "-", ".", "/", "рф", "1", "%20"]
    text = lambda most: "".join(draw.choices(bits, k=draw.randint(1, most)))
    table = ([("site", f"{text(3).lower()}/{text(2)}", draw.choice(("allow", "block"))) for _ in range(25)]
             + [("word", text(2), "block") for _ in range(6)] + [("site", "рф/", "block"), ("word", "é", "block")])
    table = list({t[1]: t for t in table}.values())
    rules = url_filter.rules_of(spark.createDataFrame(table * 2, "kind string, text string, verdict string"))
    assert len(rules) == len(table) and any(not r.words for r in rules)
    urls = [f"http://{text(4)}/{text(6)}" for _ in range(600)]
    fitting = 0
    for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect():
        fits = [x for x in rules if re.search(x.pattern, r.host + r.path, re.A)]
        sites = sorted((x for x in fits if x.is_site), key=lambda x: (len(x.name), x.name))
        fitting += bool(fits)
        assert (r.rule, r.verdict) == ((sites[-1].name, sites[-1].verdict) if sites else (None, "block" if fits else "allow"))
    assert 50 < fitting < 600


def test_mix_reaches_its_targets(docs, rows, empty):
    weigh = mixing.repeating_weights((5.0, 2.0, 1.0))
    mix = lambda: mixing.mix_sources(docs, weigh, share=1.5, most=2.0).select(
        "doc_id", "source", "size", "target", "copies").toPandas()
    found = mix()
    assert sorted(found["size"]) == sorted(len(words_of(t)) for _, t, *_ in rows)
    sizes = found.groupby("source", dropna=False)["size"].sum()
    assert found.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * sizes.sum())
    for source, part in found.groupby("source", dropna=False):
        taken = (part["size"] * part["copies"]).sum()
        assert abs(taken - part["target"].iloc[0]) <= part["size"].max() and part["copies"].max() <= 2
    key = ["doc_id", "size"]
    assert mix().sort_values(key, ignore_index=True).equals(found.sort_values(key, ignore_index=True))
    assert mixing.mixed(docs, weigh, 1.5).count() == found["copies"].sum()
    assert mixing.mixed(empty, weigh).columns == empty.columns and mixing.mixed(empty, weigh).count() == 0


def test_trees_learn_and_keep_directions():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 3))
    y = (x[:, 0] - x[:, 1] ** 2 + draw.normal(scale=0.3, size=3000) > -0.5).astype(float)
    trees = boosted_trees.fit(x[:2000], y[:2000], [1, 0, -1])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    for feature, sign in ((0, 1), (2, -1)):
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(-3, 3, 40), 50)
        assert (sign * np.diff(trees.score(grid).reshape(50, 40), axis=1) >= -1e-12).all()


def test_quality_statistics(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(50)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()
    want = Counter()
    for i, text, *_ in rows:
        words, lines = words_of(text), [line for line in (text or "").split("\n") if line.encode().split()]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        want[(i, len(words), sum(len(w.decode()) for w in words), sum(map((text or "").count, "#*$%&|<>")),
              len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))] += 1
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[n] for n in names) for r in found) == want
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert quality.judge_quality(empty, quality.fit_quality(empty, labels)).count() == 0


def test_repeated_lines(docs, rows, empty):
    places = {}
    for i, text, *_ in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.encode().split():
                places.setdefault(line, set()).add((i is None, i or 0, n))
    lines = list(places)
    sets = [{t[k:k + 9] for k in range(len(t) - 8)} for t in lines]
    linked = [(a, b) for b in range(len(lines)) for a in range(b)
              if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    groups = {}
    for n, root in roots(range(len(lines)), linked).items():
        groups.setdefault(root, set()).update(places[lines[n]])
    want = {p for g in groups.values() for p in sorted(g)[1:]}
    for most in (2048, 4):
        found = line_dedup.repeated_lines(docs, most=most).collect()
        assert len(found) == len(rows)
        assert {(r["doc_id"] is None, r["doc_id"] or 0, n) for r in found for n in r["removed"]} == want
        stays = {p: min(g) for g in groups.values() for p in g}
        for r in found:
            assert [(k["doc_id"] is None, k["doc_id"] or 0, k["line"]) for k in r["kept"]] == [
                stays[r["doc_id"] is None, r["doc_id"] or 0, n] for n in r["removed"]]
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_simhash_groups(docs, rows, empty):
    prints = {}
    for i, text, *_ in rows:
        words = words_of((text or "").encode().lower().decode())
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.setdefault(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), []).append(i)
    first = {p: min(i for i in ids if i is not None) for p, ids in prints.items()}
    root = roots(first.values(), [(first[a], first[b]) for a in prints for b in prints if (a ^ b).bit_count() <= 3])
    want = Counter((i, f"{p:016x}", root[first[p]]) for p, ids in prints.items() for i in ids)
    for most in (4096, 4):
        assert Counter(map(tuple, simhash.near_duplicates(docs, most=most).collect())) == want
    stay = simhash.one_of_each(docs)
    assert stay.columns == docs.columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(set(root.values()))
    unnamed = docs.where("doc_id is null or doc_id = 3").withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.one_of_each(unnamed.union(unnamed)).count() == 2
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    often = Counter(tuple(w[k:k + 35]) for _, t, *_ in rows for w in [words_of(t)] for k in range(len(w) - 34))
    want = Counter()
    for i, text, *_ in rows:
        words = words_of(text)
        gone = {k + d for k in range(len(words) - 34) if often[tuple(words[k:k + 35])] > 1 for d in range(35)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[(i, len(words), len(gone), hashlib.sha256(kept).hexdigest())] += 1
    found = passage_dedup.without_repeated_passages(docs)
    assert Counter(map(tuple, found.drop("kept").collect())) == want
    assert passage_dedup.without_repeated_passages(empty).count() == 0


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 16))
    x = np.concatenate([c + draw.normal(scale=0.12, size=(n, 16)) for n, c in zip([300] + [9] * 29, centres)])
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(x)] + [(1000 + n, x[5].tolist(), 1) for n in range(4)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 0),
           (2004, x[0].tolist(), None), (2005, [1.0], 0), (None, x[0].tolist(), 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = np.array([v for _, v, _ in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    root = roots(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near)))])
    for options in ({}, {"leaf": 40, "most": 50}):
        found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(vectors, **options).collect()}
        assert len(found) == len(rows + odd)
        assert sum(found[i]["n_links"] for i in ids) >= 0.9 * near.sum()
        assert all(found[i]["n_links"] <= n for i, n in zip(ids, near.sum(axis=1)))
        assert np.mean([found[i]["component_id"] == root[i] for i in ids]) > 0.95
        assert all(found[r[0]]["n_links"] == 0 and found[r[0]]["component_id"] == r[0] for r in odd)
    assert embedding_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_leaves_are_split_until_they_keep_their_size(spark):
    """A small sample cannot place all splits at once, so later rounds split leaves again."""
    random = np.random.default_rng(3)
    centres = np.repeat(random.standard_normal((2000, 24)), 3, axis=0)
    unit = (centres + 0.2 * random.standard_normal(centres.shape)).astype(np.float32)
    vectors = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(unit)], "vec_id long, label string, embedding array<float>")
    points = saved(vectors.select(F.col("vec_id").alias("point"), "label", "embedding"), "points")
    sizes = [r["count"] for r in embedding_dedup.filed_in_leaves(points, 60, 300).groupBy("leaf").count().collect()]
    assert max(sizes) <= 60 and sum(sizes) >= 4 * len(unit)

    exact = unit.astype(np.float64) / np.linalg.norm(unit.astype(np.float64), axis=1, keepdims=True)
    links = (exact @ exact.T >= 0.93).sum(axis=1) - 1
    found = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(vectors, leaf=60, sample=300).collect()}
    assert all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.9 * links.sum() > 0


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, float(i)], 0) for i in range(5)] + [(10, [1.0, 2.0, 3.0], 1), (11, [1.0, 2.0, 3.1], 1), (12, [1.0, 2.0, 3.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    assert (found[10], found[11], found[12]) == ((1, 10), (1, 10), (0, 12))


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = packing.curve_place(cells, bits=3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[place.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, size=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (pieces["offset"] == ends - pieces["length"]).all()
    assert sorted(pieces.groupby("sequence_id")["length"].sum())[1:] == [256] * (pieces["sequence_id"].nunique() - 1)
    want = Counter()
    for i, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want[(i, len(ids), int(ids.astype(np.int64).sum()))] += 1
    pieces["sum"] = [int(np.frombuffer(p, "<u4").astype(np.int64).sum()) for p in pieces["ids"]]
    assert pieces["length"].sum() == sum(n * c for (_, n, _), c in want.items())
    assert pieces["sum"].sum() == sum(s * c for (_, _, s), c in want.items())
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_even_shards_keep_copies_together(spark, docs, rows, empty):
    found = sharding.shard_documents(docs, 4).toPandas()
    assert Counter(zip(found["size"], found["text_crc32"])) == Counter(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, *_ in rows)
    sizes = found.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 4
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    copies = spark.createDataFrame([(i, f"text {i % 20 if i < 60 else i}") for i in range(120)], "doc_id long, text string")
    placed = sharding.shard_documents(copies, 4).toPandas()
    assert (placed.groupby("text_crc32")["shard"].nunique() == 1).mean() > 0.9
    assert sharding.shard_documents(empty, 4).count() == 0


def test_copies_that_fill_most_of_a_shard_stay_together(spark):
    copies = spark.createDataFrame([(i, f"text {max(i, 50)}") for i in range(240)], "doc_id long, text string")
    placed = sharding.shard_documents(copies, 4).toPandas()
    assert (placed.groupby("text_crc32")["shard"].nunique() == 1).all()


@pytest.mark.parametrize("few", [64, 8])
def test_groups_go_where_they_have_room(spark, few):
    sizes = [1300] + [90, 60, 40] * 9 + [10] * 90 + [2] * 60 + [1] * 400
    copies = [(i, f"text {n}") for n, size in enumerate(sizes) for i in range(size)]
    placed = sharding.shard_documents(spark.createDataFrame(copies, "doc_id long, text string"), 24, few).toPandas()
    per_shard = placed.groupby("shard").size()
    assert per_shard.max() - per_shard.min() <= 1
    groups = placed.groupby("text_crc32")["shard"].agg(["size", "nunique"])
    assert (groups[groups["size"] <= per_shard.min()]["nunique"] == 1).all()
    assert groups["nunique"].max() <= -(-1300 // per_shard.min()) + 1


def test_groups_move_to_the_shard_that_holds_most_of_them(spark):
    """Rows start in shards by hash; of groups that want the same shard, those that find it full move elsewhere."""
    linked = spark.createDataFrame([(i, i // 10) for i in range(200)], "row long, lead long")
    home = {r.row: r.home for r in linked.select("row", F.pmod(F.xxhash64("row"), F.lit(4)).alias("home")).collect()}
    placed = {r.lead: r.shard for r in sharding.propagate_shards(linked, [1000] * 4).collect()}
    for lead, shard in placed.items():
        heard = Counter(home[row] for row in range(10 * lead, 10 * lead + 10))
        assert heard[shard] == max(heard.values())
    tight = Counter(r.shard for r in sharding.propagate_shards(linked, [50] * 4).collect())
    assert tight == {s: 5 for s in range(4)} and Counter(placed.values()) != tight
