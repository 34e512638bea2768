"""All stages of the corpus pipeline on small made-up documents, and on an empty table."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Prose-like texts with copies, near copies, repeated lines, nulls, empty texts and rows that repeat."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeionrst", k=draw.randint(2, 8))) for _ in range(900)]
    line = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    common = line(30)
    texts = ["\n".join([line(draw.randint(20, 60)) for _ in range(4)] + [common] * (i % 5 == 0)) for i in range(80)]
    texts += texts[:10] + [t + " Extra" for t in texts[10:20]] + ["#$% " * 200] * 3 + [None, "", " ", line(5000)]
    rows = [(i, t, "en", (None, "a", "b")[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, texts[3], None, "a", None)], common


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage(spark, tmp_path, empty):
    rows, common = made_up_documents()
    docs = spark.createDataFrame([] if empty else rows, DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [] if empty else [(r[0], int("#" not in (r[1] or "#")), 0) for r in rows[:-3]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, kept, str(tmp_path))
        path = f"{tmp_path}/stage-{number}"
        made.write.parquet(path)
        made = spark.read.parquet(path)
        if number < 4:
            assert made.schema == kept.schema, name
        kept = made
        counts.append(kept.collect())
    good, lines, single, mixed, packed = counts
    if empty:
        assert not any(counts)
        return
    assert 60 < len(good) < len(rows) and not any("#" in r.text for r in good)
    assert sum(common in r.text for r in lines) == 1 and len(lines) == len(good)
    assert all(r.n_chars == len(r.text) for r in lines)
    assert len(single) < len(lines) and len({r.text for r in single}) == len(single)
    assert {r.text for r in mixed} <= {r.text for r in single} and mixed
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed}
