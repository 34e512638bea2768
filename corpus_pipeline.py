"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of the stored
tables.  All but the last return the columns of ``documents``.  Between stages the rows are
written to the shared folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm import line_dedup, mixing, packing, quality, simhash
from trialspark.llm.queries import tokenizer_file
from trialspark.llm.tables import saved
from trialspark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the trees learn from labels on stored documents."""
    stored = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    trees = quality.fit_quality(stored, read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    return quality.judge_quality(docs, trees).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines out of texts that repeat another line, and count the characters left."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take sources by weight; a document taken twice is two rows."""
    return mixing.mixed(docs, mixing.repeating_weights((5.0, 2.0, 1.0)), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut documents into pieces that fill training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to the stored ``documents``; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
