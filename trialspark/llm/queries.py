"""The corpus operators applied to stored tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm import (embedding_dedup, exact_dedup, filter_audit, line_dedup, mixing, packing, passage_dedup,
                            periodic_runs, quality, sharding, simhash, token_counts, url_filter)
from trialspark.session import new_run_dir
from trialspark.sources.tables import read_table, table_path

SITE_RULES = (
    url_filter.site_rule("com/", "allow"),
    url_filter.site_rule("example.com/en/", "block"),
    url_filter.site_rule("www.example.com/en/", "allow"),
    url_filter.site_rule("net/es/", "block"),
    url_filter.site_rule("net/fr/", "block"),
)
#: Words that mark pages without running text.
PAGE_WORDS = ("login", "signin", "signup", "register", "cart", "checkout", "search", "calendar",
              "casino", "poker", "porn", "xxx", "torrent")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_source_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 5, 2 and 1 in turn."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    sized = mixing.mix_sources(docs, mixing.repeating_weights((5.0, 2.0, 1.0)), share=1.5, most=2.0)
    return sized.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    trees = quality.fit_quality(docs, read_table(spark, base_dir, "labels", ["doc_id", "quality"]))
    return quality.judge_quality(docs, trees).drop("text")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds one training sequence."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return token_counts.count_tokens(docs, tokenizer_file()).drop("text")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, and by which site rule."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    rules = [*SITE_RULES, *map(url_filter.word_rule, PAGE_WORDS)]
    return url_filter.judge_urls(pages, rules).drop("url")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lines of every document repeat another line, exactly or nearly, and which line is kept for each."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = line_dedup.repeated_lines(docs)
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed", "kept")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    pieces = packing.pack(docs, tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words every document loses to passages of 35 words that repeat, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return passage_dedup.without_repeated_passages(docs).drop("kept")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's links to near-duplicates of its label, and the group it belongs to."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding", "label"])
    return embedding_dedup.near_duplicate_vectors(vectors)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equally many rows."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = sharding.shard_documents(docs, shards=24)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's passages that repeat back to back: their number, the most repetitive, and digests of all
    and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Runs come by start, then period, so the first of equally repetitive ones stays.
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Tests by a text's UTF-8 bytes and words: too short, few different words, many capitals, symbols.
TEXT_FILTERS = {
    "A": lambda raw, words: len(words) < 50,
    "B": lambda raw, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda raw, words: 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(raw.decode()),
    "D": lambda raw, words: len(raw.translate(None, SYMBOLS)) < len(raw),
}


def filter_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source at every step of every order, and what good and toxic documents go."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "source"])
    labels = (read_table(spark, base_dir, "labels", ["doc_id", "quality", "toxic"]).groupBy("doc_id")
              .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    failed = filter_audit.failed_filters(docs, TEXT_FILTERS, copy="E").join(labels, "doc_id", "left")
    audit = filter_audit.audit_orders(failed.withColumn("source", F.coalesce("source", F.lit(""))), "ABCDE")
    return audit.withColumnRenamed("source", "part")


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts, met as a stream, and whether it is the one that stays."""
    path = table_path(base_dir, "documents")
    groups = exact_dedup.remember_texts(exact_dedup.stored_texts(spark, path, stream=True), new_run_dir(spark, "texts"))
    return exact_dedup.exact_duplicates(exact_dedup.stored_texts(spark, path), groups).withColumnRenamed("digest", "text_sha256")
