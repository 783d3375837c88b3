"""The corpus operators applied to stored tables with production parameters.

Each function takes (spark, folder) and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (alignment, decontaminate, jaccard, language, licenses, lines, mixing, packing, pages, repeats,
                            runs, sharding, toxicity)
from candlewick.llm.vocabularies import tokenizer_file
from candlewick.sources.tables import read_table

#: Share of labelled rows that stays out of training: crc32 of the doc_id modulo 5 is 0.
TOXICITY_FOLDS = 5
#: Of four folds by crc32 of the doc_id, the one that language learning never sees.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
SHARDS = 24


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled texts outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    network = language.learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.language(F.col("text").cast("string"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once 100-byte strings seen earlier are removed."""
    return repeats.without_repeats(read_table(spark, folder, "documents"), 100).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept; sources stand for hosts."""
    return lines.quality(read_table(spark, folder, "documents"), host="source").select(
        "doc_id", *lines.COUNTS, "base_failed", "kept", "common_words")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with coverage and span."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return pages.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    text = F.col("text").cast("string")
    slim = docs.select("doc_id", "text", sharding.row_bytes(text).alias("bytes"),
                       F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    return sharding.sharded(slim, SHARDS).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % alike, by component."""
    like = jaccard.Similarity(width=3, num=90, den=100)
    return jaccard.similar_groups(read_table(spark, folder, "documents"), like).select(
        "doc_id", "n_shingles", "component_id", "n_linked")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mixed(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(TOXICITY_FOLDS) != 0)
    grammar = toxicity.learn(docs, labels)
    return docs.select("doc_id", (_fold(TOXICITY_FOLDS) == 0).alias("held_out"),
                       toxicity.toxicity(F.col("text").cast("string"), grammar).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens dealt to sequences of 4,096, as full as can be."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Where two tokenizers cut every document alike, and how usual the links of their tokens are."""
    found = alignment.aligned(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                              tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.weighed(found.select("*", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.collapsed(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
        .withColumn("exponent_milli", F.expr("1000 * length div period")).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"))
