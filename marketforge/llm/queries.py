"""Corpus jobs over the tables of a data folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketforge.llm import articles, infill, mixing, quality, suffix_tree, tiling, tokens, toxicity, whitening
from marketforge.llm import lines as line_rules
from marketforge.llm import secrets as secret_rules
from marketforge.llm.near_duplicates import group_near_duplicates
from marketforge.llm.repeated_bytes import remove_repeats


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def id_remainder(divisor: int) -> Column:
    """Remainder of the id's CRC-32, which splits documents into fixed folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratios and the quality verdict of every document."""
    return quality.score_quality(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain most of a benchmark item, in whatever order."""
    return tiling.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return tokens.count_tokens(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(id_remainder(5) != 0)
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"),
                        "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; a seventh of the ids is held out from training."""
    docs = read(spark, data_dir, "documents")
    scored = suffix_tree.score_texts(docs, docs.where(id_remainder(7) != 2))
    return scored.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    found = secret_rules.find_secrets(read(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def of(*wanted: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_rules.span_text(of(*kinds)), 256).alias("base_sha256"),
                        secret_rules.span_text(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that occur earlier in the corpus."""
    cut = remove_repeats(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the documents that nearly repeat an earlier line."""
    return line_rules.repeated_lines(read(spark, data_dir, "documents"))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from it."""
    cut = infill.fill_in_middle(read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infill.restored(), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article on every web page, without what its site repeats around it."""
    return articles.extract_articles(read(spark, data_dir, "pages"))
