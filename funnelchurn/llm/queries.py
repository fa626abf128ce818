"""Corpus queries over a folder of tables, each with the parameters used in production."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchurn.llm.decontamination import find_contamination
from funnelchurn.llm.fill_in_middle import fill_in_middle, restored
from funnelchurn.llm.jaccard_join import jaccard_components
from funnelchurn.llm.lm_scoring import score_documents, train_network
from funnelchurn.llm.main_text import extract_main_text
from funnelchurn.llm.packing import pack_documents
from funnelchurn.llm.quality_rules import judge_quality
from funnelchurn.llm.secret_scan import scan_secrets
from funnelchurn.llm.source_mixing import mix_sources
from funnelchurn.llm.suffix_dedup import remove_repeated_passages
from funnelchurn.llm.token_counts import count_tokens
from funnelchurn.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return jaccard_components(_table(spark, tables_dir, "documents"), 4, 85, 100)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), _tokenizer_file()).withColumn(
        "over_limit", F.col("n_tokens") > 1024)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in each document, counted by kind and listed by position."""
    found = scan_secrets(_table(spark, tables_dir, "documents"))
    kinds = ("assign", "access", "hex")

    def of(*wanted):
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def packed_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer_file())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass over the corpus in which small sources weigh more than their size."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the ids whose labels the model never sees.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out).select(
        "doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a network trained on the whole corpus."""
    docs = _table(spark, tables_dir, "documents")
    return score_documents(docs, train_network(docs))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; from 5% of its words on it counts as contaminated."""
    found = find_contamination(_table(spark, tables_dir, "documents"),
                               _table(spark, tables_dir, "benchmark"))
    listed = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), contaminated())


def contaminated():
    """Whether a document has to go for the benchmark passages in it."""
    return ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with hashes of that text and of what it restores."""
    return fill_in_middle(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
