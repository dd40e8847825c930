"""The operators of this package applied to a folder of tables.

Each function takes (spark, tables_dir), covers a whole table and returns one row per
document, page or conversation part.  The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    chat,
    decontamination,
    divergence,
    html_text,
    importance,
    manifest,
    ngram_join,
    passages,
    pieces,
    quality_rules,
    secrets,
    simhash,
    toxicity,
)
from tidewater.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 percent of their 5-word shingles."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw the labels of a fifth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, labels), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules and show what they measured."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality_rules.apply_quality_rules(docs)
    q = F.col("quality")
    return judged.select(
        "doc_id", *[q[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ((q["n_words"] < 50) | (q["n_repeat_words"] * 100 > q["n_words"] * 50)).alias("base_failed"),
        q["failed"].isNull().alias("kept"), q["failed"].alias("failed_rule"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document: counts and a digest of the base kinds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs)
    base = F.filter("secrets", lambda s: s["rank"] < len(secrets.BASE_RULES))
    counts = [F.size(F.filter("secrets", _of_kind(rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in secrets.BASE_RULES]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("secrets")).alias("spans"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and digest what is left of each document without passages of earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = F.col("deduplicated")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", left["n_words"].alias("n_words"), left["n_removed"].alias("n_removed"),
        F.sha2(left["text"], 256).alias("kept_sha256"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents that resemble those labelled good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = importance.fit_importance(docs, read_table(spark, tables_dir, "labels"))
    return importance.resample(docs, model).select("doc_id", "importance.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document lies inside passages of the benchmark."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hits["items"]), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = html_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every document into sampled vocabulary pieces, and digest the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = pieces.decoded(spark, F.col("pieces"), piece_model())
    return pieces.encode(docs, piece_model()).select("doc_id", "pieces", F.sha2(text, 256).alias("decoded_sha256"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the conversations that no longer one continues."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the word use of each source with the other sources of its language and with all of it."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against a manifest of the table, a third of them with a changed text.

    The change only lower-cases A-Z, so texts without capitals still agree.
    """
    docs = read_table(spark, tables_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest.verify_documents(docs, F.when(changed, lower).otherwise(F.col("text")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
