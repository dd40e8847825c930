"""Prepare a training corpus: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep
the columns of ``documents``.  ``run`` writes what a stage returns and reads it again for
the next, so a lost executor costs no more than its share of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, importance, ngram_join, pieces, secrets
from tidewater.llm.queries import piece_model
from tidewater.sources.tables import fresh_dir, read_table


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    model = importance.fit_importance(docs, read_table(spark, tables_dir, "labels"))
    return importance.keep_selected(docs, model)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_representatives(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoding_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into vocabulary pieces, and digest the texts that they decode to.

    The pieces are stored before they are decoded.  In one step every task would hold two
    Python processes, one for each direction.
    """
    path = fresh_dir(spark, "pieces")
    pieces.encode(docs, piece_model()).select("doc_id", "lang", "source", "pieces").write.parquet(path)
    text = pieces.decoded(spark, F.col("pieces"), piece_model())
    return spark.read.parquet(path).withColumn("decoded_sha256", F.sha2(text, 256))


STAGES = [
    ("quality classifier", quality_stage),
    ("n-gram Jaccard join", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("secret scans", secrets_stage),
    ("SentencePiece encoding", encoding_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the encoded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
