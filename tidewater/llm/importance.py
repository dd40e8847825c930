"""Select documents that resemble good ones by importance resampling.

Two generative models over hashed word unigrams and bigrams are compared: one of
the target, texts labelled good, and one of all raw text.  The ratio of a text's
likelihoods is its importance.  Adding Gumbel noise to the log importances and
keeping the k largest draws k documents without replacement in proportion to them,
after Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023).

Counts cover all texts.  Only the models, of a fixed number of buckets, and the
scores of a bounded number of labelled texts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import unused
from tidewater.llm.exchange import sum_counts
from tidewater.llm.word_hashes import hash_words, run_hashes, text_groups
from tidewater.sources.tables import shared_dir

BITS = 18
# Neutral features added to every text, so that a few unusual words don't condemn a short one.
_PRIOR_FEATURES = 20


def _features(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word and every pair of neighbouring words."""
    words, bounds = hash_words(group)
    owner = np.repeat(np.arange(len(group)), np.diff(bounds))
    pairs, whole = run_hashes(words, bounds, 2)
    bucket = np.concatenate([words, pairs[whole]]) >> np.uint64(64 - BITS)
    return np.concatenate([owner, owner[whole]]), bucket.view(np.int64)


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability per bucket; texts below ``limit`` are unlike the target."""

    log_ratio: np.ndarray
    limit: float = 0.0


def fit_ratio(docs: DataFrame, text: str, is_target: Column) -> ImportanceModel:
    """Count the features of all texts and of the target texts in one pass."""

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        target, done = np.array(batch["target"].to_pylist(), dtype=bool), 0
        for group in text_groups(batch["text"], 1 << 20):
            owner, bucket = _features(group)
            chosen = target[done:done + len(group)][owner]
            yield np.bincount(bucket + chosen * (1 << BITS), minlength=2 << BITS)
            done += len(group)

    rows = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(is_target, F.lit(False)).alias("target"))
    other, target = sum_counts(rows, 2 << BITS, count).reshape(2, -1)
    raw, target = other + target + 1.0, target + 1.0
    return ImportanceModel((np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32))


def log_importance(docs: DataFrame, model: ImportanceModel, text: str) -> Column:
    """Mean log ratio of a text's features; 0 for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model.log_ratio)

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for group in text_groups(texts, 1 << 20):
            owner, bucket = _features(group)
            total = np.bincount(owner, shared.value[bucket], len(group))
            out.append(total / (np.bincount(owner, minlength=len(group)) + _PRIOR_FEATURES))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return F.arrow_udf(score, "double")(F.col(text).cast("string"))


def best_limit(scores: np.ndarray, good: np.ndarray) -> float:
    """The limit that separates good from bad with the fewest errors, each class weighted alike."""
    if good.all() or not good.any():
        return -np.inf if good.all() else 0.0
    order = np.argsort(scores)
    s, g = scores[order], good[order]
    errors = np.cumsum(g) / g.sum() - np.cumsum(~g) / (~g).sum()
    k = int(np.argmin(errors))
    return float((s[k] + s[min(k + 1, len(s) - 1)]) / 2)


def fit_importance(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality", max_labels: int = 20_000) -> ImportanceModel:
    """Fit both models, and the limit between good and bad texts, from labels 1 and 0.

    At most ``max_labels`` labelled ids are used, those with the smallest hashes.  Without
    labels every text is alike and none is rejected.
    """
    chosen = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_good")).where(
        F.col("_id").isNotNull() & F.col("_good").isin(0, 1)).groupBy("_id").agg(F.min("_good").alias("_good")).orderBy(
        F.xxhash64("_id"), "_id").limit(max_labels)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id", "left")
    model = fit_ratio(rows, "_text", F.col("_good") == 1)
    labelled = rows.where(F.col("_good").isNotNull())
    pairs = labelled.select("_good", log_importance(labelled, model, "_text").alias("s")).limit(2 * max_labels).collect()
    model.limit = best_limit(np.array([r.s for r in pairs]), np.array([r._good == 1 for r in pairs], dtype=bool))
    return model


def kth_largest(rows: DataFrame, key: str, k: int, small: int = 10_000) -> float:
    """The exact k-th largest value of a column, found by narrowing a histogram."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while True:
        width = (high - low) / 1000
        inside = rows.where(F.col(key).between(low, high))
        if width == 0 or low + width == low:
            return low
        bins = inside.groupBy(F.least(F.floor((F.col(key) - low) / width), F.lit(999)).alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("b")).collect()
        for found in bins:
            if k <= found.n:
                break
            k -= found.n
        low, high = found.low, found.high
        if found.n <= small:
            return rows.where(F.col(key).between(low, high)).orderBy(F.desc(key)).limit(k).agg(F.min(key)).first()[0]


def resample(docs: DataFrame, model: ImportanceModel, doc_id: str = "doc_id", text: str = "text",
             k: int | None = None, temperature: float = 0.004, seed: int = 1, output: str = "importance") -> DataFrame:
    """Add a struct ``output``: ``log_weight``, the noisy ``key`` and whether the row is ``selected``.

    The ``k`` rows with the largest keys are selected; without ``k``, as many as reach the
    model's limit.  The noise depends on id and seed alone, so a run can be repeated.  Rows
    with equal keys, such as repeated rows, are selected together.  Texts without words
    have weight 0.  Other columns pass through; a column already called ``output`` is
    replaced.
    """
    shared_dir(docs.sparkSession)
    uniform = (F.xxhash64(F.lit(seed), F.col(doc_id)).bitwiseAND(F.lit(2**53 - 1)) + 0.5) / float(2**53)
    noise = -F.ln(-F.ln(uniform))
    weighted = docs.withColumn(output, log_importance(docs, model, text))
    keyed = weighted.withColumn(output, F.struct(
        F.col(output).alias("log_weight"), (F.col(output) / temperature + noise).alias("key")))
    scores = keyed.select(F.col(f"{output}.log_weight").alias("w"), F.col(f"{output}.key").alias("key")).checkpoint()
    if k is None:
        k = scores.where(F.col("w") >= model.limit).count()
    smallest = kth_largest(scores, "key", k) if k > 0 and not scores.isEmpty() else float("inf")
    return keyed.withColumn(output, F.col(output).withField("selected", F.col(f"{output}.key") >= smallest))


def keep_selected(docs: DataFrame, model: ImportanceModel, **options) -> DataFrame:
    """The selected documents, their columns unchanged."""
    (drawn,) = unused(docs, "_importance")
    return resample(docs, model, output=drawn, **options).where(F.col(f"{drawn}.selected")).select(*[f"`{c}`" for c in docs.columns])
