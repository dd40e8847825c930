"""Toxicity scores from averaged subword embeddings.

A text is the bag of its character n-grams within words, so a misspelling never seen
before still shares most vectors with the word it hides.  The vectors are averaged, a
linear softmax turns the average into class probabilities, and embeddings and softmax
are trained together in numpy, after Joulin et al., "Bag of Tricks for Efficient Text
Classification" (2016).

Training uses a bounded sample of labelled texts.  Scoring covers every text, where
it lies: the trained model reduces to one weight per n-gram bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_hashes import text_groups

# A-Z in lower case, every ASCII white space a blank.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)
_SIZES = (3, 4, 5)
_HASH = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 16
BITS = 17
# Averages over thousands of n-grams are tiny; the factor keeps vectors in a range that trains well.
_SCALE = 100.0


def _pieces(joined: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of bytes that start and end with a blank; the last blank also opens the next run."""
    at = 0
    while at < len(joined) - 1:
        end = min(at + _PIECE, len(joined) - 1)
        while joined[end] != 32:
            end += 1
        yield at, joined[at:end + 1]
        at = end


def gram_buckets(piece: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size the bucket at every place, and whether the n-gram lies in a word.

    The blank before or after a word counts as its mark.
    """
    letter, wide = piece != 32, piece.astype(np.uint64)
    code, inside = wide, np.ones(len(piece), dtype=bool)
    for n in range(2, min(_SIZES[-1], len(piece)) + 1):
        code = code[:-1] | (wide[n - 1:] << np.uint64(8 * (n - 1)))
        inside = inside[:-1] & letter[n - 2:-1] if n > 2 else inside[:-1]
        if n in _SIZES:
            yield ((code * _HASH) >> np.uint64(64 - BITS)).view(np.int64), inside


def _joined(texts: list[bytes]) -> np.ndarray:
    return _FOLDED[np.frombuffer(b" " + b"  ".join(texts) + b"  ", dtype=np.uint8)]


@dataclass
class ToxicityModel:
    """Log-odds of the toxic class: the mean n-gram weight of a text plus ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        starts = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
        for at, piece in _pieces(_joined(texts)):
            value, grams = np.zeros(len(piece), np.float32), np.zeros(len(piece), np.int32)
            for bucket, inside in gram_buckets(piece):
                value[:len(bucket)] += self.weights[bucket] * inside
                grams[:len(bucket)] += inside
            first, last = np.searchsorted(starts, [at, at + len(piece) - 1], side="right") - 1
            cuts = np.maximum(starts[first:last + 1] - at, 0)
            total[first:last + 1] += np.add.reduceat(value, cuts, dtype=np.float64)
            count[first:last + 1] += np.add.reduceat(grams, cuts)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def train(texts: list[str | None], toxic: list[int], size: int = 4, epochs: int = 12, batch: int = 64,
          rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax jointly with Adagrad on small batches.

    With no texts, or texts of one class only, the model scores every text by the
    share of toxic texts it saw.
    """
    y = np.asarray(toxic, dtype=np.int64)
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), prior)
    bags = []
    for text in texts:
        grams = [bucket[inside] for _, piece in _pieces(_joined([(text or "").encode()]))
                 for bucket, inside in gram_buckets(piece)]
        bucket, n = np.unique(np.concatenate(grams) if grams else np.empty(0, np.int64), return_counts=True)
        bags.append((bucket, _SCALE * n / max(n.sum(), 1)))

    rng = np.random.default_rng(seed)
    embed, out = rng.normal(0, 0.01, (1 << BITS, size)), rng.normal(0, 0.5, (size, 2))
    bias, target = np.array([-prior / 2, prior / 2]), np.eye(2)[y]
    seen_embed, seen_out, seen_bias = np.full(embed.shape, 1e-8), np.full(out.shape, 1e-4), np.full(2, 1e-4)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            grams, place = np.unique(np.concatenate([bags[r][0] for r in rows]), return_inverse=True)
            part = np.concatenate([bags[r][1] for r in rows])
            owner = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            vectors = embed[grams]
            mean = np.stack([np.bincount(owner, v[place] * part, len(rows)) for v in vectors.T], axis=1)
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = error @ out.T
            grad = np.stack([np.bincount(place, b[owner] * part, len(grams)) for b in back.T], axis=1)
            seen_embed[grams] += grad**2
            embed[grams] = vectors - rate * grad / np.sqrt(seen_embed[grams])
            for value, seen, g in ((out, seen_out, mean.T @ error), (bias, seen_bias, error.sum(axis=0))):
                seen += g**2
                value -= 0.1 * rate * g / np.sqrt(seen)
    weights = (_SCALE * (embed @ (out[:, 1] - out[:, 0]))).astype(np.float32)
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def train_on_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "toxic", max_texts: int = 4000, max_chars: int = 20_000_000) -> ToxicityModel:
    """Train on up to ``max_texts`` labelled texts of ``max_chars`` characters in all.

    The texts are those with the smallest hashes of their ids, the same ones on every
    run; a text that no longer fits is skipped.  Labels other than 0 and 1, null ids and texts without a label are left out.
    """
    usable = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_y")).where(
        F.col("_id").isNotNull() & F.col("_y").isin(0, 1))
    chosen = usable.groupBy("_id").agg(F.max("_y").alias("_y")).orderBy(F.xxhash64("_id"), "_id").limit(max_texts)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("_t")).join(
        F.broadcast(chosen), "_id").orderBy(F.xxhash64("_id"), "_id", "_t")
    texts, toxic, chars = [], [], 0
    for row in rows.toLocalIterator():
        if chars + len(row._t or "") > max_chars:
            continue
        chars += len(row._t or "")
        texts.append(row._t)
        toxic.append(row._y)
    return train(texts, toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``, the probability from 0 to 1 that a text is toxic.

    A text without words, null included, gets the base rate.  Other columns pass
    through; a column already called ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(group) for group in text_groups(texts, 1 << 20)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn(output, F.arrow_udf(score, "double")(F.col(text).cast("string")))
