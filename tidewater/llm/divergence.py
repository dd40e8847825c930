"""Audit how the word use of sources differs, language by language.

Terms are counted by sorting pointers, not by cutting texts into strings.  In every portion
of an Arrow text column a pointer stands at the start of each word.  The pointers are sorted
by multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching
Strings", 1997) on slices of eight bytes: only runs of words that agree so far look at their
next slice.  Equal words then lie in one run, in text order, so lengths of runs give how
often each source uses a term and in how many documents.  Spark sums these portions.

Shares are whole numbers in units of 1e-9, so the results are exact and repeatable.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import fresh_dir

# Letters A-Z and a-z, and everything beyond ASCII.
_IS_TERM = np.ones(256, dtype=bool)
_IS_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SLICE = 8
_SLICES = 8  # words that agree in so many slices are compared whole
PORTION = 4 << 20
_USES = "lang string, source string, term string, n long, docs long"
# Shares of all sources and terms that one task compares at once.
_SHARES_TOGETHER = 1 << 14


def term_pointers(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where terms start, and their lengths in bytes; none reaches over the bounds of a text."""
    inside = _IS_TERM[text]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(bounds) > 0
    starts[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    ends[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1 - starts


def sort_pointers(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts words by bytes, equal ones as given, and where runs of equal words begin."""
    padded = np.concatenate([text, np.zeros(SLICE, np.uint8)])
    slices = np.ndarray((len(text) + 1,), ">u8", padded, strides=(1,))

    def key(who: np.ndarray, depth: int) -> np.ndarray:
        if depth == _SLICES * SLICE:
            words = [text[s:s + n].tobytes() for s, n in zip(starts[who], lengths[who], strict=True)]
            rank = {word: k for k, word in enumerate(sorted(set(words)))}
            return np.array([rank[word] for word in words], np.uint64)
        left = np.clip(lengths[who] - depth, 0, SLICE)
        cut = (8 * (SLICE - np.maximum(left, 1))).astype(np.uint64)
        found = slices[np.where(left > 0, starts[who] + depth, 0)].astype(np.uint64)
        return np.where(left > 0, found >> cut << cut, 0).astype(np.uint64)

    order, new = np.arange(len(starts)), np.zeros(len(starts), dtype=bool)
    new[:1] = True
    run, unsure, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(unsure):
        who, runs = order[unsure], run[unsure]
        found = key(who, depth)
        by = np.lexsort((found, runs)) if depth else np.argsort(found, kind="stable")
        order[unsure], found = who[by], found[by]
        new[unsure[1:]] |= (found[1:] != found[:-1]) | (runs[1:] != runs[:-1])
        depth += SLICE
        if depth > _SLICES * SLICE:
            break
        run = np.cumsum(new) - 1
        longer = np.bincount(run, weights=lengths[order] > depth) > 0
        unsure = np.flatnonzero((longer & (np.bincount(run) > 1))[run])
    return order, new


def portion_uses(text: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each group of texts with their numbers of uses and of texts: (terms, groups, n, docs).

    Texts of a group must lie together.
    """
    text = _LOWER[text]
    starts, lengths = term_pointers(text, bounds)
    if not len(starts):
        return [], *[np.empty(0, np.int64)] * 3
    order, new = sort_pointers(text, starts, lengths)
    doc = (np.searchsorted(bounds, starts, side="right") - 1)[order]
    group = groups[doc]
    new_use = new.copy()
    new_use[1:] |= group[1:] != group[:-1]
    new_doc = new.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    first = np.flatnonzero(new_use)
    where = order[first]
    terms = [text[s:s + n].tobytes() for s, n in zip(starts[where], lengths[where], strict=True)]
    return terms, group[first], np.diff(first, append=len(order)), np.add.reduceat(new_doc.astype(np.int64), first)


def _long_text_uses(text: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Terms of one long text with their numbers of uses, found a portion at a time."""
    uses, at = Counter(), 0
    while at < len(text):
        end = min(at + PORTION, len(text))
        while end < len(text) and _IS_TERM[text[end]]:
            end += 1
        terms, _, n, _ = portion_uses(text[at:end], np.array([0, end - at]), np.zeros(1, np.int64))
        uses.update(dict(zip(terms, n.tolist(), strict=True)))
        at = end
    return list(uses), np.array(list(uses.values()), np.int64)


def batch_uses(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Uses of terms by language and source in a batch of (lang, source, text)."""
    keys = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True))
    found = {key: k for k, key in enumerate(sorted(set(keys)))}
    group = np.array([found[key] for key in keys], np.int64)
    order = np.argsort(group, kind="stable")
    names, group = list(found), group[order]
    texts = batch["text"].cast(pa.large_string()).take(pa.array(order))
    _, offsets, letters = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(texts) + 1]
    letters = np.frombuffer(letters or b"", np.uint8)

    def rows(terms: list[bytes], groups: np.ndarray, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        langs, sources = (pa.array([name[k] for name in names]).take(pa.array(groups)) for k in (0, 1))
        return pa.RecordBatch.from_arrays(
            [langs, sources, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
            ["lang", "source", "term", "n", "docs"])

    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[at] + PORTION, side="right")) - 1, at + 1)
        part = letters[offsets[at]:offsets[end]]
        if len(part) > PORTION:  # a single text
            terms, n = _long_text_uses(part)
            yield rows(terms, np.full(len(terms), group[at]), n, np.ones(len(terms), np.int64))
        else:
            yield rows(*portion_uses(part, offsets[at:end + 1] - offsets[at], group[at:end]))
        at = end


def term_uses(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often a source uses a term, and in how many documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batch_uses(batch)

    return docs.select("lang", "source", "text").mapInArrow(count, _USES).groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed_share(n: str, total: str, terms: str) -> Column:
    """1 + floor(1e9 (n + 5) / (total + 5 terms)), exact for counts of any size."""
    def exact(c: str) -> str:
        return f"cast({c} as decimal(20, 0))"
    return F.expr(f"1 + (({exact(n)} + 5) * 1000000000) div ({exact(total)} + 5 * {exact(terms)})")


def _top(rows: DataFrame, most: int) -> DataFrame:
    """Rank the items of each group by value, and keep ranks up to ``most``."""
    best = [F.desc("value"), F.asc("item")]
    # Each part of a group is ranked first, so no task sorts a group of very many items.
    part = Window.partitionBy("lang", "source", F.pmod(F.xxhash64("item"), F.lit(256))).orderBy(*best)
    ranked = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    return ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*best))).where(
        F.col("rank") <= most)


def _compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between the shares of every two sources, over some of the terms.

    Rows without a term give a source's share of terms that it doesn't use.
    """
    unused = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    sources = unused["source"].to_numpy()
    term, terms = pd.factorize(used["term"])
    shares = np.repeat(unused["share"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    shares[np.searchsorted(sources, used["source"].to_numpy()), term] = used["share"]
    parts = []
    for k, source in enumerate(sources):
        others = np.arange(len(sources)) != k
        parts.append(pd.DataFrame({"source": source, "item": sources[others],
                                   "value": np.abs(shares[others] - shares[k]).sum(axis=1, dtype=np.int64)}))
    return pd.concat(parts).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare each source of a language with its other sources and with the whole language.

    A language's terms are those in at least ``min_docs`` of its documents.  Each source has a
    smoothed share for each of them.  The result has (lang, source, part, item, value, rank):

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum of the
      differences of their shares over all terms;
    * part ``term``: ``item`` is one of the ``top_terms`` terms that the source uses most in
      excess of the language, ``value`` the excess.

    Ranks run from the greatest value on, ties by item.  Null languages, sources and texts
    count as empty strings.  Rows are documents, repeated ones too; other columns are
    ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folder = fresh_dir(spark, "term-uses")
    everywhere = Window.partitionBy("lang", "term")
    term_uses(docs).withColumn("lang_n", F.sum("n").over(everywhere)).withColumn(
        "lang_docs", F.sum("docs").over(everywhere)).withColumn(
        "first", F.col("source") == F.min("source").over(everywhere)).where(F.col("lang_docs") >= min_docs).drop(
        "docs", "lang_docs").write.parquet(folder)
    uses = spark.read.schema("lang string, term string, source string, n long, lang_n long, first boolean").parquet(folder)

    # One row for each source of a language: its uses of all terms, and those of the language.
    by_source = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("terms"))
    whole = Window.partitionBy("lang")
    sources = docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").fillna(0).select(
        "lang", "source", "total", F.sum("total").over(whole).alias("lang_total"), F.sum("terms").over(whole).alias("terms"),
        F.count(F.lit(1)).over(whole).alias("sources"))
    sources = sources.withColumn("blocks", F.expr(f"terms * sources div {_SHARES_TOGETHER} + 1").cast("int"))

    shares = uses.join(sources, ["lang", "source"]).withColumn("share", smoothed_share("n", "total", "terms"))
    lang_share = smoothed_share("lang_n", "lang_total", "terms")
    excess = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - lang_share).alias("value")).where("value > 0")

    idle = F.when(F.col("terms") > 0, smoothed_share("0", "total", "greatest(terms, 1)")).otherwise(0)
    blocks = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), idle.alias("share"),
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).unionByName(
        shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block")))
    pairs = blocks.groupBy("lang", "block").applyInPandas(
        _compare_sources, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(best)).withColumn("part", F.lit("pair")).select(*columns).unionByName(
        _top(excess, top_terms).withColumn("part", F.lit("term")).select(*columns))
