"""Remove passages that an earlier document already contains.

Every run of ``length`` words is hashed, and a run that a document with a smaller id also
holds is a duplicate.  Neighbouring duplicate runs are joined into one range, even if they
come from different documents.  This replaces a relative Lempel-Ziv parse, which grows
factors against a reference text: the words to remove need no reference positions, and a
passage that lies across two factors is found too.

The index is spread by content.  Each run of ``length`` words is filed under the
smallest hash of the shorter runs inside it, its block.  Equal runs have equal blocks,
and neighbouring runs mostly share theirs, so ranges stay in one piece on the way.
Only the first document of a batch that holds a run is sent; the others already know
that it is theirs to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import unused
from tidewater.llm.exchange import bucket_count, for_each_bucket, packed, packed_schema
from tidewater.llm.word_hashes import hash_words, mix, run_hashes, sliding, text_groups

_RUNS = {"run": np.uint64, "doc": np.int64, "version": np.int64, "place": np.int32}
_FACTORS = "doc long, version long, start int, end int"


def _factors(doc: np.ndarray, version: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Join neighbouring places of a document into ranges of words."""
    order = np.lexsort((place, version, doc))
    doc, version, place = doc[order], version[order], place[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (place[1:] > place[:-1] + length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first]), pa.array(version[first]), pa.array(place[first], pa.int32()),
         pa.array(place[last] + length, pa.int32())], ["doc", "version", "start", "end"])


def _found_before(run: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries hold a run that an entry of a smaller document also holds."""
    order = np.lexsort((doc, run))
    new = np.ones(len(run), dtype=bool)
    new[1:] = run[order][1:] != run[order][:-1]
    smallest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(run) else doc
    later = np.zeros(len(run), dtype=bool)
    later[order] = doc[order] > smallest
    return later


def duplicate_factors(docs: DataFrame, doc_id: str, text: str, length: int = 50) -> DataFrame:
    """Word ranges (doc, version, start, end) whose runs of ``length`` words an earlier document has.

    ``version`` is a hash of the text, which tells rows with the same id apart.
    """
    buckets, half = bucket_count(docs), (length + 1) // 2

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["doc"].to_numpy(), batch["version"].to_numpy()
            done = 0
            for group in text_groups(batch["text"]):
                words, bounds = hash_words(group)
                owner = np.repeat(np.arange(done, done + len(group)), np.diff(bounds))
                done += len(group)
                run, whole = run_hashes(words, bounds, length)
                place = np.flatnonzero(whole)
                if not len(place):
                    continue
                block = sliding(run_hashes(words, bounds, half)[0], length - half + 1, np.minimum)[place]
                doc, version = ids[owner[place]], versions[owner[place]]
                local = (place - bounds[owner[place] - (done - len(group))]).astype(np.int32)
                later = _found_before(run[place], doc)
                # Known duplicates travel as entries of an impossible run, spread by document.
                kept = ~later
                yield packed((mix(block[kept]) % np.uint64(buckets)).astype(np.int32), {
                    "run": run[place][kept], "doc": doc[kept], "version": version[kept], "place": local[kept]})
                if later.any():
                    yield packed((mix(doc[later].view(np.uint64)) % np.uint64(buckets)).astype(np.int32), {
                        "run": np.zeros(later.sum(), np.uint64), "doc": doc[later], "version": version[later],
                        "place": local[later]})

    def look_up(run: np.ndarray, doc: np.ndarray, version: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        drop = (run == 0) | _found_before(run, doc)
        yield _factors(doc[drop], version[drop], place[drop], length)

    rows = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    return for_each_bucket(rows.mapInArrow(index, packed_schema(_RUNS)), _RUNS, look_up, _FACTORS)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50,
                             output: str = "deduplicated") -> DataFrame:
    """Add a struct ``output``: ``n_words``, ``n_removed`` and ``text``, the words that stay joined by blanks.

    A word goes if a run of ``length`` words over it also starts in a document with a
    smaller id, judged on the texts as given.  Ids are integers.  Words are runs of
    anything but ASCII white space; shorter texts lose nothing.  A null text has no words.
    Rows without an id lose nothing and take nothing from others; rows with the same id
    don't count as earlier for each other.  Other columns pass through; a column already
    called ``output`` is replaced.
    """
    doc, version, ranges = unused(docs, "_doc", "_version", "_factors")
    factors = duplicate_factors(docs, doc_id, text, length).groupBy("doc", "version").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(ranges)).withColumnsRenamed(
        {"doc": doc, "version": version})

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, factors in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            words = (text or "").encode().split()
            kept, at = [], 0
            for factor in factors or ():
                kept += words[at:factor["start"]]
                at = max(at, factor["end"])
            kept += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    joined = docs.join(factors, (F.col(doc_id).cast("long") == F.col(doc)) & (F.xxhash64(text) == F.col(version)),
                       "left")
    parsed = F.arrow_udf(cut, "n_words long, n_removed long, text string")(F.col(text).cast("string"), F.col(ranges))
    return joined.withColumn(output, parsed).drop(doc, version, ranges)
