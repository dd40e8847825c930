"""Group documents whose SimHash fingerprints differ in very few bits.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word shingles, so
small changes of the text flip few bits (Charikar, "Similarity Estimation Techniques from
Rounding Algorithms", 2002).

Close fingerprints are found by the pigeonhole principle.  A fingerprint has eight blocks
of eight bits.  Two that differ in two bits differ in two blocks at most, so they agree in
some choice of six.  Every fingerprint is filed under each of the 28 choices, and only
those filed together are compared.  With 48 bits given, a file has at most 2 ** 16
fingerprints, whatever the number of documents.  Copies share one fingerprint, which is
compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import component_roots, oriented_edges
from tidewater.sources.tables import fresh_dir

SEED = 42
BLOCKS = 8
_PORTION = 1 << 20
_LINKS_TOGETHER = 1 << 20


def shingle_hashes(text: bytes, width: int) -> Iterator[bytes]:
    """Digests of all shingles of ``width`` words, joined, for a portion of the text at a time.

    Words are in lower case (A-Z).  A text of fewer words is one shingle.
    """
    carried, at, short = [], 0, True
    while at < len(text):
        end = at + _PORTION
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        words = carried + text[at:end].lower().split()
        if len(words) >= width:
            short = False
            shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
            yield b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        carried, at = words[len(words) - width + 1:] if len(words) >= width else words, end
    if short and carried:
        yield xxhash.xxh64_digest(b" ".join(carried), SEED)


def text_fingerprint(text: bytes, width: int = 3) -> int:
    """The bits that are set in over half of the shingles' hashes, as a signed number; 0 without words."""
    ones, n = np.zeros(64, np.int64), 0
    for digests in shingle_hashes(text, width):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(bits)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = 3) -> Column:
    """The fingerprint of a text column as a long; a null text counts as empty."""

    def of_batch(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_binary())
        return pa.array([text_fingerprint(t.as_py() or b"", width) for t in values], pa.int64())

    return F.arrow_udf(of_batch, "long")(text.cast("string"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked items the smallest label among them; every label is its own label."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while not np.array_equal(label, label[label]):
            label = label[label]


def file_links(new: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the place of the first one it is connected with in its file.

    ``new`` marks where a file begins.  Fingerprints are compared with the next one of
    their file, then with the one after, and so on.
    """
    file, label = np.cumsum(new), np.arange(len(prints))
    here, step, first, second = label, 0, [], []
    while len(here):
        step += 1
        here = here[here + step < len(prints)]
        here = here[file[here] == file[here + step]]
        close = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= distance]
        first.append(close)
        second.append(close + step)
        if sum(map(len, first)) > _LINKS_TOGETHER or not len(here):
            label = _merge(label, np.concatenate(first), np.concatenate(second))
            first, second = [], []
    return label


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between fingerprints that differ in at most ``distance`` bits.

    ``prints`` holds each fingerprint once, in a column ``print``.  The links connect what is
    close, directly or through others; pairs that others connect are left out.
    """
    choices = []
    for free in combinations(range(BLOCKS), distance):
        kept = sum(0xFF << 8 * b for b in range(BLOCKS) if b not in free)
        choices.append(F.lit(kept - (1 << 64) if kept >> 63 else kept))
    filed = prints.select("print", F.posexplode(F.array(*choices)).alias("choice", "mask")).select(
        "choice", F.col("print").bitwiseAND(F.col("mask")).alias("shared"), "print")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice, shared, found = [np.empty(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                choice, shared, found = (np.concatenate([held, batch[name].to_numpy()]) for held, name in
                                         ((choice, "choice"), (shared, "shared"), (found, "print")))
            if not len(found):
                continue
            new = np.ones(len(found), dtype=bool)
            new[1:] = (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])
            # The last file may go on in the next batch.
            whole = len(found) if batch is None else int(np.flatnonzero(new)[-1])
            label = file_links(new[:whole], found[:whole].view(np.uint64), distance)
            linked = np.flatnonzero(label != np.arange(whole))
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[label[linked]])], ["a", "b"])
            choice, shared, found = choice[whole:], shared[whole:], found[whole:]

    return filed.repartition("choice", "shared").sortWithinPartitions("choice", "shared").mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3,
                          distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable by links.  Ids are integers.  All texts
    without words, null ones included, have fingerprint zero and are linked with each
    other.  Each row is a document, also where ids repeat or are null; a group without any
    id has a null ``component_id``.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "fingerprints")
    docs.select(F.col(doc_id).cast("long").alias("id"), fingerprint(F.col(text), width).alias("print")).write.parquet(folder)
    marked = spark.read.schema("id long, print long").parquet(folder)
    # Combined before the shuffle, so many copies of one text cost a row per task.
    prints = marked.groupBy("print").agg(F.min("id").alias("least"))
    links = oriented_edges(close_fingerprints(prints.select("print"), distance), "a", "b")
    roots = component_roots(prints.select(F.col("print").alias("id")), links).withColumnRenamed("id", "print")
    members = prints.join(roots, "print")
    groups = members.join(members.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return marked.join(groups, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
