"""Link documents whose word n-gram sets are similar, and name the resulting groups.

The join is exact for its Jaccard limit.  Two similar sets share one of their first few
n-grams in a common order, rare ones first, so only those are indexed.  Relations between
sets then save most of the work, after Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017):

* An n-gram's index list is cut into blocks by set size, and the position of the n-gram
  in a set tells which blocks can hold a similar set at all.  The others are skipped.
* In each block only the first set, the lead, is compared with every other.  Sets similar
  to the lead are in its group, so nothing between them is left to find.  For the rest
  the lead's answers bound theirs, as Jaccard distance obeys the triangle inequality:
  only pairs whose distances to the lead differ by no more than the limit are compared.
* A lead with very many members would leave a number of such pairs that grows with the
  square of theirs.  Their sets are compared within tasks instead, in blocks of bounded
  size: the overlaps of a set follow from those of the similar set before it, by the few
  n-grams that differ.  Only links between sets not yet joined leave the task.

Texts travel only for pairs that need them.  A sketch of each set, counts of its n-grams
by hash, bounds how many n-grams two sets can share.  It rules out most unlike pairs and
recognises equal sets, and never rules out a link.

Groups are the connected components of the links.  Copies are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import unused
from tidewater.llm.exchange import bucket_count, for_each_bucket, packed, packed_schema, sum_counts
from tidewater.llm.word_hashes import hash_words, mix, run_hashes, text_groups
from tidewater.operators.components import component_roots, oriented_edges
from tidewater.sources.tables import fresh_dir

ORDER_BITS = 20
MEMBERS_TOGETHER = 2000
# A lead with more members than this has them compared in blocks, of about so many n-grams.
LISTED_MEMBERS = 100
BLOCK_GRAMS = 1 << 18
# Bytes of text whose words are hashed at once.
TEXT_BYTES = 1 << 20
SKETCH = 512
# Ids to compare are announced to the scan by hash, at most so many values.
MARKS = 1 << 20
_ENTRIES = {"gram": np.uint64, "doc": np.int64, "size": np.int32, "place": np.int32}
_DISTANCES = "a long, b long, shared int, size_a int, size_b int"
_PROFILE = "doc long, n_shingles long, sketch binary"


def gram_sets(group: list[bytes], n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    Words are in lower case (A-Z).  A text of fewer than ``n`` words is one n-gram.
    """
    words, bounds = hash_words(group, lower=True)
    runs, whole = run_hashes(words, bounds, n)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= n:
            yield np.unique(runs[start:end][whole[start:end]])
        elif end > start:
            short = words[start:end]
            yield mix(run_hashes(short, np.array([0, len(short)]), len(short))[0][:1] + np.uint64(len(short)))
        else:
            yield np.empty(0, np.uint64)


def gram_ranks(docs: DataFrame, n: int) -> np.ndarray:
    """A rank for each of ``2 ** ORDER_BITS`` groups of n-grams: 0 for usual ones, more for frequent ones.

    Any fixed order gives the same links; putting frequent n-grams last keeps them out
    of the index.
    """

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for group in text_groups(batch["text"], TEXT_BYTES):
            grams = np.concatenate(list(gram_sets(group, n)))
            yield np.bincount((grams >> np.uint64(64 - ORDER_BITS)).view(np.int64), minlength=1 << ORDER_BITS)

    counts = sum_counts(docs.select("text"), 1 << ORDER_BITS, count)
    usual = np.median(counts) + 4 * math.sqrt(np.median(counts)) + 1
    return np.ceil(4 * np.log2(np.maximum(counts / usual, 1))).astype(np.uint8)


def _block(size: np.ndarray, similarity: float) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / -math.log(similarity) + 1e-9).astype(np.int64)


def lead_pairs(docs: DataFrame, ranks: np.ndarray, n: int, similarity: float) -> DataFrame:
    """Pairs (a, b) of a lead and a member of one of its index blocks; a = b never occurs."""
    buckets, shared = bucket_count(docs), docs.sparkSession.sparkContext.broadcast(ranks)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            ids, done = batch["doc"].to_numpy(), 0
            for group in text_groups(batch["text"], TEXT_BYTES):
                parts = []
                for k, grams in enumerate(gram_sets(group, n)):
                    if not len(grams):
                        continue
                    doc = int(ids[done + k])
                    key = (len(grams), int(grams.sum()), int(np.bitwise_xor.reduce(mix(grams))))
                    first = copies.setdefault(key, doc)
                    if first != doc:  # an equal set of this task is indexed already
                        parts.append((np.zeros(1, np.uint64), first, doc, np.zeros(1, np.int32)))
                        continue
                    rank = shared.value[grams >> np.uint64(64 - ORDER_BITS)]
                    order = np.argsort(rank, kind="stable")
                    prefix = len(grams) - math.ceil(similarity * len(grams) - 1e-9) + 1
                    parts.append((grams[order[:prefix]], doc, len(grams), np.arange(prefix, dtype=np.int32)))
                done += len(group)
                if len(copies) > 200_000:
                    copies.clear()
                if parts:
                    lengths = [len(p[0]) for p in parts]
                    gram = np.concatenate([p[0] for p in parts])
                    doc = np.repeat(np.array([p[1] for p in parts], np.int64), lengths)
                    size = np.repeat(np.array([p[2] for p in parts], np.int64), lengths)
                    place = np.concatenate([p[3] for p in parts])
                    copy = gram == 0
                    yield packed((mix(np.where(copy, doc.view(np.uint64), gram)) % np.uint64(buckets)).astype(np.int32), {
                        "gram": gram, "doc": doc, "size": np.where(copy, 0, size).astype(np.int32), "place": place,
                        "other": np.where(copy, size, 0)})

    def pair(gram, doc, size, place, other) -> Iterator[pa.RecordBatch]:
        copy = gram == 0
        first, second = [doc[copy]], [other[copy]]
        gram, doc, size, place = gram[~copy], doc[~copy], size[~copy], place[~copy]
        # Overlap is at most what follows the n-gram, which limits the size of a similar set.
        most = np.minimum(size / similarity, (1 + similarity) / similarity * (size - place) - size)
        own, up = _block(size, similarity), _block(most, similarity)
        also = np.flatnonzero(up > own)
        gram, doc = np.concatenate([gram, gram[also]]), np.concatenate([doc, doc[also]])
        block = np.concatenate([own, own[also] + 1])
        order = np.lexsort((doc, block, gram))
        gram, block, doc = gram[order], block[order], doc[order]
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (block[1:] != block[:-1])
        lead = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
        first.append(lead[lead != doc])
        second.append(doc[lead != doc])
        pairs = np.unique(np.stack([np.concatenate(first), np.concatenate(second)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    columns = _ENTRIES | {"other": np.int64}
    return for_each_bucket(docs.mapInArrow(index, packed_schema(columns)), columns, pair, "a long, b long").distinct()


def set_profiles(docs: DataFrame, n: int) -> DataFrame:
    """Size and sketch of each document's set; the sketch is empty for an empty set.

    A sketch starts with two sums over all n-grams, which only equal sets share.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches = [], []
            for group in text_groups(batch["text"], TEXT_BYTES):
                for grams in gram_sets(group, n):
                    counts = np.bincount((grams % np.uint64(SKETCH)).view(np.int64), minlength=SKETCH)
                    whole = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(grams))], np.uint64)
                    sizes.append(len(grams))
                    sketches.append(whole.tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes() if len(grams) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc", "n_shingles", "sketch"])

    return docs.mapInArrow(profile, _PROFILE)


def most_shared(first: pa.Array, second: pa.Array) -> pa.Array:
    """The most n-grams that the sets of two sketches can have in common."""
    if not len(first):
        return pa.array([], pa.int64())
    a, b = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(len(s), -1)[:, 16:] for s in (first, second))
    low = np.minimum(a, b)
    # A full counter may stand for any number.
    return pa.array(np.where((low == 255).any(axis=1), np.iinfo(np.int32).max, low.sum(axis=1, dtype=np.int64)), pa.int64())


def bound_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """What sketches tell of each pair: (a, b, size, equal, closest), the last the least possible distance.

    Where an id has several texts, a pair has a row for each two of them: what is known of
    one text doesn't hold for another.  Empty sets are similar to nothing and left out.
    """
    one, two = (profiles.where("n_shingles > 0").select(F.col("doc").alias(c), F.col("n_shingles").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}"))
                for c in "ab")
    most = F.least(F.arrow_udf(most_shared, "long")("sketch_a", "sketch_b"), "size_a", "size_b")
    both = pairs.join(one, "a").join(two, "b").select(
        "a", "b", (F.col("sketch_a") == F.col("sketch_b")).alias("equal"), F.col("size_b").cast("int").alias("size"),
        "size_a", most.alias("most"))
    closest = 1 - F.col("most") / (F.col("size_a") + F.col("size") - F.col("most"))
    return both.select("a", "b", "size", "equal", closest.alias("closest")).distinct()


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the given ids (column ``doc``) and of a few others, without a shuffle."""
    mark = F.pmod(F.xxhash64("doc"), F.lit(MARKS)).cast("int")
    marks = ids.select(mark.alias("mark")).distinct()
    return docs.withColumn("mark", mark).join(F.broadcast(marks), "mark", "left_semi").select("doc", "text")


def compare_pairs(docs: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """The exact overlap of each pair: (a, b, shared, size_a, size_b).

    The members of ``a`` are compared in portions, so one with very many is spread over
    tasks.  A task holds one lead and one member at a time.
    """
    portions = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_TOGETHER).cast("int").alias("portions"))
    members = pairs.join(portions, "a").select(
        "a", F.pmod(F.xxhash64("b"), "portions").cast("int").alias("portion"), F.col("b").alias("doc"))
    leads = portions.select("a", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"),
                            F.col("a").alias("doc"))
    wanted = leads.unionByName(members)
    texts = texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    rows = wanted.join(texts, "doc").withColumn("second", (F.col("doc") != F.col("a")).cast("int"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead, held = None, []
        for batch in batches:
            a, portion, doc = (batch[c].to_pylist() for c in ("a", "portion", "doc"))
            out, k = [], 0
            for group in text_groups(batch["text"], TEXT_BYTES):
                for grams in gram_sets(group, n):
                    if a[k] == doc[k]:
                        if lead != (a[k], portion[k]):
                            lead, held = (a[k], portion[k]), []
                        if len(grams) and not any(np.array_equal(grams, h) for h in held):
                            held.append(grams)  # several only where an id has several texts
                    elif lead == (a[k], portion[k]):
                        for h in held:
                            at = np.minimum(np.searchsorted(h, grams), len(h) - 1)
                            out.append((a[k], doc[k], int((h[at] == grams).sum()), len(h), len(grams)))
                    k += 1
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 3, strict=True)],
                ["a", "b", "shared", "size_a", "size_b"])

    return rows.select("a", "portion", "second", "doc", "text").repartition("a", "portion").sortWithinPartitions(
        "a", "portion", "second", "doc").mapInArrow(compare, _DISTANCES)


def pair_distances(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Tell of each pair whether it is similar: (a, b, size, near, closest, farthest).

    The last two enclose the Jaccard distance; they are equal where it is known.
    """
    told = bound_pairs(pairs, profiles).checkpoint()
    unsure = ~F.col("equal") & (F.col("closest") <= 1 - similarity + 1e-9)
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    distance = 1 - F.col("shared") / union
    exact = compare_pairs(docs, told.where(unsure).select("a", "b").distinct(), n).select(
        "a", "b", F.col("size_b").alias("size"), (F.col("shared") * 100 >= union * round(100 * similarity)).alias("near"),
        distance.alias("closest"), distance.alias("farthest"))
    return told.where(~unsure).select(
        "a", "b", "size", F.col("equal").alias("near"), F.when(F.col("equal"), 0.0).otherwise(F.col("closest")).alias("closest"),
        F.when(F.col("equal"), 0.0).otherwise(1.0).alias("farthest")).unionByName(exact)


class SetBlock:
    """Sets in memory that others are compared with, one after the other.

    ``group`` tells which sets are joined already; 0 is the group of the lead.
    """

    def __init__(self, docs: list[int], sets: list[np.ndarray]):
        self.docs, self.sizes = np.array(docs, np.int64), np.array([len(s) for s in sets], np.int64)
        grams = np.concatenate([np.empty(0, np.uint64), *sets])
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.group = np.arange(1, len(sets) + 1)
        self.last, self.shared = np.empty(0, np.uint64), np.zeros(len(sets), np.int64)

    def _holders(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each set holds."""
        start = np.searchsorted(self.grams, grams)
        count = np.searchsorted(self.grams, grams, "right") - start
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(self.owner[at], minlength=len(self.docs))

    def overlaps(self, grams: np.ndarray) -> np.ndarray:
        """The n-grams shared with each set, from the last answer where that is less work."""
        gone = np.setdiff1d(self.last, grams, assume_unique=True)
        new = np.setdiff1d(grams, self.last, assume_unique=True)
        if len(gone) + len(new) < len(grams):
            self.shared = self.shared + self._holders(new) - self._holders(gone)
        else:
            self.shared = self._holders(grams)
        self.last = grams
        return self.shared

    def links(self, doc: int, near: bool, grams: np.ndarray, percent: int) -> np.ndarray:
        """One similar set of each group that ``doc`` isn't joined to yet; joins them."""
        shared = self.overlaps(grams)
        similar = np.flatnonzero((shared * 100 >= percent * (self.sizes + len(grams) - shared)) & (self.docs != doc))
        groups, first = np.unique(self.group[similar], return_index=True)
        own = np.append(self.group[self.docs == doc], [0] if near else []).astype(np.int64)
        joined = np.concatenate([groups, own])
        if len(joined):
            self.group[np.isin(self.group, joined)] = joined.min()
        return self.docs[similar[first[~np.isin(groups, own)]]]


def block_links(docs: DataFrame, told: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links (a, b) among the members of each lead in ``told``, found in blocks.

    A task holds a block of sets apart from the lead and compares a portion of all members
    with it.  Members equal to the lead have its answers and are left out.
    """
    members = told.where(F.col("farthest") > 0).groupBy("a", F.col("b").alias("doc")).agg(
        F.max("near").alias("near"), F.max(~F.col("near")).alias("apart"), F.max("size").alias("size"))
    grams = members.groupBy("a").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("size"))) / BLOCK_GRAMS).cast("int").alias("blocks"),
        F.ceil(F.sum("size") / BLOCK_GRAMS).cast("int").alias("portions")).where("blocks > 0")
    members = members.join(grams, "a").checkpoint()
    block, portion = (F.pmod(F.xxhash64("doc", F.lit(k)), c).cast("int") for k, c in enumerate(["blocks", "portions"]))
    every = [F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "portions")]
    held = members.where("apart").select("a", block.alias("block"), every[1].alias("portion"), F.lit(0).alias("second"), "near", "doc")
    passing = members.select("a", every[0].alias("block"), portion.alias("portion"), F.lit(1).alias("second"), "near", "doc")
    rows = held.unionByName(passing).join(texts_of(docs, members), "doc")
    percent = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets, block = None, [], [], None
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("a", "block", "portion")), strict=True))
            second, near, doc = (batch[c].to_pylist() for c in ("second", "near", "doc"))
            out, k = [], -1
            for group in text_groups(batch["text"], TEXT_BYTES):
                for grams in gram_sets(group, n):
                    k += 1
                    if keys[k] != task:
                        task, ids, sets, block = keys[k], [], [], None
                    if not len(grams):
                        continue
                    if not second[k]:
                        ids.append(doc[k])
                        sets.append(grams)
                        continue
                    block = block or SetBlock(ids, sets)
                    out.extend((doc[k], int(other)) for other in block.links(doc[k], near[k], grams, percent))
            yield pa.RecordBatch.from_arrays([pa.array([pair[c] for pair in out], pa.int64()) for c in (0, 1)], ["a", "b"])

    return rows.repartition("a", "block", "portion").sortWithinPartitions(
        "a", "block", "portion", "second", "doc").mapInArrow(compare, "a long, b long")


def similar_links(docs: DataFrame, profiles: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links (a, b) that join every pair of similar documents, directly or through others."""
    told = pair_distances(docs, profiles, lead_pairs(docs, gram_ranks(docs, n), n, similarity), n, similarity).checkpoint()
    many = told.groupBy("a").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > LISTED_MEMBERS).select("a")
    few = told.join(many, "a", "left_anti")
    limit = 1 - similarity + 1e-9
    apart, every = few.where(~F.col("near")).alias("x"), few.alias("y")
    open_pairs = apart.join(every, "a").where(
        (F.col("x.b") != F.col("y.b")) & (F.col("y.near") | (F.col("x.b") < F.col("y.b")))
        & (F.col("x.closest") - F.col("y.farthest") <= limit) & (F.col("y.closest") - F.col("x.farthest") <= limit)
        & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * similarity - 1e-9)
    ).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()
    # A pair with a lead has been compared already.
    fresh = open_pairs.join(told.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    return told.where("near").select("a", "b").unionByName(
        pair_distances(docs, profiles, fresh, n, similarity).where("near").select("a", "b")).unionByName(
        block_links(docs, told.join(many, "a", "left_semi"), n, similarity))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                   similarity: float = 0.8) -> DataFrame:
    """One row per document id: the id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the Jaccard similarity of their word n-gram sets is at
    least ``similarity``, a whole number of percent; ``component_id`` is the smallest id
    reachable by links.  Ids are integers.  A document without words, null included, has an empty set and is linked with
    nothing.  Rows without an id are left out.  Rows with the same id are one document with the links of
    each text and the size of the largest set.  Other columns are ignored.
    """
    ids = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))

    profile_table = fresh_dir(docs.sparkSession, "profiles")
    set_profiles(ids, n).write.parquet(profile_table)
    profiles = docs.sparkSession.read.schema(_PROFILE).parquet(profile_table)
    links = oriented_edges(similar_links(ids, profiles, n, similarity), "a", "b")
    counted = profiles.groupBy("doc").agg(F.max("n_shingles").alias("n_shingles"))
    roots = component_roots(counted.select(F.col("doc").alias("id")), links)
    return counted.join(roots.withColumnRenamed("id", "doc"), "doc").select(
        F.col("doc").alias(doc_id), "n_shingles", F.col("root").alias("component_id"))


def keep_representatives(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """The documents without those similar to one with a smaller id; columns unchanged.

    Rows without an id stay.
    """
    groups = similar_groups(docs, doc_id, text, n, similarity)
    (copy,) = unused(docs, "_copy")
    dropped = groups.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias(copy))
    return docs.join(dropped, F.col(doc_id).cast("long") == F.col(copy), "left_anti")
