"""Sampled SentencePiece segmentations, reproducible by row, and their lossless decoding.

Every way to cut a word into vocabulary pieces is a path through a lattice.  A
forward pass sums the weights of all paths to each place, then a path is drawn
backwards, each step in proportion to the weight that arrives over it (forward
filtering, backward sampling; Kudo, "Subword Regularization", 2018).  The random
numbers are hashes of the row's key, the word's place and the step, so a row gets
the same segmentation on every run and in every partition.

No piece reaches over a blank from inside a word, so words have lattices of their
own.  All distinct words of a batch are filtered at once in numpy, then all
occurrences draw their paths in step.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.word_hashes import mix

BLANK = "▁"
_LONGEST = 64  # characters of a word that share one lattice; longer words are cut
_UNITS = re.compile(rf" {{0,{_LONGEST // 2}}}[^ \n]{{1,{_LONGEST // 2}}}| {{1,{_LONGEST}}}|\n")
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
# Cancels out within a word, and keeps the sums of long ones in range.
_PER_CHARACTER = 30.0


@dataclass
class PieceVocabulary:
    """Pieces with sampling weights, and a hash index to find them in texts.

    ``begins`` marks the hashed beginnings of all pieces, so that a search stops where no
    piece goes on.
    """

    bytes_of: list[bytes]
    byte_ids: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    begins: np.ndarray
    longest: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index into ``ids`` of each hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


def load_vocabulary(model_file: str, smoothness: float = 1.5) -> PieceVocabulary:
    """Read a SentencePiece BPE model with byte fallback.

    Such a model ranks its pieces by merge order, which falls with frequency about as
    1/rank; a piece weighs ``(rank + 10) ** -smoothness``.  Larger values favour the
    most common pieces more.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    bytes_of = [p.replace(BLANK, " ").encode() for p in pieces]
    for b, i in enumerate(byte_ids):
        bytes_of[i] = bytes([b])
    plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    plain.sort(key=model.get_score, reverse=True)
    hashes, begun = [], set()
    for i in plain:
        h = 0
        for c in pieces[i].replace(BLANK, " "):
            h = (h * int(_RADIX) + ord(c) + 1) % 2**64
            begun.add(h)
        hashes.append(h)
    keys = np.array(hashes, np.uint64)
    order = np.argsort(keys)
    lengths = np.array([len(pieces[i]) for i in plain])
    weights = (np.arange(len(plain)) + 10.0) ** -smoothness * _PER_CHARACTER**lengths
    begins = np.zeros(1 << _SLOT_BITS, dtype=bool)
    begins[np.array(list(begun), np.uint64) >> np.uint64(64 - _SLOT_BITS)] = True
    return PieceVocabulary(bytes_of, byte_ids, keys[order], np.array(plain, np.int32)[order], weights[order], begins,
                           int(lengths.max()))


class Lattices:
    """The filtered lattices of a list of words, ready for drawing paths.

    A word of n characters has n + 1 places, numbered through all words.
    """

    def __init__(self, words: list[str], vocabulary: PieceVocabulary):
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        word = np.repeat(np.arange(len(words)), lengths)
        begin = np.cumsum(lengths) - lengths
        within = np.arange(len(chars)) - begin[word]
        place = np.arange(len(chars)) + word
        self.first, self.last = begin + np.arange(len(words)), begin + np.arange(len(words)) + lengths

        source, size, token, weight = [], [], [], []
        # In the text itself the blank's stand-in is a character like any other, never a blank.
        alone = np.flatnonzero(chars == ord(BLANK))
        fits, hashes, left = np.arange(len(chars)), np.zeros(len(chars), np.uint64), lengths[word] - within
        for n in range(1, vocabulary.longest + 1):
            hashes = hashes * _RADIX + chars[fits + n - 1] + np.uint64(1)
            open_ = vocabulary.begins[hashes >> np.uint64(64 - _SLOT_BITS)]
            if n == 1:  # characters without a piece are spelled in bytes, marked by a negative token
                open_[alone] = False
                rest = np.flatnonzero(~open_ | (vocabulary.find(hashes) < 0))
                source.append(rest)
                token.append(-chars[rest].astype(np.int64) - 1)
                weight.append(np.full(len(rest), 1e-6 * _PER_CHARACTER))
                size.append(np.ones(len(rest), np.int64))
            fits, hashes = fits[open_], hashes[open_]
            found = vocabulary.find(hashes)
            hit = found >= 0
            source.append(fits[hit])
            token.append(vocabulary.ids[found[hit]])
            weight.append(vocabulary.weights[found[hit]])
            size.append(np.full(hit.sum(), n))
            more = left[fits] > n
            fits, hashes = fits[more], hashes[more]
        source, size = np.concatenate(source), np.concatenate(size)
        token, weight = np.concatenate(token), np.concatenate(weight)

        start, end = place[source], place[source] + size
        order = np.argsort(within[source] * (vocabulary.longest + 1) + size, kind="stable")
        cuts = np.flatnonzero(np.diff(within[source][order] * (vocabulary.longest + 1) + size[order])) + 1
        total = np.zeros(len(chars) + len(words))
        total[self.first] = 1.0
        for step in np.split(order, cuts):  # one edge per word at most, from left to right
            total[end[step]] += total[start[step]] * weight[step]

        order = np.argsort(end, kind="stable")
        end, self.start, self.token = end[order], start[order], token[order]
        share = total[self.start] * weight[order] / total[end]
        running = np.cumsum(share)
        final = np.append(np.diff(end) > 0, True)
        base = np.concatenate([[0.0], running[np.flatnonzero(final)[:-1]]]) if len(end) else running
        group = np.cumsum(np.concatenate([[0], final[:-1]])) if len(end) else end
        self.bound = end + np.where(final, 1.0, np.minimum(running - base[group], 1.0))

    def extend(self, other: Lattices) -> None:
        """Add the words of another list behind the own ones."""
        places = self.last[-1] + 1
        self.bound = np.concatenate([self.bound, other.bound + places])
        self.token = np.concatenate([self.token, other.token])
        self.start, self.first, self.last = (np.concatenate([own, theirs + places]) for own, theirs in (
            (self.start, other.start), (self.first, other.first), (self.last, other.last)))

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a sampled path for each occurrence, in order, and their number per occurrence."""
        active, at = np.arange(len(words)), self.last[words]
        owner, token, step = [], [], 0
        while len(active):
            step += 1
            uniform = (mix(seeds[active] + np.uint64(step * int(_RADIX) % 2**64)) >> np.uint64(11)).astype(np.float64) / 2**53
            drawn = np.minimum(at + uniform, np.nextafter(at + 1.0, 0))  # the sum may round up to the next place
            edge = np.searchsorted(self.bound, drawn, side="right")
            owner.append(active)
            token.append(self.token[edge])
            at = self.start[edge]
            going = at > self.first[words[active]]
            active, at = active[going], at[going]
        if not owner:
            return np.empty(0, np.int64), np.zeros(0, np.int64)
        counts = np.bincount(np.concatenate(owner), minlength=len(words))
        ends, out = np.cumsum(counts), np.empty(counts.sum(), np.int64)
        for k, (who, what) in enumerate(zip(owner, token, strict=True)):
            out[ends[who] - 1 - k] = what
        return out, counts


def _with_bytes(tokens: np.ndarray, bounds: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace negative tokens by the bytes of their characters, and move the bounds."""
    spelled = np.flatnonzero(tokens < 0)
    if not len(spelled):
        return tokens, bounds
    code = -tokens[spelled] - 1
    extra = np.zeros(len(tokens) + 1, np.int64)
    widths = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
    extra[spelled + 1] = widths - 1
    moved = np.arange(len(tokens) + 1) + np.cumsum(extra)
    out = np.empty(len(tokens) + extra.sum(), np.int64)
    out[moved[:-1]] = tokens
    letters = np.frombuffer("".join(map(chr, code)).encode("utf-8"), np.uint8)
    first = np.cumsum(widths) - widths
    where = np.repeat(moved[spelled] - first, widths) + np.arange(len(letters))
    out[where] = vocabulary.byte_ids[letters]
    return out, moved[bounds]


class PieceSampler:
    """Cuts texts into sampled pieces; keeps the lattices of words met before."""

    def __init__(self, vocabulary: PieceVocabulary, max_words: int = 100_000):
        self.vocabulary, self.max_words = vocabulary, max_words
        self.known: dict[str, int] = {}
        self.blocks: list[tuple[int, Lattices]] = []

    def _words(self, units: list[str]) -> np.ndarray:
        """Numbers of the given words, with lattices for the new ones."""
        before, known = len(self.known), self.known
        numbers = [known.get(u) for u in units]
        if None in numbers:
            numbers = [known.setdefault(u, len(known)) if k is None else k for u, k in zip(units, numbers, strict=True)]
            new = list(islice(reversed(known), len(known) - before))[::-1]
            self.blocks.append((before, Lattices(new, self.vocabulary)))
            # Few blocks, each at least twice as long as the next, keep drawing fast.
            while len(self.blocks) > 1 and self.blocks[-1][0] - self.blocks[-2][0] < 2 * (len(known) - self.blocks[-1][0]):
                _, last = self.blocks.pop()
                self.blocks[-1][1].extend(last)
        return np.array(numbers)

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and the bounds of each text in it.

        As SentencePiece does, a blank is put before a text that isn't empty.
        """
        units, sizes = [], []
        for text in texts:
            found = _UNITS.findall(" " + text) if text else []
            units += found
            sizes.append(len(found))
        if not units:
            return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > self.max_words:
            self.known, self.blocks = {}, []
        sizes, words = np.array(sizes), self._words(units)
        number = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place_seeds = mix(np.repeat(seeds, sizes) + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(
            0xD1342543DE82EF95))

        block_of = np.searchsorted([start for start, _ in self.blocks], words, side="right") - 1
        counts, drawn = np.zeros(len(words), np.int64), []
        for b, (start, lattices) in enumerate(self.blocks):
            mine = np.flatnonzero(block_of == b)
            tokens, counts[mine] = lattices.draw(words[mine] - start, place_seeds[mine])
            drawn.append((mine, tokens))
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(ends[-1], np.int64)
        for mine, tokens in drawn:
            n = counts[mine]
            out[np.repeat(ends[mine] - (np.cumsum(n) - n), n) + np.arange(len(tokens))] = tokens
        return _with_bytes(out, ends[np.concatenate([[0], np.cumsum(sizes)])], self.vocabulary)


def _groups(texts: list[str], max_chars: int = 200_000):
    start, size = 0, 0
    for k, text in enumerate(texts):
        if k > start and size + len(text) > max_chars:
            yield start, k
            start, size = k, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", output: str = "pieces",
           seed: int = 0, smoothness: float = 1.5) -> DataFrame:
    """Add ``output``, the ids of a sampled segmentation of each text.

    The sample depends on the key, the text and ``seed`` only; rows equal in both get the
    same pieces.  No piece reaches over a line break, or over the places where a run of more
    than 32 characters without a blank is cut, every 32 characters.  A null text gives null, an empty one no pieces.  Other columns pass
    through; a column already called ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file, smoothness))

    samplers: list[PieceSampler] = []  # one for each task, made at its first batch

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        if not samplers:
            samplers.append(PieceSampler(shared.value))
        missing = np.array(texts.is_null())
        keys = np.array(seeds.to_pylist(), np.int64).view(np.uint64)
        parts, ends = [np.empty(0, np.int32)], [0]
        # Python strings take several times the space of a column, so only some exist at a time.
        for at in range(0, len(texts), 500):
            values = [t or "" for t in texts.slice(at, 500).to_pylist()]
            for a, b in _groups(values):
                tokens, bounds = samplers[0].sample(values[a:b], keys[at + a:at + b])
                parts.append(tokens.astype(np.int32))
                ends.extend(ends[-1] + bounds[1:])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)),
                                        mask=pa.array(missing) if len(texts) else None)

    # Spark would repeat a deterministic function for every later use of the column.
    return docs.withColumn(output, F.arrow_udf(sample, "array<int>").asNondeterministic()(
        F.col(text).cast("string"), F.xxhash64(F.lit(seed), F.col(key))))


def decoded(spark, pieces: Column, model_file: str) -> Column:
    """The exact text that ``encode`` cut into the given pieces; null for null."""
    shared = spark.sparkContext.broadcast(load_vocabulary(model_file).bytes_of)

    def join(ids: pa.Array) -> pa.Array:
        spellings = pa.array(shared.value, pa.large_binary())
        # A few texts at a time, since the buffers of a whole batch take several times its size.
        parts = [join_some(ids.slice(at, 200), spellings) for at in range(0, len(ids), 200)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def join_some(ids: pa.Array, spellings: pa.Array) -> pa.Array:
        spelled = spellings.take(ids.flatten())
        # The bytes of all pieces lie in one buffer, so texts need only their own bounds in it.
        _, ends, letters = spelled.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        bounds = ends[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
        # Every text that isn't empty was given a blank in front.
        letters = np.delete(np.frombuffer(letters or b"", np.uint8)[:ends[-1]], bounds[:-1][sizes > 0])
        bounds[1:] -= np.cumsum(sizes > 0)
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        return pc.if_else(ids.is_valid(), texts, None).cast(pa.string())

    return F.arrow_udf(join, "string")(pieces)
