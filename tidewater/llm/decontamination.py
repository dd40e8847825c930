"""Find passages of a benchmark inside documents with Wu-Manber multi-pattern search.

The patterns are windows of consecutive benchmark words.  Texts are searched
word by word: a table of word pairs says how far the search may jump because no
window ends there, the last pair of a window selects a small bucket of candidate
windows, and a direct comparison confirms each occurrence.

The benchmark is a stated query set.  It is read in blocks of a fixed number of
windows, each block broadcast in turn, so a benchmark of any size fits in memory.
Documents are searched where they lie; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import unused
from tidewater.sources.tables import shared_dir

# Bytes of words: digits, letters (A-Z made lower case) and every byte of a non-ASCII character.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_HITS = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
HITS_TYPE = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


def windows_of(words: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``length`` words; a shorter text is one window, an empty one none."""
    if words:
        for i in range(max(1, len(words) - length + 1)):
            yield tuple(words[i:i + length])


class WindowSearch:
    """Shift tables and suffix buckets for windows that all have ``length`` words."""

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.shifts: dict[bytes, dict[bytes, int]] = {}
        self.buckets: dict[tuple[bytes, bytes], dict[bytes, list]] = {}
        for window, items in windows.items():
            if length == 1:
                self.shifts[window[0]] = {b"": 0}
                self.buckets[b"", window[0]] = {window[0]: [(list(window), items)]}
                continue
            for end in range(1, length):
                before = self.shifts.setdefault(window[end], {})
                before[window[end - 1]] = min(before.get(window[end - 1], length), length - 1 - end)
            # A window may also start with this word, right after the searched position.
            self.shifts.setdefault(window[0], {})
            self.buckets.setdefault((window[-2], window[-1]), {}).setdefault(window[0], []).append(
                (list(window), items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence of every window."""
        length, shifts, i, n = self.length, self.shifts, self.length - 1, len(words)
        while i < n:
            before = shifts.get(words[i])
            if before is None:  # the word is in no window
                i += length
                continue
            previous = words[i - 1] if length > 1 else b""
            shift = before.get(previous, length - 1)
            if shift:
                i += shift
                continue
            start = i - length + 1
            for window, items in self.buckets[previous, words[i]].get(words[start], ()):
                if words[start:i + 1] == window:
                    yield start, items
            i += 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, item: str, text: str, length: int, block_windows: int) -> Iterator[dict]:
    """Windows by their number of words, in blocks of about ``block_windows`` windows."""
    block: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    size = 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    for row in rows.toLocalIterator():
        for window in windows_of(split_words(row.text), length):
            items = block.setdefault(len(window), {}).setdefault(window, set())
            if row.item is not None:
                items.add(row.item)
            size += 1
            if size >= block_windows:
                yield block
                block, size = {}, 0
    yield block


def _search_column(docs: DataFrame, text: str, earlier: str | None, block: dict):
    """A column of ``HITS_TYPE`` with the hits of one block added to those of an earlier column."""
    shared = docs.sparkSession.sparkContext.broadcast([WindowSearch(w, n) for n, w in sorted(block.items())])

    def search(texts: pa.Array, *found: pa.Array) -> pa.Array:
        out = []
        for k, text in enumerate(texts):
            words = split_words(text.as_py())
            spans, items = [], set()
            if found:
                before = found[0][k].as_py()
                spans = [(s["start"], s["end"]) for s in before["spans"]]
                items = set(before["items"])
            for one in shared.value:
                for start, names in one.occurrences(words):
                    spans.append((start, start + one.length))
                    items |= names
            spans = merged(spans)
            out.append({"n_words": len(words), "n_hit": sum(e - s for s, e in spans), "items": sorted(items),
                        "spans": [{"start": s, "end": e} for s, e in spans]})
        return pa.array(out, _HITS)

    search.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    columns = [F.col(text).cast("string")] + ([F.col(earlier)] if earlier else [])
    return F.arrow_udf(search, HITS_TYPE)(*columns)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            benchmark_text: str = "text", window: int = 13, block_windows: int = 1_000_000,
                            output: str = "benchmark_hits") -> DataFrame:
    """Add a struct column ``output``: words in the text, words inside any occurrence of a
    benchmark window, the items found, and the merged spans of hit words (end exclusive).

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in lower
    case.  A benchmark text of fewer than ``window`` words is one window; one without
    words is never found.  A null text has no words.  A null item id still marks words but
    is not listed.  Repeated rows are each searched; other columns pass through, and a
    column already called ``output`` is replaced.
    """
    found, earlier = docs, None
    for block in _blocks(benchmark, item, benchmark_text, window, block_windows):
        if earlier:
            shared_dir(docs.sparkSession)
            found = found.checkpoint()  # one block's tables in memory at a time
        found = found.withColumn(output, _search_column(found, text, earlier, block))
        earlier = output
    return found


def is_contaminated(hits: str = "benchmark_hits", min_share_of_words: float = 0.05):
    """True where hit words make up at least the given share of a text."""
    return (F.col(f"{hits}.n_hit") > 0) & (
        F.col(f"{hits}.n_hit") >= F.lit(min_share_of_words).cast("decimal(9,8)") * F.col(f"{hits}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_share_of_words: float = 0.05,
                        **options) -> DataFrame:
    """The documents without those that the benchmark contaminates, their columns unchanged."""
    (hits,) = unused(docs, "_benchmark_hits")
    found = find_benchmark_passages(docs, benchmark, output=hits, **options)
    return found.where(~is_contaminated(hits, min_share_of_words)).select(*[f"`{c}`" for c in docs.columns])
