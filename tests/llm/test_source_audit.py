"""Source divergence, dataset manifests and fingerprint groups against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import divergence, manifest, queries, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, term string, rank string"


def made_up_documents(seed: int = 5, n: int = 260) -> list[tuple]:
    """Random texts with copies and near copies, odd texts, and nulls in every column but the id."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ab", "cd", "éß", "langeswort", "日本") for b in ("", "x", "Y", "zzzzzzzzz", "ü")]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 8, 40, 90]))) for _ in range(n - 60)]
    for _ in range(50):
        copy = rng.choice(texts[:n - 60]).split(" ")
        copy[rng.randrange(len(copy))] = rng.choice([copy[0], "changed"])
        texts.append(" ".join(copy))
    texts += [None, None, "", " \n", "1 2 3", "a\tB\x0bc\r\nd", "lone", "Q" * 20_000, "Q" * 20_000, "Q" * 20_000 + "r"]
    return [(k, text, rng.choice(["en", "en", "en", "de", None, ""]), rng.choice(["web", "news", None, "wiki"]),
             None if k % 11 == 0 else k, "clash", "clash") for k, text in enumerate(texts)] + [
        (9000, "alone here", "xx", "web", 1, "clash", "clash"), (9001, "123 456", "yy", "web", 1, "clash", "clash"),
        (9002, "Foo", "yy", "news", 1, "clash", "clash")]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_divergence(rows, min_docs, top):
    uses, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        groups.add((lang, source))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in groups if g == lang)
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, common = {s: shares(uses[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, share[s][t] - common[t]) for t in kept if uses[lang, s][t] and share[s][t] > common[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_sources_compared_by_word_use(docs, rows):
    for min_docs, top in ((3, 4), (30, 50)):
        got = divergence.source_divergence(docs, min_docs, top)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == expected_divergence(rows, min_docs, top)


def test_comparison_in_many_blocks_and_portions(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "_SHARES_TOGETHER", 7)
    assert sorted(map(tuple, divergence.source_divergence(docs, 2, 50).collect())) == expected_divergence(rows, 2, 50)


def test_pointer_sort_groups_equal_words():
    rng = random.Random(1)
    words = [("".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 70, 90])))).encode() for _ in range(3000)]
    text = np.frombuffer(b" ".join(words), np.uint8)
    starts, lengths = divergence.term_pointers(text, np.array([0, len(text)]))
    order, new = divergence.sort_pointers(text, starts, lengths)
    assert order.tolist() == sorted(range(len(words)), key=lambda k: (words[k], k))
    assert new.sum() == len(set(words))


def test_long_text_counts_as_one_document(monkeypatch):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"lang": ["a"] * 3, "source": ["s"] * 3, "text": ["One two " * 50, "one", "TWO two"]})
    whole = {tuple(r.values()) for part in divergence.batch_uses(batch) for r in part.to_pylist()}
    assert whole == {("a", "s", "one", 51, 2), ("a", "s", "two", 52, 2)}
    monkeypatch.setattr(divergence, "PORTION", 30)
    parts = Counter()
    for part in divergence.batch_uses(batch):
        for r in part.to_pylist():
            parts.update({(r["term"], "n"): r["n"], (r["term"], "docs"): r["docs"]})
    assert parts == {("one", "n"): 51, ("one", "docs"): 2, ("two", "n"): 52, ("two", "docs"): 2}


def test_shares_are_exact_beyond_long_products(spark):
    n, total, terms = 10**15 + 7, 3 * 10**16 + 1, 10**6 + 3
    got = spark.range(1).select(divergence.smoothed_share(str(n), str(total), str(terms))).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (total + 5 * terms)


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected_proofs(rows):
    def leaf(doc_id, text, lang, source, n_chars, *_):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    def climb(digests):
        """The last digest, and for each start its (digests of the run, own place) on every level."""
        ways = [[] for _ in digests]
        at = list(range(len(digests)))
        while len(digests) > 1:
            runs = [digests[k:k + 8] for k in range(0, len(digests), 8)]
            for k, place in enumerate(at):
                ways[k].append((runs[place // 8], place % 8))
                at[k] = place // 8
            digests = [h(*run) for run in runs]
        return digests[0], ways

    parts = defaultdict(list)
    for row in sorted(rows):
        parts[row[2]].append(row)
    names = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf(*row) for row in parts[lang]]) for lang in names}
    root, above = climb([trees[lang][0] for lang in names])
    out = {}
    for lang, way_up in zip(names, above, strict=True):
        for row, way in zip(parts[lang], trees[lang][1], strict=True):
            changed = row[1] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            folded = leaf(row[0], lower(row[1]), *row[2:]) if changed else leaf(*row)
            siblings = []
            for run, place in way + way_up:
                siblings += run[:place] + run[place + 1:]
                folded = h(*run[:place], folded, *run[place + 1:])
            out[row[0]] = (leaf(*row), trees[lang][0], root, h(*siblings), folded, folded == root)
    return out


@pytest.mark.parametrize("count", [263, 1, 2, 9])
def test_rows_proved_against_the_manifest(spark, rows, scratch, monkeypatch, count):
    monkeypatch.setattr(manifest, "STRETCH", 16)
    some = rows[-count:]
    spark.createDataFrame(some, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.manifest_check(spark, scratch).collect()}
    assert got == expected_proofs(some)


def test_repeated_rows_have_places_of_their_own(spark):
    docs = spark.createDataFrame([(1, "same", "en", "web", 4)] * 11 + [(None, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = manifest.verify_documents(docs, F.col("text")).collect()
    assert len(got) == 12 and all(r.verified for r in got)


def plain_fingerprint(text):
    words = [lower(w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in hashes) > len(hashes))


def plain_groups(prints):
    root = {k: k for k in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_groups_of_close_fingerprints(docs, rows):
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows}
    root = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (f"{prints[k]:016x}", root[k]) for k in prints}
    assert len(set(root.values())) < len({*prints.values()})  # some texts differ and are linked


def test_close_fingerprints_found_in_every_block(spark):
    rng = random.Random(2)
    start = rng.getrandbits(64)
    # A chain of changes in up to two bits, two random walks and strangers.
    prints = {start, *(start ^ 1 << a ^ 1 << b for a, b in itertools.combinations(range(0, 64, 3), 2))}
    for _ in range(2):
        at = rng.getrandbits(64)
        for _ in range(40):
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(at)
    prints |= {rng.getrandbits(64) for _ in range(50)}
    known = {p: p for p in prints}
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    links = simhash.close_fingerprints(signed).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() >= 1 for r in links)
    root = {p: p for p in prints}
    for r in links:
        low, high = sorted((root[r.a % 2**64], root[r.b % 2**64]))
        root = {k: low if v == high else v for k, v in root.items()}
    assert root == plain_groups(known)


def test_audits_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert divergence.source_divergence(docs).collect() == []
    assert manifest.verify_documents(docs, F.col("text")).collect() == []
    assert simhash.near_duplicate_groups(docs).collect() == []


def test_text_longer_than_a_portion(monkeypatch):
    text = ("Some words in a Row \n" * 30).encode()
    whole = simhash.text_fingerprint(text)
    monkeypatch.setattr(simhash, "_PORTION", 7)
    assert simhash.text_fingerprint(text) == whole == int.from_bytes(plain_fingerprint(text.decode()).to_bytes(8, "big"), "big", signed=True)
