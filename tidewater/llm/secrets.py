"""Scan texts for secrets with a trigram inverted index in front of the patterns.

From each rule's pattern a Boolean trigram query is derived: alternatives, each a
set of trigrams that any match must contain.  Postings say which documents hold
which of these trigrams.  Intersecting them leaves the candidates of each rule, and
only there does the pattern run.  A pattern without a mandatory trigram, such as a
run of hex digits, is tried on every document.

Index, intersection and verification are Spark expressions throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import unused


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches are leftmost and non-overlapping; a match whose ``group``
    has fewer than ``min_length`` characters is then dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Kinds in the order in which spans that start together are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=12),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + PROVIDER_RULES

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _trigrams(run: str) -> frozenset[str]:
    return frozenset(run[i:i + 3] for i in range(len(run) - 2))


def _query(items) -> set[frozenset[str]]:
    """Alternatives of trigram sets, one of which every match of the parsed pattern contains."""
    found, run = {frozenset()}, ""

    def both(left, right):
        return {a | b for a in left for b in right}

    for what, value in items:
        if what is op.LITERAL:
            run += chr(value).lower()
            continue
        found, run = both(found, {_trigrams(run)}), ""
        if what is op.SUBPATTERN:
            found = both(found, _query(value[3]))
        elif what is op.BRANCH:
            found = both(found, set().union(*(_query(branch) for branch in value[1])))
        elif what in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            found = both(found, _query(value[2]))
    return both(found, {_trigrams(run)})


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The Boolean trigram query of a pattern, as alternatives of sets in lower case.

    An empty list means that some match may contain no known trigram.
    """
    alternatives = _query(_parser.parse(pattern))
    return [] if frozenset() in alternatives else sorted(alternatives, key=sorted)


def trigram_postings(docs: DataFrame, doc_id: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc) of the given trigrams over the lower-cased texts."""
    lowered = docs.select(F.col(doc_id).alias("doc"), F.lower(F.col(text)).alias("t"))
    held = F.array_compact(F.array(*[F.when(F.contains("t", F.lit(g)), F.lit(g)) for g in trigrams]))
    return lowered.select("doc", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect postings: (doc, kinds), the rules whose trigram query a document meets."""
    wanted = [(rule.kind, n, gram, len(grams)) for rule in rules
              for n, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    terms = postings.sparkSession.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int")
    met = (postings.join(F.broadcast(terms), "trigram").groupBy("doc", "kind", "alternative", "needed")
           .agg(F.count_distinct("trigram").alias("n")).where(F.col("n") == F.col("needed")))
    return met.groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches in code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their running
    lengths give the positions.
    """
    pattern = F.lit(rule.pattern)

    def place(matches: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        steps = F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"), matches.alias("whole"),
            (F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches).alias("part"))

        def add(done: Column, step: Column) -> Column:
            begin = done["at"] + F.length(step["gap"])
            end = begin + F.length(step["whole"])
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                            F.lit(rule.kind).alias("kind")).cast(SPAN)
            long_enough = F.length(step["part"]) >= rule.min_length
            return F.struct(F.coalesce(end, done["at"]).alias("at"),
                            F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
                            .alias("spans"))

        return F.when(F.size(matches) > 0, F.aggregate(steps, start, add, lambda done: done["spans"])).otherwise(
            F.array().cast(f"array<{SPAN}>"))

    return _bound(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES,
                 output: str = "secrets") -> DataFrame:
    """Add ``output``, an array of spans (start, rank, end, kind) ordered by start, then by
    the rules' order.

    Positions count code points of the whole text.  A null text holds no secret.  Rows
    without an id are checked against every rule.  Rows that share an id share their
    candidate rules, which changes no result, since the patterns decide.  Other columns
    pass through; a column already called ``output`` is replaced.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    grams = sorted({g for r in indexed for alternative in trigram_query(r.pattern) for g in alternative})
    doc, kinds = unused(docs, "_doc", "_kinds")
    found = candidates(trigram_postings(docs, doc_id, text, grams), indexed).withColumnsRenamed(
        {"doc": doc, "kinds": kinds})
    joined = docs.join(found, F.col(doc_id) == F.col(doc), "left")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    parts = []
    for rank, rule in enumerate(rules):
        spans = spans_of(whole, rule, rank)
        if rule in indexed:
            spans = F.when(F.col(doc_id).isNull() | F.array_contains(kinds, rule.kind), spans).otherwise(none)
        parts.append(spans)
    return joined.withColumn(output, F.sort_array(F.concat(*parts))).drop(doc, kinds)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES,
                 mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``, all other columns unchanged.

    Overlapping spans are replaced together.  A null text stays null.
    """
    (spans,) = unused(docs, "_secrets")
    found = find_secrets(docs, doc_id, text, rules, spans)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], kept, F.lit(mask))).otherwise(done["text"]).alias("text"))

    masked = F.aggregate(spans, start, cut, lambda done: F.concat(
        done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).select(
        *[f"`{c}`" for c in docs.columns])
