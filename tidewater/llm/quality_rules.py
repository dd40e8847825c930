"""Rule-based quality filter, evaluated as a short-circuit cascade.

Each rule says when a text fails.  On a small sample the filter measures what a
rule costs and how many texts it rejects, and orders the rules by rejections per
cost.  The ordered rules become one conditional expression: a text that fails one
rule never pays for the next.  The order changes the cost, never the verdict.

Everything is a Spark expression over one row, so the filter needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import shared_dir

SPACE = " \t\n\x0b\f\r"
WINDOW = 3
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[\x20\x09-\x0D]+"))


def _covered(places: Column) -> Column:
    """Words covered by windows that start at the given ascending places."""
    steps = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
                       lambda here, after: F.least(F.coalesce(after - here, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, the first included.

    Most texts repeat nothing, which comparing the number of distinct window hashes shows.
    A few repeated windows are looked up one by one; with more, the places are sorted by
    window.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def by_lookup(hashed: Column, repeated: Column) -> Column:
        return F.array_compact(F.transform(hashed, lambda h, i: F.when(F.array_contains(repeated, h), i)))

    def by_sorting(hashed: Column) -> Column:
        pairs = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(pairs, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
            lambda x: x["i"])))

    def counted(hashed: Column) -> Column:
        repeated = _bound(F.sort_array(hashed), lambda s: F.array_distinct(F.filter(s, lambda h, k: h == F.get(s, k + 1))))
        places = _bound(repeated, lambda r: F.when(F.size(r) <= 32, by_lookup(hashed, r)).otherwise(by_sorting(hashed)))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0)).otherwise(_bound(places, _covered))

    return F.when(F.size(words) > WINDOW, _bound(hashes, counted)).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of ``MEASURES``; a null text has no words and all counts are 0."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))

    return _bound(words_of(text), counts).cast(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")


@dataclass(frozen=True)
class QualityRule:
    """``fails(text, measures)`` is true for texts to reject."""

    name: str
    fails: Callable[[Column, Column], Column]


def _more(part: Column, percent: int, whole: Column) -> Column:
    return part * 100 > whole * percent


# Limits are wide: prose in any of the usual languages passes all of them.
RULES = (
    QualityRule("few_words", lambda text, m: m["n_words"] < 50),
    QualityRule("repeated_words", lambda text, m: _more(m["n_repeat_words"], 50, m["n_words"])),
    QualityRule("symbols", lambda text, m: _more(m["n_symbols"], 10, m["word_chars"])),
    QualityRule("word_length", lambda text, m: ~m["word_chars"].between(m["n_words"] * 2, m["n_words"] * 20)),
    QualityRule("repeated_lines", lambda text, m: _more(m["n_dup_lines"], 50, F.size(F.split(text, "\n")))),
    QualityRule("capitals", lambda text, m: _more(
        F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")), 50, m["word_chars"])),
    QualityRule("no_letters", lambda text, m: _more(
        F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", "")), 50, m["word_chars"])),
)


def order_rules(docs: DataFrame, text: str, measures: str, rules: tuple[QualityRule, ...] = RULES,
                sample_rows: int = 500) -> tuple[QualityRule, ...]:
    """The rules by rejections per second, measured on up to ``sample_rows`` rows.

    The sample only sets the order in which rules run.  A rule's second run counts, less the
    time of a job that tests nothing, so compilation and start-up don't decide.
    """
    shared_dir(docs.sparkSession)
    # One task reads the first files until it has enough rows; a plain limit would read some of every file.
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(measures).alias("m")).coalesce(1).limit(
        sample_rows).checkpoint()

    def timed(fails: Column) -> tuple[int, float]:
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.where(fails).count()
        return rejected, time.perf_counter() - began

    _, idle = timed(F.length("t") < 0)
    value = {}
    for rule in rules:
        rejected, seconds = timed(rule.fails(F.col("t"), F.col("m")))
        value[rule.name] = (rejected + 1) / max(seconds - idle, 1e-3)
    return tuple(sorted(rules, key=lambda rule: -value[rule.name]))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[QualityRule, ...] = RULES,
                        output: str = "quality", sample_rows: int = 500) -> DataFrame:
    """Add a struct column ``output``: the measures of a text and ``failed``, the rule that
    rejected it, null for texts that pass them all.

    A null or empty text has no words and fails.  Which of several failed rules is named
    depends on the order; whether one is does not.  Other columns pass through, repeated
    rows are judged alike, and a column already called ``output`` is replaced.
    """
    measured = docs.withColumn(output, text_measures(F.col(text)))
    ordered = order_rules(measured, text, output, rules, sample_rows)
    failed = F.lit(None).cast("string")
    for rule in reversed(ordered):
        failed = F.when(rule.fails(F.coalesce(F.col(text), F.lit("")), F.col(output)), F.lit(rule.name)).otherwise(failed)
    return measured.withColumn(output, F.col(output).withField("failed", failed))
