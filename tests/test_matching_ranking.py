"""Look-alike name matching, duplicate groups and exact global ranking."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import matching, ranking


def test_canonical_by_name(spark):
    # Made-up names; in some a Cyrillic letter is swapped for the Latin one that looks the same.
    cyrillic = "\u0421\u043e\u0440\u043e\u043a\u0430"
    names = [(40, cyrillic), (12, cyrillic.replace("\u043e", "o")), (31, cyrillic + "!"), (5, None)]
    df = spark.createDataFrame(names, "id bigint, name string")
    got = {r.id: r.new_id for r in matching.canonical_by_name(df, "id", "name").collect()}
    assert got == {40: 12, 12: 12, 31: 31, 5: 5}


def test_duplicate_groups(spark):
    items = [(str(k), f"lamp {k % 4}", "light" if k % 4 else None) for k in range(10, 21)] + [("99", "lamp 1", "LIGHT")]
    df = spark.createDataFrame(items, "product_id string, product_name string, category string")
    got = sorted(tuple(r) for r in matching.duplicate_groups(df).collect())
    assert got == [("lamp 0", None, 3, "12", 3), ("lamp 1", "light", 2, "13", 1), ("lamp 2", "light", 3, "10", 3),
                   ("lamp 3", "light", 3, "11", 3)]


def test_global_row_number_is_exact(spark):
    rows = [(i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "score int, id int").repartition(9)
    ranked = ranking.global_row_number(df, [F.col("score").desc(), F.col("id").asc()], "r")
    got = [(r.score, r.id) for r in ranked.orderBy("r").collect()]
    assert got == sorted(rows, key=lambda t: (-t[0], t[1]))
    assert [r.r for r in ranked.orderBy("r").collect()] == list(range(1, 501))


def test_top_fraction_counts_in_decimal(spark):
    assert ranking.fraction_size(0.07, 100) == 7
    assert ranking.fraction_size(Decimal("0.2"), 11) == 3
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "id int, s int")
    assert ranking.top_fraction(df, [F.col("s").desc(), F.col("id").asc()], 0.07).count() == 7
