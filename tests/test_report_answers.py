"""Reports and late deliveries recomputed in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from tidewater.jobs import listening, sales
from tidewater.plans.warehouse import UNKNOWN, build_star
from tidewater.sources.tables import read_table


def test_top_album_in_genre(spark, sf0001):
    def rows(name, *columns):
        return [tuple(r) for r in read_table(spark, sf0001, name).select(*columns).collect()]

    tags = Counter(song for song, genre in rows("song_genres", "song_id", "genre") if genre == "Rock")
    album_of, albums = dict(rows("songs", "song_id", "album_id")), {a: (t, o) for a, t, o in rows(
        "albums", "album_id", "title", "artist_id")}
    artists, plays = dict(rows("artists", "artist_id", "name")), Counter()
    for (song,) in rows("listening_logs", "song_id"):
        album = album_of.get(song)
        if album in albums and albums[album][1] in artists:
            plays[album] += tags[song]
    best = min(plays, key=lambda a: (-plays[a], a))
    got = [tuple(r) for r in listening.top_album_in_genre(spark, sf0001).collect()]
    assert got == [(albums[best][0], artists[albums[best][1]], plays[best])]


def test_last_activity_of_top_customers(spark, sf0001):
    spent, last = defaultdict(int), {}
    for row in sales.load_fact_order(spark, sf0001).collect():
        spent[row.customer_id] += row.total_amount or 0
    for row in sales.load_fact_event(spark, sf0001).where("date_id IS NOT NULL").collect():
        last[row.customer_id] = max(last.get(row.customer_id, row.date_id), row.date_id)
    top = sorted(spent, key=lambda c: (-spent[c], c))[:5]
    assert [tuple(r) for r in sales.top_customers_last_activity(spark, sf0001).collect()] == [(c, last.get(c)) for c in top]


def test_payments_load_before_the_first_order(spark):
    customers = spark.createDataFrame([], "customer_id string, full_name string, email string, phone string, city string, "
                                          "created_at timestamp_ntz, line_no bigint")
    products = spark.createDataFrame([], "product_id string, product_name string, category string, price decimal(20,8), "
                                         "currency string, is_active boolean, line_no bigint")
    payments = spark.sql("SELECT 'p1' payment_id, 'o1' order_id, 'card' payment_method, 5.00BD amount, 'EUR' currency, "
                         "TIMESTAMP_NTZ '2024-02-03 04:05:06' payment_timestamp")
    star = build_star(spark, {"customers": customers, "products": products, "payments": payments})
    assert [(r.payment_id, r.customer_id) for r in star["fact_payment"].collect()] == [("p1", UNKNOWN)]
