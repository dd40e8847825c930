"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

The folder holds the raw sales drops (raw_customers, raw_products, raw_orders,
raw_payments, raw_events), the listening log and its catalog (listening_logs,
songs, albums, artists, song_genres, song_artists) and the id-link table
(user_ids).  Every job reads whole tables and returns a DataFrame; jobs that
maintain stored tables write them under the session's shared checkpoint folder.
"""
