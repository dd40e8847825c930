"""Jobs over the listening log and the music catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import behaviour
from tidewater.plans import listening_reports as lr
from tidewater.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def top_album_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Rock") -> DataFrame:
    logs, songs, albums, artists, tags = _t(spark, tables_dir, "listening_logs", "songs", "albums", "artists",
                                            "song_genres")
    return lr.top_album_in_genre(logs, songs, albums, artists, tags, genre)


def top_album_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs, songs, albums, artists, tags = _t(spark, tables_dir, "listening_logs", "songs", "albums", "artists",
                                            "song_genres")
    return lr.top_album_per_genre(logs, songs, albums, artists, tags)


def top_artist_by_hits(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    logs, credits, artists = _t(spark, tables_dir, "listening_logs", "song_artists", "artists")
    return lr.top_artist_by_hits(logs, credits, artists, fraction)


def top_fraction_songs(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    (logs,) = _t(spark, tables_dir, "listening_logs")
    return lr.top_fraction_songs(logs, fraction)


def top_collab_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    songs, credits, albums, artists = _t(spark, tables_dir, "songs", "song_artists", "albums", "artists")
    return lr.top_collab_album(songs, credits, albums, artists)


def monthly_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    (logs,) = _t(spark, tables_dir, "listening_logs")
    return lr.monthly_listens(logs)


def genre_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs, tags = _t(spark, tables_dir, "listening_logs", "song_genres")
    return lr.genre_by_region(logs, tags)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.listener_retention(*_t(spark, tables_dir, "listening_logs"))


def next_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.next_songs(*_t(spark, tables_dir, "listening_logs"))
