"""Finding and reading the five source files of one delivery.

A delivery folder holds customers.csv, orders.json (one JSON array),
products.xlsx (sheet 'products'), payments.csv ('^'-separated) and events.xml
(<event> elements).  Each may also be a folder of such files, read as one source in the
order of their names.  A source that is missing, unreadable or empty is skipped and
reported; the run goes on with the rest.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import readers, storage
from tidewater.sources.tables import DROP_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceFile:
    entity: str
    file_name: str
    kind: str
    sep: str = ","


SOURCE_FILES = (
    SourceFile("customers", "customers.csv", "csv"),
    SourceFile("orders", "orders.json", "json"),
    SourceFile("products", "products.xlsx", "xlsx"),
    SourceFile("payments", "payments.csv", "csv", "^"),
    SourceFile("events", "events.xml", "xml"),
)


def read_source(spark: SparkSession, path: str, src: SourceFile) -> DataFrame:
    """Read one source file with every field as text, plus ``file`` and ``row_pos``."""
    columns = DROP_COLUMNS[src.entity]
    if src.kind == "csv":
        df = readers.read_delimited(spark, path, sep=src.sep, running=True)
    elif src.kind == "json":
        df, bad = readers.read_json_documents(spark, path, columns, running=True)
        if not bad.isEmpty():
            raise ValueError(f"{path} is not one JSON document")
    elif src.kind == "xml":
        df = readers.read_xml_rows(spark, path, "event", columns, running=True)
    elif src.kind == "xlsx":
        df = readers.read_workbooks(spark, path, "products", columns)
    else:
        raise ValueError(f"unknown source kind {src.kind}")
    missing = [c for c in columns if c not in df.columns]
    for c in missing:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select("file", "row_pos", *columns)


def as_drop(df: DataFrame) -> DataFrame:
    """Source rows in the drop layout, the file position giving the delivery order."""
    return df.withColumn("line_no", F.col("row_pos")).drop("file", "row_pos")


def extract_sources(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read the sources present in ``folder``.

    Returns (sources, report): the readable non-empty sources by entity, in the
    drop layout, and one report row (source, row_count) per loaded source.
    """
    sources: dict[str, DataFrame] = {}
    report = []
    for src in SOURCE_FILES:
        path = f"{folder.rstrip('/')}/{src.file_name}"
        if not storage.exists(spark, path):
            log.warning("source %s is missing", path)
            continue
        try:
            df = read_source(spark, path, src)
            n = df.count()
        except Exception as exc:
            log.warning("source %s is unreadable: %s", path, exc)
            continue
        if n == 0:
            log.warning("source %s is empty", path)
            continue
        sources[src.entity] = as_drop(df)
        report.append((src.entity, n))
    return sources, spark.createDataFrame(report, "source string, row_count bigint")
