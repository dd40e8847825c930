"""Load a backlog: many deliveries at once, each source split over many files.

The backlog folder holds a folder for each delivery, named by its date, with the source
files that ``sources.extract`` describes.  All deliveries of a source are read in one scan,
so the number of jobs doesn't grow with their number.  Its records are numbered through,
from file to file and delivery to delivery, and stored once; everything else reads that
copy.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning
from tidewater.plans import etl
from tidewater.sources import readers, storage
from tidewater.sources.extract import SOURCE_FILES, SourceFile, as_drop
from tidewater.sources.stores import Tables
from tidewater.sources.tables import DROP_COLUMNS, fresh_dir

log = logging.getLogger(__name__)


@dataclass
class Backlog:
    """``records`` holds (entity, row_pos, delivery, record_id), ``skipped`` (entity, delivery, file, reason)."""

    records: DataFrame
    skipped: DataFrame


def _read_source(spark: SparkSession, path: str, src: SourceFile) -> DataFrame:
    """All files of a source; files without a readable record add nothing."""
    columns = DROP_COLUMNS[src.entity]
    if src.kind == "csv":
        rows = readers.read_delimited(spark, path, sep=src.sep, running=True)
    elif src.kind == "json":
        rows, _ = readers.read_json_documents(spark, path, columns, running=True)
    elif src.kind == "xml":
        rows = readers.read_xml_rows(spark, path, "event", columns, running=True)
    else:
        rows = readers.read_workbooks(spark, path, "products", columns, running=True)
    absent = {c: F.lit(None).cast("string") for c in columns if c not in rows.columns}
    return rows.withColumns(absent).select("file", "row_pos", *columns)


def _delivery(src: SourceFile) -> F.Column:
    """The date in a file's path: the folder above the source."""
    return F.regexp_extract("file", rf"/([^/]+)/{re.escape(src.file_name)}(/[^/]*)?$", 1).cast("date")


def load_backlog(spark: SparkSession, folder: str, staging: str | Tables) -> Backlog:
    """Read every delivery below ``folder``, then clean and stage all records.

    The first record of an id is the one with the least ``row_pos``.  A missing, unreadable
    or empty file is skipped and reported, and takes no position.  The CSV files of a source
    share one header.  Where no source has a file, nothing is staged and the job fails.
    """
    landing, root = fresh_dir(spark, "backlog"), folder.rstrip("/")
    landed, records, files = {}, None, None
    for src in SOURCE_FILES:
        path = f"{root}/*/{src.file_name}"
        if not storage.any_match(spark, path):
            log.warning("no delivery below %s holds %s", root, src.file_name)
            continue
        _read_source(spark, path, src).withColumn("delivery", _delivery(src)).write.parquet(f"{landing}/{src.entity}")
        rows = landed[src.entity] = spark.read.parquet(f"{landing}/{src.entity}")
        entity = F.lit(src.entity).alias("entity")
        part = rows.select(entity, "row_pos", "delivery", F.col(DROP_COLUMNS[src.entity][0]).alias("record_id"))
        listed = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"), "length")
        empty = [(f, 0) for p in (path, f"{path}/*") for f in storage.empty_files(spark, p)]
        listed = listed.unionByName(spark.createDataFrame(empty, "file string, length long"))
        found = listed.join(rows.groupBy("file").agg(F.count(F.lit(1)).alias("records")), "file", "left").select(
            entity, _delivery(src).alias("delivery"), "file", "length", "records")
        records = part if records is None else records.unionByName(part)
        files = found if files is None else files.unionByName(found)
    if records is None:
        raise etl.NoSourceLoaded(f"no delivery below {root} holds a source file; nothing was staged")

    expected = files.select("delivery").distinct().select(
        "delivery", F.explode(F.array(*[F.lit(s.entity) for s in SOURCE_FILES])).alias("entity"))
    reason = F.when(F.col("file").isNull(), "missing").when(F.col("length") == 0, "empty").otherwise("no readable record")
    expected.join(files, ["entity", "delivery"], "left").where(F.col("records").isNull()).select(
        "entity", "delivery", "file", reason.alias("reason")).write.parquet(f"{landing}/skipped")
    skipped = spark.read.parquet(f"{landing}/skipped")
    for row in skipped.groupBy("entity", "reason").count().collect():  # a few rows at most
        log.warning("%s files of %s skipped: %s", row["count"], row["entity"], row["reason"])

    drops = {entity: as_drop(rows.drop("delivery")) for entity, rows in landed.items()}
    etl.stage_tables(spark, cleaning.clean_all(drops, whole=True), staging)
    return Backlog(records, skipped)
