"""Readers for the delivery formats: CSV, delimited text, JSON documents, XML, workbooks.

Every reader returns all business fields as text (no type inference), plus the
source ``file`` and ``row_pos``, the 1-based position of the record in its file, or in a
delivery of many files taken as one (``running``).
Positions come from the scan itself: a split's start offset and the order of
rows inside a task, so no sort of the data is needed to number it.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.text import standardize_name
from tidewater.sources import xlsx
from tidewater.sources.tables import shared_dir


# Workers decode workbooks with this module, shipped by value.
cloudpickle.register_pickle_by_value(xlsx)

# Field texts that read as null, besides the empty field.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _null_if_token(c: str, tokens=NULL_TOKENS) -> Column:
    col = F.col(f"`{c}`")
    return F.when((col == "") | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col).alias(c)


def with_positions(df: DataFrame, running: bool = False, counted: Column | None = None) -> DataFrame:
    """Add ``file`` and ``row_pos`` (1-based record position within its file).

    With ``running`` the positions go on from file to file, in the order of their paths.
    Rows where ``counted`` is false take no place in later files, and the column ``_counted``
    then tells whether all rows of a file split are.

    Rows of one file split arrive in file order inside one task, and
    ``monotonically_increasing_id`` numbers them in that order.  Per split, the
    first id and the row count give the offsets; splits of a file are ordered
    by their start byte.  The per-split table has one row per split, and only
    it is shuffled and windowed.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_mid").alias("_first"), F.count_if(F.lit(True) if counted is None else counted).alias("_n"),
        *[] if counted is None else [F.bool_and(counted).alias("_counted")])
    by_split = Window.orderBy("_file", "_block") if running else Window.partitionBy("_file").orderBy("_block")
    earlier = by_split.rowsBetween(Window.unboundedPreceding, -1)
    counted_column = ["_counted"] * (counted is not None)
    splits = splits.select("_file", "_block", "_first", *counted_column, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = tagged.join(splits, ["_file", "_block"])
    pos = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return out.select(F.col("_file").alias("file"), pos.alias("row_pos"), *counted_column, *[F.col(f"`{c}`") for c in df.columns])


def read_delimited(spark: SparkSession, path: str, sep: str = ",", multiline: bool = True,
                   null_tokens=NULL_TOKENS, running: bool = False) -> DataFrame:
    """A header CSV (or other separator) with every field as text.

    Column names are standardised (lower case, stripped, spaces to '_').  Empty
    fields and the null tokens read as null; other values keep their white space.
    Quoted fields may span lines (``multiline``), so a file is read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names = [standardize_name(c) for c in raw.columns]
    # Positions are taken straight off the scan, before any projection.
    positioned = with_positions(raw, running).toDF("file", "row_pos", *names)
    return positioned.select("file", "row_pos", *[_null_if_token(c, null_tokens) for c in names])


def read_json_documents(spark: SparkSession, path: str, columns: list[str], running: bool = False) -> tuple[DataFrame, DataFrame]:
    """Files that each hold one JSON document, an array of objects (not JSON lines).

    Every field is read as text as written; a missing key or JSON null gives
    null.  Returns (rows, bad_files): a file that does not parse is skipped and
    listed in ``bad_files`` (column ``file``).
    """
    schema = ", ".join(f"`{c}` string" for c in columns) + ", _corrupt_record string"
    raw = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("primitivesAsString", True)
        .json(path)
    )
    # A malformed document leaves every field null.  Testing a field too makes
    # the scan read it, which Spark requires besides the corrupt-record column.
    broken = F.col("_corrupt_record").isNotNull() & F.col(f"`{columns[0]}`").isNull()
    positioned = with_positions(raw, running, counted=~broken)
    # Such a document is a single split, so no second look at the files is needed.
    bad = positioned.where(~F.col("_counted")).select("file").distinct()
    good = positioned.where("_counted").drop("_corrupt_record", "_counted")
    return good, bad


def read_xml_rows(spark: SparkSession, path: str, row_tag: str, columns: list[str], running: bool = False) -> DataFrame:
    """Every ``row_tag`` element, at any depth, with one text field per child.

    A missing or empty child gives null; text is unescaped and keeps its white
    space.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .load(path)
    )
    positioned = with_positions(raw, running)
    return positioned.select("file", "row_pos",
                             *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in columns])


def read_workbooks(spark: SparkSession, path: str, sheet: str, columns: list[str], running: bool = False) -> DataFrame:
    """One row per data row of the named sheet of every workbook under ``path``.

    Workbooks are decoded on the executors, one task per batch of files.  The
    header row names the columns (standardised); cells are returned as stored
    text, empty cells as null.  ``file`` is the workbook's name.

    With ``running``, ``file`` is the whole path, positions go on from workbook to
    workbook, and one that can't be read is left out.  The decoded rows are then kept in
    the shared folder, so no workbook is decoded twice.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select(
        F.col("_metadata.file_path").alias("path") if running else "path", "content")
    out_schema = "file string, row_pos bigint, " + ", ".join(f"`{c}` string" for c in columns)
    rows = files.mapInPandas(xlsx.sheet_rows_fn(sheet, columns, running), out_schema)
    if not running:
        return rows
    shared_dir(spark)
    rows = rows.checkpoint()
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    books = rows.groupBy("file").agg(F.count(F.lit(1)).alias("_n")).select(
        "file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(books, "file").select("file", (F.col("_before") + F.col("row_pos")).alias("row_pos"), *columns)
