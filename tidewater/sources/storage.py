"""Small file-system helpers over Hadoop's FileSystem API (any Spark-supported store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path with wildcards matches anything."""
    fs, p = _fs_path(spark, pattern)
    return bool(fs.globStatus(p))


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files without a byte that match a path with wildcards; Spark's own scans never list them."""
    fs, p = _fs_path(spark, pattern)
    return [f.getPath().toUri().toString() for f in fs.globStatus(p) or [] if f.getLen() == 0 and f.isFile()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_own(spark: SparkSession, path: str, target: str) -> None:
    """Put a folder that the calling job created earlier in the same run in place at once."""
    fs, p = _fs_path(spark, path)
    to = _fs_path(spark, target)[1]
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise FileExistsError(target)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished files in a folder; none where it doesn't exist."""
    fs, p = _fs_path(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return [n for n in names if not n.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small new file in place at once: it is written under a hidden name first."""
    folder, name = path.rsplit("/", 1)
    fs, hidden = _fs_path(spark, f"{folder}/.{name}.tmp")
    stream = fs.create(hidden, True)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(hidden, _fs_path(spark, path)[1]):
        raise FileExistsError(path)
