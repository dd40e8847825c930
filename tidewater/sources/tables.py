"""Access to a folder of Parquet tables, one file or folder per table name.

Jobs take the folder as an argument and read only the columns they need, so the
Parquet scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The raw sales drops and the columns each delivery carries besides its ordering
# columns (batch_day, line_no).
DROP_COLUMNS = {
    "customers": ["customer_id", "full_name", "email", "phone", "city", "created_at"],
    "products": ["product_id", "product_name", "category", "price", "currency", "is_active"],
    "orders": [
        "order_id", "customer_id", "product_id", "quantity", "unit_price",
        "currency", "order_timestamp", "status",
    ],
    "payments": [
        "payment_id", "order_id", "payment_method", "amount", "currency", "payment_timestamp",
    ],
    "events": ["event_id", "customer_id", "event_type", "event_timestamp", "product_id"],
}

ENTITIES = ("customers", "products", "orders", "payments", "events")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_drop(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Read a raw sales drop with its business columns and its ordering columns."""
    cols = DROP_COLUMNS[entity] + ["batch_day", "line_no"]
    return read_table(spark, tables_dir, f"raw_{entity}").select(*cols)


def read_drops(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {e: read_drop(spark, tables_dir, e) for e in ENTITIES}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local session without one gets a fresh local
    folder; on a cluster a missing setting is an error, since a machine-local
    folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="tidewater-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing sub-folder of the shared folder for one job run."""
    base = shared_dir(spark)
    return base.rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"
