"""Exchange numpy arrays between tasks by bucket.

Operators that compare billions of hashes send them as packed arrays, a few rows per
task and bucket, instead of one row each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Buckets per shuffle partition; a task holds one bucket at a time.
BUCKETS_PER_PARTITION = 4
_CHUNK = 1 << 14


def bucket_count(frame: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(columns: dict[str, type]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in columns)


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the values of each column that belong to it, in order."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    out = {"bucket": pa.array(found, pa.int32())}
    for name, values in columns.items():
        out[name] = pa.array([part.tobytes() for part in np.split(values[order], first[1:])][:len(found)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def for_each_bucket(rows: DataFrame, columns: dict[str, type], work: Callable[..., Iterator[pa.RecordBatch]],
                    schema: str) -> DataFrame:
    """Bring the rows of a bucket together and call ``work`` with its whole columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []

        def whole() -> list[np.ndarray]:
            return [np.concatenate([np.frombuffer(p[k], kind) for p in parts]) for k, kind in enumerate(columns.values())]

        for batch in batches:
            for bucket, *values in zip(*(batch[name].to_pylist() for name in ("bucket", *columns)), strict=True):
                if bucket != current and parts:
                    yield from work(*whole())
                    parts = []
                current = bucket
                parts.append(values)
        if parts:
            yield from work(*whole())

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def _count_rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({
        "chunk": pa.array(list(total), pa.int32()), "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})


def sum_counts(rows: DataFrame, size: int, count: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Sum tables of ``size`` counters over all batches.

    The table's fixed size bounds what each task sends and what reaches the driver.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in count(batch):
                total += part
        yield from _count_rows({k: total[at:at + _CHUNK] for k, at in enumerate(range(0, size, _CHUNK))})

    def per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield from _count_rows(total)

    schema, out = "chunk int, counts binary", np.zeros(size, np.int64)
    for row in rows.mapInArrow(per_task, schema).repartition("chunk").mapInArrow(per_chunk, schema).toLocalIterator():
        out[row.chunk * _CHUNK:(row.chunk + 1) * _CHUNK] = np.frombuffer(row.counts, np.int64)
    return out
