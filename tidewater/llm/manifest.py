"""A Merkle manifest of a dataset: prove for each row that it still belongs to the whole.

Every row has a digest, its leaf.  The leaves of each part of the dataset are put in order
and hashed in runs of eight, then the runs' digests in runs of eight, up to one digest for
the part; the parts' digests are hashed likewise up to the root.  Whoever knows the root can
check any row with the few digests beside its way up.

The levels are stored as node rows, each with a link to its parent.  A recursive query
climbs them: a step joins the parent, appends the siblings there and folds the digest that
the row has now into the parent's.  If the last fold gives the root, the row is unchanged.
The eight rows of a run share their way up, so they climb as one row.

Digests are SHA-256.  They are hashed as lower-case hex text and stored as bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import fresh_dir

FAN_OUT = 8
# The tree above the parts; the parts' own trees are numbered from 0.
TOP = -1
# Nodes near the root are met by very many runs.  They are stored once for so many leaves
# each, which spreads the runs over tasks.
STRETCH = 2048
_NODE = "struct<tree: bigint, level: int, at: bigint>"
_ROW_BITS = 33  # of monotonically_increasing_id, below the task's number


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: '-' for a null, else its length in UTF-8 bytes, ':' and its text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _digest_of(digests: str) -> str:
    """SQL for the digest of an array of digests."""
    return f"unhex(sha2(array_join(transform({digests}, d -> lower(hex(d))), ''), 256))"


def _others(digests: str, slot: str) -> str:
    """SQL for the digests of an array but one, joined as bytes."""
    return f"aggregate(filter({digests}, (d, i) -> i <> {slot}), CAST('' AS BINARY), (all, d) -> concat(all, d))"


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``place``, the number of each row from 0 in the given order.

    Rows are sorted in ranges, one to a task, and written to ``folder`` with their number
    within the range.  Only the sizes of the ranges are added up in one place.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range_row", F.monotonically_increasing_id())
    ranges.write.parquet(folder)
    stored = rows.sparkSession.read.schema(ranges.schema).parquet(folder).withColumn("range", F.shiftright("range_row", _ROW_BITS))
    sizes = stored.groupBy("range").count()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("range_start"))
    return stored.join(F.broadcast(starts), "range").withColumn(
        "place", F.col("range_start") + F.col("range_row") % (1 << _ROW_BITS)).drop("range", "range_row", "range_start")


def _linked(rows: DataFrame, parts: int) -> DataFrame:
    """Add ``parent`` and ``slot``, the place in the parent's run; null for the root.

    Rows have (tree, level, at, width), the last the number of nodes on their level.
    """
    above = F.when(F.col("width") > 1, F.struct(
        "tree", (F.col("level") + 1).alias("level"), F.expr(f"at div {FAN_OUT}").alias("at")))
    if parts > 1:
        above = above.when(F.col("tree") != TOP, F.struct(
            F.lit(TOP).cast("bigint").alias("tree"), F.lit(1).alias("level"), F.expr(f"tree div {FAN_OUT}").alias("at")))
    slot = F.when(F.col("width") > 1, F.col("at") % FAN_OUT).otherwise(F.col("tree") % FAN_OUT)
    return rows.withColumn("parent", above.cast(_NODE)).withColumn("slot", slot.cast("int"))


@dataclass
class Manifest:
    """Stored leaves and nodes of a dataset, the digest of each part, and the root.

    Without rows there is no root; a single row has no nodes above it.
    """

    leaves: DataFrame
    nodes: DataFrame | None
    subroots: DataFrame
    root: bytes | None


def _levels(spark: SparkSession, level: DataFrame, width: int, parts: int, folder: str) -> tuple[DataFrame, list[str]]:
    """Store all levels above the given one; returns the trees' last digests and the folders."""
    last, stored, k = level.where("width = 1"), [], 0
    while width > 1:
        k, width = k + 1, -(-width // FAN_OUT)
        path = f"{folder}/level-{k}"
        runs = level.where("width > 1").groupBy("tree", F.expr(f"at div {FAN_OUT}").alias("at")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"),
            F.max(F.expr(f"(width + {FAN_OUT - 1}) div {FAN_OUT}")).alias("width"),
            F.min("first").alias("first"), F.max("last").alias("last"))
        runs = runs.withColumn("level", F.lit(k)).withColumn("digest", F.expr(_digest_of("children")))
        _linked(runs, parts).write.parquet(path)
        level = spark.read.parquet(path)
        stored.append(path)
        last = last.unionByName(level.where("width = 1").select(*last.columns))
    return last, stored


def build_manifest(leaves: DataFrame, folder: str) -> Manifest:
    """Build the trees over rows (part, key, leaf, ...) and store them in ``folder``.

    Parts are in the byte order of their names, a null one first; leaves in the order of
    their keys, null first, equal ones by digest.  Further columns stay with the leaves.
    """
    spark = leaves.sparkSession
    # A name that is never null and sorts like the part.
    name = F.coalesce(F.concat(F.lit("."), F.col("part").cast("string")), F.lit(""))
    placed = numbered(leaves.withColumn("name", name), ["name", "key", "leaf"], f"{folder}/leaves")
    trees = numbered(placed.groupBy("name").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("width")),
                     ["name"], f"{folder}/parts").withColumnRenamed("place", "tree")
    parts, width = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(0))).first()

    placed = placed.join(trees, "name").withColumn("at", F.col("place") - F.col("start")).withColumn("level", F.lit(0))
    ground = ["tree", "at", "width", "digest", "first", "last"]
    tops, stored = _levels(spark, placed.withColumns({"digest": F.col("leaf"), "first": F.col("place"), "last": F.col("place")})
                           .select(*ground), width, parts, f"{folder}/within")
    subroots = tops.select("tree", F.col("digest").alias("subroot"), "first", "last")
    level = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("at"),
                            F.lit(parts).cast("bigint").alias("width"), F.col("subroot").alias("digest"), "first", "last")
    last, above = _levels(spark, level, parts, parts, f"{folder}/above")
    root = last.first()
    return Manifest(_linked(placed, parts).drop("name", "start", "width", "at", "level"),
                    spark.read.parquet(*stored, *above) if stored or above else None,
                    subroots.select("tree", "subroot"), bytes(root["digest"]) if root else None)


# One row for each run of leaves under a parent.  ``run`` holds the digests of the run, and
# ``trail`` the siblings met above it.
_CLIMB = f"""
WITH RECURSIVE climb (tree, stretch, members, run, trail, next, slot) AS (
  SELECT r.tree, r.stretch,
         transform(r.members, m -> named_struct('id', m.id, 'slot', m.slot, 'folded',
           {_digest_of("transform(n.children, (c, i) -> if(i = m.slot, m.now, c))")})),
         n.children, CAST('' AS BINARY), n.parent, n.slot
  FROM {{runs}} r JOIN {{nodes}} n ON r.parent = n.node AND r.stretch = n.stretch
  UNION ALL
  SELECT c.tree, c.stretch,
         transform(c.members, m -> named_struct('id', m.id, 'slot', m.slot, 'folded',
           {_digest_of("transform(n.children, (d, i) -> if(i = c.slot, m.folded, d))")})),
         c.run, concat(c.trail, {_others("n.children", "c.slot")}),
         n.parent, n.slot
  FROM climb c JOIN {{nodes}} n ON c.next = n.node AND c.stretch = n.stretch
)
SELECT tree, members, run, trail FROM climb WHERE next IS NULL LIMIT ALL
"""


def prove_rows(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root: (key, leaf, subroot, root, proof, folded).

    ``proof`` is the digest of all siblings on the way, ``folded`` the root that follows from
    the digest in the leaves' column ``now`` and these siblings.  It equals ``root`` for an
    unchanged row.  All are lower-case hex text.
    """
    spark = manifest.leaves.sparkSession
    member = F.struct(F.col("key").alias("id"), "slot", "now")
    runs = manifest.leaves.where(F.col("parent").isNotNull()).groupBy("tree", "parent").agg(
        F.collect_list(member).alias("members"), F.expr(f"min(place) div {STRETCH}").alias("stretch"))
    # A row that is the whole dataset is the root itself.
    out = manifest.leaves.where(F.col("parent").isNull()).select(
        "tree", "key", "leaf", F.lit(b"").alias("siblings"), F.col("now").alias("folded"))
    if manifest.nodes is not None:
        nodes = manifest.nodes.select(
            F.struct("tree", "level", "at").cast(_NODE).alias("node"), "parent", "slot", "children",
            F.explode(F.expr(f"sequence(first div {STRETCH}, last div {STRETCH})")).alias("stretch"))
        climbed = spark.sql(_CLIMB, runs=runs, nodes=nodes).select("tree", "run", "trail", F.explode("members").alias("m"))
        out = out.unionByName(climbed.select(
            "tree", F.col("m.id").alias("key"), F.expr("run[m.slot]").alias("leaf"),
            F.expr(f"concat({_others('run', 'm.slot')}, trail)").alias("siblings"), F.col("m.folded").alias("folded")))

    def text(c: str) -> Column:
        return F.lower(F.hex(c))

    return out.join(manifest.subroots, "tree").select(
        "key", text("leaf").alias("leaf"), text("subroot").alias("subroot"),
        F.lit(manifest.root.hex() if manifest.root else None).cast("string").alias("root"),
        F.sha2(text("siblings"), 256).alias("proof"), text("folded").alias("folded"))


def verify_documents(docs: DataFrame, now: Column, folder: str | None = None) -> DataFrame:
    """Build a manifest of documents by language and check each against the text ``now``.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).  A leaf
    covers doc_id, source, lang, n_chars and text; nulls in any of them, and in ``now``,
    differ from empty values.  A null language is a part of its own.  Repeated rows have
    equal leaves, each with its own place.  Other columns are ignored.  An empty table gives
    an empty result.  The manifest is kept in ``folder``, by default a new one in the
    cluster's shared folder.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), row_digest(*others, F.col("text")).alias("leaf"),
                         row_digest(*others, now).alias("now"))
    rows = prove_rows(build_manifest(leaves, folder or fresh_dir(docs.sparkSession, "manifest")))
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                       F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
