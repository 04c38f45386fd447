"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row has a digest, its leaf.  The leaves of a group stand in order; runs of three
neighbours are hashed together until one digest, the group's subroot, is left, and the
subroots of all groups are hashed to the root in the same way.  A row is proven by the
digests beside it on its way up: ``fold`` leads its leaf through them to the root.

On each level lag and lead columns at a fixed offset (3 ** level rows) bring a node its
siblings, and the first node of a run hashes the parent.  Five levels share one
shuffle, in windows of 3 ** 5 rows, so a group may hold any share of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm.numbering import place

RUN = 3              # nodes hashed together
LEVELS = 5           # levels that share a shuffle
BLOCK = RUN ** LEVELS


def record_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def climb(nodes: DataFrame) -> DataFrame:
    """Hash up to five levels of (tree, block, i, size, node).  ``top`` is the digest that the
    first row of each block reaches, ``steps`` the siblings that each row meets on the way."""
    block = Window.partitionBy("tree", "block").orderBy("i")  # a stored column, so all levels share its shuffle
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        offset = RUN ** level
        slot = F.expr(f"i div {offset}") % RUN
        several = F.col("size") > offset

        def beside(k: int) -> Column:
            at = F.lead("top", k * offset) if k > 0 else F.lag("top", -k * offset)
            return F.coalesce(F.when((slot + k).between(0, RUN - 1), at.over(block)), F.lit(""))

        step = F.struct(F.concat(beside(-2), beside(-1)).alias("left"), F.concat(beside(1), beside(2)).alias("right"))
        nodes = nodes.withColumn(f"step{level}", F.when((F.col("i") % offset == 0) & several, step))
        parent = F.when(several, F.sha2(F.concat("top", f"step{level}.right"), 256)).otherwise(F.col("top"))
        nodes = nodes.withColumn("top", F.when(F.col("i") % (RUN * offset) == 0, parent))
    own = [F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return (nodes.withColumn("steps", F.filter(F.array(*own), lambda step: step.isNotNull()))
            .drop(*[f"step{level}" for level in range(LEVELS)]))


def hash_trees(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``subroot`` and ``path`` to leaves given as (tree, node, ...), in order of
    ``order`` within each tree, nulls first."""
    in_order = [F.col(c).asc_nulls_first() for c in [*order, "node"]]
    # Parts of the order, so that a large tree is numbered by many tasks.
    parts = stored(leaves.repartitionByRange(F.col("tree"), *in_order).withColumn("part", F.spark_partition_id()), "leaves")
    placed = place(parts, "part", in_order, F.lit(1), "i", ("tree",))
    sizes = parts.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    in_block = F.expr(f"i div {BLOCK}")
    floors = [stored(placed.join(sizes, "tree").drop("part").withColumn("block", in_block), "nodes")]
    while (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        floors.append(stored(climb(floors[-1]).where(f"i % {BLOCK} = 0").select(
            "tree", F.col("block").alias("i"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("top").alias("node")).withColumn("block", in_block), "nodes"))
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    found = floors[-1].withColumn("subroot", F.col("node")).withColumn("path", no_steps)
    for floor in floors[-2::-1]:
        above = found.select("tree", F.col("i").alias("block"), "subroot", F.col("path").alias("rest"))
        found = (climb(floor).join(above, ["tree", "block"])
                 .withColumn("path", F.concat("steps", "rest")).drop("steps", "rest", "top"))
    return found.drop("i", "size", "block")


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The place of every row in the hash tree: ``leaf``, ``subroot``, ``root`` and ``path``.

    Groups stand in bytewise order of their text, null first; their rows ascend by
    ``order``, nulls first and rows with equal values by their leaf.  Repeated rows are
    leaves of their own.  All columns of ``rows`` stay together in the struct ``row``.
    An empty table gives an empty manifest.
    """
    whole = F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row")
    key = F.coalesce(F.concat(F.lit("="), rows[f"`{group}`"].cast("string")), F.lit(""))
    leaves = rows.select(key.alias("tree"), rows[f"`{order}`"].alias("place"), rows[f"`{leaf}`"].alias("node"), whole)
    groups = stored(hash_trees(leaves, ["place"]), "groups")
    tops = groups.select("tree", "subroot").distinct()
    above = hash_trees(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("node")), ["of"])
    above = above.select(F.col("of").alias("tree"), F.col("subroot").alias("root"), F.col("path").alias("rest"))
    return (groups.join(above, "tree")
            .select("row", F.col("node").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, subroot, root and proof.  Half of the documents arrive
    without their line breaks: those that had some no longer lead to the root."""
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    arrived = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", record_digest([F.col(c) for c in fields]).alias("leaf"),
                         record_digest([*[F.col(c) for c in fields[:-1]], arrived]).alias("arrived"))
    return (manifest(leaves, "source", "doc_id", "leaf")
            .select("row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                    fold(F.col("row.arrived"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
