"""Balanced label propagation: documents into shards of equal row counts.

Documents with equal texts are linked.  They start dealt out over all shards and
move, round by round, to the shard that holds most of their neighbours, within
quotas that keep every shard within its share.  Groups that are still split then move
whole into any shard with room, small ones first, until none fits any more.  Moves are
counted per group and shard, so a group may hold any part of the rows; one that is
larger than a shard stays dealt out.  Unlinked documents then fill each shard to its
exact size: row counts differ by one at most.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans.common import stored
from fraudlens.sources.tables import read_table
from llm.bytestext import buckets_of
from llm.numbering import place

SHARDS = 8
ROUNDS = 6


def propose_moves(counts: DataFrame) -> DataFrame:
    """For each group and shard, the shard that holds most of the group."""
    best = counts.groupBy("text_key").agg(
        F.max(F.struct("n", F.xxhash64("text_key", "shard").alias("draw"), "shard")).alias("best"))
    return (counts.join(best, "text_key").where("shard != best.shard")
            .select("text_key", "shard", "n", F.col("best.shard").alias("to")))


def quotas(asked: dict[tuple[int, int], int], loads: list[int], most: int) -> dict[tuple[int, int], int]:
    """Documents that may move between two shards: as many as come back, and the free room."""
    allowed = {}
    for shard in range(len(loads)):
        into = {a: n for (a, b), n in asked.items() if b == shard}
        for a, n in into.items():
            exchange = min(n, asked.get((shard, a), 0))
            allowed[a, shard] = exchange + max(0, most - loads[shard]) * n // sum(into.values())
    return allowed


def loads_of(counts: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def settle(counts: DataFrame, shards: int, room: list[int], n_parts: int) -> DataFrame:
    """Move split groups of counts (text_key, shard, n) whole into shards that have room for
    the rest of them, until no group fits; returns a stored table."""
    while True:
        split = counts.groupBy("text_key").agg(
            F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held")).where("size(held) > 1")
        options = [F.struct(F.coalesce(F.col("held")[s], F.lit(0)).alias("n"), F.xxhash64("text_key", F.lit(s)).alias("draw"),
                            F.lit(s).alias("shard"), F.lit(room[s]).alias("room")) for s in range(shards)]
        best = F.array_max(F.filter(F.array(*options), lambda x: x["room"] >= F.col("total") - x["n"]))
        asked = (split.withColumn("best", best).where("best is not null")
                 .select("text_key", "total", F.col("best.shard").alias("to"), (F.col("total") - F.col("best.n")).alias("need"))
                 .withColumn("part", F.floor(F.log2("need")).cast("int") * n_parts + F.pmod("text_key", F.lit(n_parts)).cast("int")))
        asked = stored(asked, "shard-moves")
        lined = place(asked, "part", [F.col("need"), F.col("text_key")], F.col("need"), "before", ("to",))
        rooms = F.array(*[F.lit(r) for r in room])
        moved = stored(lined.where(F.col("before") + F.col("need") <= rooms[F.col("to")]).select(
            "text_key", F.col("to").alias("shard"), F.col("total").alias("n")), "shard-moved")
        if moved.isEmpty():
            return counts
        before = loads_of(counts, shards)
        counts = stored(counts.join(moved, "text_key", "left_anti").select("text_key", "shard", "n").unionByName(moved), "shard-counts")
        room = [r + old - new for r, old, new in zip(room, before, loads_of(counts, shards))]


def propagate(counts: DataFrame, shards: int, most: int, n_parts: int) -> DataFrame:
    """Move counts (text_key, shard, n) towards their neighbours; returns a stored table."""
    counts = stored(counts, "shard-counts")
    large = counts.groupBy("text_key").agg(F.sum("n").alias("n")).where(F.col("n") > most).select("text_key")
    whole, counts = stored(counts.join(large, "text_key"), "shard-large"), counts.join(large, "text_key", "left_anti")
    taken = loads_of(whole, shards)
    counts = stored(counts, "shard-counts")
    for _ in range(ROUNDS):
        moves = stored(propose_moves(counts), "shard-moves").withColumn(
            "part", F.pmod("text_key", F.lit(n_parts)).cast("int"))
        asked = {(r["shard"], r["to"]): r["n"] for r in moves.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        if not asked:
            break
        allowed = quotas(asked, [a + b for a, b in zip(taken, loads_of(counts, shards))], most)
        quota = F.create_map(*[F.lit(x) for (a, b), n in allowed.items() for x in (a * shards + b, n)])
        lined = place(moves, "part", [F.col("text_key")], F.col("n"), "before", ("shard", "to"))
        moved = (lined.withColumn("n", F.least("n", quota[F.col("shard") * shards + F.col("to")] - F.col("before")))
                 .where("n > 0").select("text_key", "shard", "to", "n"))
        counts = stored(
            counts.select("text_key", "shard", "n")
            .unionByName(moved.select("text_key", "shard", (-F.col("n")).alias("n")))
            .unionByName(moved.select("text_key", F.col("to").alias("shard"), "n"))
            .groupBy("text_key", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-counts")
    room = [most - a - b for a, b in zip(taken, loads_of(counts, shards))]
    return stored(settle(counts, shards, room, n_parts).unionByName(whole.select("text_key", "shard", "n")), "shard-counts")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row; repeated ids keep a row each."""
    n_parts = buckets_of(docs.sparkSession)
    whole = F.coalesce(docs[f"`{text}`"], F.lit(""))
    key = F.xxhash64(whole, F.crc32(whole.cast("binary")), F.octet_length(whole))
    size = F.coalesce(F.octet_length(docs[f"`{text}`"]), F.lit(0)) + 1
    rows = stored(docs.select(docs[f"`{id}`"].alias("id"), size.cast("long").alias("size"),
                              F.crc32(whole.cast("binary")).alias("text_crc32"), key.alias("text_key"),
                              F.pmod(F.xxhash64(docs[f"`{id}`"], F.lit(1)), F.lit(n_parts)).cast("int").alias("part")), "shard-rows")
    groups = stored(rows.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1"), "shard-groups")

    # Linked documents start dealt out in turn: shard s gets every shards-th one.
    n_rows, n_linked = rows.count(), groups.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    lined = place(groups.withColumn("part", F.pmod("text_key", F.lit(n_parts)).cast("int")), "part",
                  [F.col("text_key")], F.col("n"), "before")
    dealt = lambda upto, s: F.floor((upto + (shards - 1) - s) / shards)
    start = lined.select("text_key", F.explode(F.array(*[
        F.struct(F.lit(s).alias("shard"), (dealt(F.col("before") + F.col("n"), s) - dealt(F.col("before"), s)).alias("n"))
        for s in range(shards)])).alias("x")).select("text_key", "x.shard", "x.n").where("n > 0")
    counts = propagate(start, shards, n_rows // shards, n_parts)

    # The first documents of a group go to its first shard, and so on.
    held = counts.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("held"))
    linked = place(rows.join(groups.select("text_key"), "text_key"), "part", [F.col("id")], F.lit(1), "turn", ("text_key",))
    passed = lambda i: F.aggregate(F.slice("held", 1, i + 1), F.lit(0).cast("long"), lambda t, x: t + x["n"])
    linked = linked.join(held, "text_key").withColumn("shard", F.element_at(
        F.filter("held", lambda x, i: passed(i) > F.col("turn")), 1)["shard"])

    loads = loads_of(counts, shards)
    fullest = sorted(range(shards), key=lambda s: -loads[s])  # these take the rows that are left over
    share = {s: n_rows // shards + (k < n_rows % shards) for k, s in enumerate(fullest)}
    single = place(rows.join(groups, "text_key", "left_anti"), "part", [F.col("id"), F.col("text_key")], F.lit(1), "turn")
    upto, shard = n_rows - n_linked, F.lit(None).cast("int")
    for s in range(shards):  # the last shard takes the last rows
        shard = F.when(F.col("turn") < upto, F.lit(s)).otherwise(shard)
        upto -= share[s] - loads[s]
    columns = ["id", "size", "text_crc32", "text_key", "part", "shard"]
    placed = stored(linked.select(*columns).unionByName(single.withColumn("shard", shard).select(*columns)), "shard-placed")
    return place(placed, "part", [F.col("text_key"), F.col("id")], F.lit(1), "slot", ("shard",)).select(
        F.col("id").alias(id), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts over all documents, equal texts together."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
