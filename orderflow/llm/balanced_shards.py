"""Dealing documents to equally large shards so that linked ones meet in one shard.

Labels spread as votes: a group of linked documents starts out scattered, and in every round its
members ask to move to the shard that holds most of them. Quotas decide how many may, so no shard
outgrows the others. Members of a group in one shard are interchangeable, so a round joins and moves
counts, not documents. Groups too large for any shard take whole shards beforehand. Documents without
links have no wishes and fill what the groups leave free.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import materialize

#: Rounds of granting moves between shards; what is then still open may ask again.
GRANTS = 100
#: A group with more than this share of a shard moves in part, smaller ones as a whole.
LARGE_SHARE = 0.01
#: Spark numbers the rows of each partition from a multiple of this.
PARTITION_ROWS = 1 << 33


def grant_moves(asked: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of those that ask to move from one shard to another may do so.

    Shards take others in while they have room, which leaving ones add to, and full shards swap.
    """
    left, room = {k: n for k, n in asked.items() if k[0] != k[1]}, list(room)
    for _ in range(GRANTS):
        moved = 0
        for (source, to), n in left.items():
            n = max(0, min(n, room[to]))
            left[source, to] -= n
            room[to] -= n
            room[source] += n
            moved += n
        if not moved:
            for (source, to), n in left.items():
                n = min(n, left.get((to, source), 0))
                if n:
                    left[source, to] -= n
                    left[to, source] -= n
                    moved += n
        if not moved:
            break
    return {k: asked[k] - n for k, n in left.items() if asked[k] > n}


def _numbers(values) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def seat_large(groups: list[tuple[int, int]], quotas: list[int]) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Shards for groups (hub, members) that fit in none, one shard after the other; and what
    is left of the quotas."""
    cells, left = [], list(quotas)
    for hub, members in groups:
        for shard, room in enumerate(left):
            n = min(members, room)
            if n:
                cells.append((hub, shard, n))
                left[shard] -= n
                members -= n
    return cells, left


def gather_groups(cells: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move the members of every group towards the shard that has most of them.

    ``cells`` has one row per group and shard with its members there (``hub``, ``shard``, ``n``), as
    the result has.
    """
    spark = cells.sparkSession
    for number in range(rounds):
        favourite = cells.groupBy("hub").agg(F.max_by("shard", F.struct("n", F.xxhash64("hub", "shard"))).alias("to"))
        wishes = cells.join(favourite, "hub")
        asked = {(r.shard, r.to): r.n for r in wishes.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        room = [quota - sum(n for (at, _), n in asked.items() if at == shard) for shard, quota in enumerate(quotas)]
        granted = grant_moves(asked, room)
        if not granted:
            break
        shares = spark.createDataFrame([(*k, n / asked[k]) for k, n in granted.items()], "shard int, to int, share double")
        draw = F.pmod(F.xxhash64(F.lit(number), "hub"), F.lit(1 << 20)) / (1 << 20)
        go = (F.when(F.col("share").isNull(), 0).when(F.col("n") > LARGE_SHARE * max(quotas), F.floor(F.col("n") * F.col("share")))
              .when(draw < F.col("share"), F.col("n")).otherwise(0))
        moved = wishes.join(F.broadcast(shares), ["shard", "to"], "left").withColumn("go", go.cast("long"))
        moved = moved.select("hub", F.inline(F.array(F.struct(F.col("to").alias("shard"), F.col("go").alias("n")),
                                                     F.struct("shard", (F.col("n") - F.col("go")).alias("n")))))
        cells = materialize(moved.where("n > 0").groupBy("hub", "shard").agg(F.sum("n").alias("n")), "shard-cells")
    return cells


def assign_shards(docs: DataFrame, link: str, shards: int = 8, rounds: int = 8, keep: list[str] | None = None,
                  doc_id: str = "doc_id") -> DataFrame:
    """Deal all rows to ``shards`` whose row counts differ by one at most.

    Rows with the same value in the column ``link`` are linked; they share a shard unless they are
    too many for it, or the last ones to find room. Rows without a value have no links. Returns the
    struct ``row`` (the columns in ``keep``, all by default), ``shard`` and ``slot``, the row's place
    in its shard, counted from 0 without gaps. Repeated rows are dealt one by one.
    """
    keep = docs.columns if keep is None else keep
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                                   F.when(F.col(link).isNotNull(), F.xxhash64(link)).alias("hub"),
                                   F.xxhash64(F.lit(11), doc_id).alias("draw")), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    scattered = rows.where("hub IS NOT NULL").groupBy("hub", F.pmod("draw", F.lit(shards)).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    linked = materialize(scattered.withColumn("members", F.sum("n").over(Window.partitionBy("hub"))).where("members > 1"), "shard-cells")
    # Fewer groups than shards can be larger than a shard.
    large = linked.where(F.col("members") > max(quotas)).groupBy("hub").agg(F.first("members")).collect()
    seated, left = seat_large(sorted(map(tuple, large)), quotas)
    open_shards = F.array(*[F.lit(s) for s, n in enumerate(left) if n or not any(left)])
    start = F.element_at(open_shards, (F.pmod(F.xxhash64("hub", "shard"), F.size(open_shards)) + 1).cast("int"))
    start = F.when(F.array_contains(open_shards, F.col("shard")), F.col("shard")).otherwise(start)
    rest = linked.where(F.col("members") <= max(quotas)).groupBy("hub", start.alias("shard")).agg(F.sum("n").alias("n"))
    cells = gather_groups(materialize(rest, "shard-cells"), left, rounds)
    cells = cells.union(docs.sparkSession.createDataFrame(seated, "hub long, shard int, n long"))

    # A group in several shards is dealt by each row's draw; the last step evens out the rest.
    places = cells.groupBy("hub").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("places"), F.sum("n").alias("members"))
    found = F.aggregate(
        "places", F.struct(F.pmod(F.shiftright("draw", 8), "members").alias("ahead"), F.lit(None).cast("int").alias("shard")),
        lambda at, p: F.struct((at["ahead"] - p["n"]).alias("ahead"), F.coalesce(at["shard"], F.when(at["ahead"] < p["n"], p["shard"])).alias("shard")))
    wanted = rows.join(places, "hub", "left").select("row", "hub", "draw", F.coalesce(found["shard"], F.lit(shards)).alias("pool"))
    return _seat(wanted, quotas)


def _seat(wanted: DataFrame, quotas: list[int]) -> DataFrame:
    """Give every row a slot in the shard ``pool``; those beyond its quota and those of the last
    pool, who have no wish, take the slots that stay free."""
    order = ["pool", "hub", "draw"]
    ranked = materialize(wanted.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "row", "pool", F.monotonically_increasing_id().alias("at")), "shard-order")
    part = F.floor(F.col("at") / PARTITION_ROWS)
    # One row for each partition: how many rows lie before it.
    before = ranked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = before.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    sizes = {r.pool: r["count"] for r in ranked.groupBy("pool").count().collect()}
    held = [sizes.get(s, 0) for s in range(len(quotas))]
    starts = [0, *accumulate(held)]
    over = [0, *accumulate(max(0, n - q) for n, q in zip(held, quotas))]
    filled = [min(n, q) for n, q in zip(held, quotas)]
    free = [0, *accumulate(q - n for n, q in zip(filled, quotas))]

    def by_pool(values, pool="pool"):
        return F.element_at(_numbers(values), F.col(pool) + 1)

    rows = ranked.withColumn("part", part).join(F.broadcast(before), "part")
    rows = rows.withColumn("rank", F.col("at") % PARTITION_ROWS + F.col("before") - by_pool(starts))
    rows = rows.withColumn("spare", F.col("rank") - by_pool([*quotas, 0]) + by_pool(over))  # from 0 on: which free slot
    stays = F.col("rank") < by_pool([*quotas, 0])
    rows = rows.withColumn("shard", F.when(stays, F.col("pool")).otherwise(F.size(F.filter(_numbers(free[1:]), lambda end: end <= F.col("spare")))))
    slot = F.when(stays, F.col("rank")).otherwise(F.col("spare") - by_pool(free[:-1], "shard") + by_pool(filled, "shard"))
    return rows.select("row", F.col("shard").cast("int").alias("shard"), slot.cast("long").alias("slot"))
