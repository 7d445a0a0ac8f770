"""Shards of even size that keep linked documents together.

Balanced label propagation: documents start in shards dealt by a hash. In each round, linked
documents look where most of their neighbours stand, by size, and move there as far as the
shard's quota allows; the room that they leave is free for the next round. When nobody finds room
any more, groups that are still apart move as a whole to any shard with room.
A group larger than a shard fills one shard after another.
Documents without links then fill the shards up to one level, large ones first.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import stored

SHARDS = 24

#: Part of a shard that linked documents may take, so that the rest can be levelled. It grows if they hold more.
QUOTA = 0.97

#: Part of a shard above which a group is large. Smaller groups always stay whole.
LARGE = 0.01

#: Rows that are put in order together, in one task.
ORDERED_ROWS = 5_000


def total_before(rows: DataFrame, value: str, by: list[str], order: list[str], parts: int, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``by`` that come earlier.

    The order is by a hash part of the ``order`` columns and then by those columns. Each
    part is summed by itself and shifted by the parts before it, so no task
    holds all rows of a group.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(*by, "part").agg(F.sum(value).alias("held"))
    shifts = shifts.select(*by, "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shift"))
    inside = Window.partitionBy(*by, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(shifts, [*by, "part"]).withColumn(name, F.col("inside") + F.col("shift")).drop("part", "inside", "shift")


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    held = {r[0]: r[1] for r in rows.groupBy("shard").agg(F.sum("size")).collect()}
    return [held.get(s, 0) for s in range(shards)]


def move_to_neighbours(linked: DataFrame, shards: int, quota: float, parts: int) -> DataFrame:
    """Rounds of moves of rows (id, grp, size, shard) towards the shard that holds most of their group.

    Rows of one group that start in one shard move together. A move always makes a group's parts more uneven,
    so the rounds end.
    """
    cells = linked.groupBy("grp", F.col("shard").alias("home")).agg(F.sum("size").alias("size"))
    cells = stored(cells.select("*", F.col("home").alias("shard")), "shard-cells")
    while True:
        room = F.get(F.array(*(F.lit(float(quota - load)) for load in _loads(cells, shards))), "goal")
        votes = cells.groupBy("grp", "shard").agg(F.sum("size").alias("votes"))
        most = F.max(F.struct("votes", (-F.col("shard")).alias("low")))["low"]
        wishes = cells.join(votes.groupBy("grp").agg((-most).alias("goal")), "grp").where("shard <> goal")
        wishes = total_before(wishes, "size", ["goal"], ["grp", "home"], parts, "ahead")
        moves = stored(wishes.where(F.col("ahead") + F.col("size") <= room).select("grp", "home", "goal"), "shard-round")
        if moves.isEmpty():
            break
        cells = cells.join(moves, ["grp", "home"], "left")
        cells = stored(cells.select("grp", "home", "size", F.coalesce("goal", "shard").alias("shard")), "shard-cells")
    return linked.withColumnRenamed("shard", "home").join(cells.select("grp", "home", "shard"), ["grp", "home"]).drop("home")


def pack(
    groups: list[tuple[int, int]], shards: int, quota: int, spare: float
) -> tuple[list[list[tuple[int, int, int]]], list[int]]:
    """Places for groups, given as (size, shard voted for) with the largest first, and the bytes then in each shard.

    A place is (from, to, shard): the group's bytes in that stretch go to the shard. A group stays whole if a
    shard has room for it, with ``spare`` bytes above the quota; what finds no such room is split among the emptiest.
    """

    def attempt(voted: bool):
        loads, places, left = [0] * shards, [[] for _ in groups], []
        # A group larger than a shard fills whole shards first; its rest is placed like other groups.
        units = [(quota, i, k * quota, goal) for i, (size, goal) in enumerate(groups) for k in range(int(size // quota))]
        units += [(size % quota, i, size - size % quota, goal) for i, (size, goal) in enumerate(groups) if size % quota]
        for size, i, start, goal in sorted(units, key=lambda u: -u[0]):
            if not voted or loads[goal] + size > quota:
                goal = min(range(shards), key=loads.__getitem__)
            if loads[goal] + size <= quota + spare:
                places[i].append((start, start + size, goal))
                loads[goal] += size
            else:
                left.append((i, start, start + size))
        for i, start, stop in left:
            while start < stop:
                goal = min(range(shards), key=loads.__getitem__)
                # The emptiest shard takes at least a little, so that rounding can't hold this up.
                end = min(stop, start + max(quota - loads[goal], 1))
                places[i].append((start, end, goal))
                loads[goal] += end - start
                start = end
        return places, loads, len(left)

    # Votes may fill the shards so that a large group finds no room; then only room counts.
    places, loads, _ = min((attempt(True), attempt(False)), key=lambda a: a[2])
    return places, loads


def propagate(linked: DataFrame, shards: int, total: int, parts: int) -> DataFrame:
    """Move whole groups of rows (id, grp, size, shard) so that each stands in one shard, or in few if none has room for it.

    A group that is together already stays where it is, as far as the large groups leave it room.
    """
    votes = linked.groupBy("grp", "shard").agg(F.sum("size").alias("votes"))
    most = F.max(F.struct("votes", (-F.col("shard")).alias("low")))["low"]
    groups = stored(votes.groupBy("grp").agg(F.sum("votes").alias("size"), (-most).alias("goal")), "shard-groups")
    amount = groups.agg(F.sum("size")).first()[0]
    if not amount:
        return linked
    # Whole bytes keep the places' bounds exact.
    quota, spare = math.ceil(max(QUOTA * total, amount) / shards), LARGE * total / shards

    # Large groups are few. They are placed one by one, while there is most room.
    large = groups.where(F.col("size") > spare).select("size", "goal", F.to_json(F.struct("grp")).alias("key")).collect()
    large.sort(key=lambda g: (-g["size"], g["key"]))
    places, loads = pack([(g["size"], g["goal"]) for g in large], shards, quota, spare)
    moved = None
    if large:
        listed = [
            json.loads(g["key"]) | {"from": start, "to": stop, "goal": goal}
            for g, own in zip(large, places) for start, stop, goal in own
        ]
        shape = f"array<struct<grp: {linked.schema['grp'].dataType.simpleString()}, `from`: double, `to`: double, goal: int>>"
        plan = linked.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(listed)), shape)))
        members = linked.join(F.broadcast(plan.select("grp").distinct()), "grp", "left_semi")
        members = total_before(members.drop("shard"), "size", ["grp"], ["id"], parts, "before")
        middle = F.col("before") + F.col("size") / 2
        here = (F.col("grp") == F.col("own")) & (middle >= F.col("from")) & (middle < F.col("to"))
        members = members.join(F.broadcast(plan.withColumnRenamed("grp", "own")), here)
        moved = members.select("id", "grp", "size", F.col("goal").alias("shard"))

    # The others move to the shard they voted for until it is full, and the rest to any with room.
    small = total_before(groups.where(F.col("size") <= spare), "size", ["goal"], ["grp"], parts, "ahead")
    room = F.get(F.array(*(F.lit(max(0.0, quota - x)) for x in loads)), "goal")
    small = stored(small.withColumn("fits", F.col("ahead") + F.col("size") <= room), "shard-votes")
    held = {(r["fits"], r["goal"]): r["held"] for r in small.groupBy("fits", "goal").agg(F.sum("size").alias("held")).collect()}
    loads = [x + held.get((True, s), 0) for s, x in enumerate(loads)]
    rest = sum(x for (fits, _), x in held.items() if not fits)
    goals = small.where("fits").select("grp", F.col("goal").alias("shard"))
    if rest:
        late = total_before(small.where("NOT fits"), "size", ["fits"], ["grp"], parts, "before")
        goals = goals.unionByName(pour(late, loads, rest).select("grp", "shard"))
    others = linked.drop("shard").join(goals, "grp").select("id", "grp", "size", "shard")
    return stored(others if moved is None else others.unionByName(moved), "shard-moves")


def pour(rows: DataFrame, loads: list[int], amount: int) -> DataFrame:
    """Deal rows (with ``before``, the bytes before each) so that the shards rise to one level."""
    level, low = 0.0, sorted(loads)
    for n in range(1, len(low) + 1):
        level = (amount + sum(low[:n])) / n
        if n == len(low) or level <= low[n]:
            break
    edges, at = [], 0.0
    for load in loads[:-1]:
        at += max(0.0, level - load)
        edges.append(at)
    # A shard takes the rows whose middle lies in its stretch of the running total.
    middle = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(F.array(*(F.lit(e) for e in edges)), lambda edge: edge <= middle)) if edges else F.lit(0)
    last = max(s for s, load in enumerate(loads) if level > load or s == 0)
    return rows.withColumn("shard", F.least(shard, F.lit(last)))


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (id, grp, size) with their ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Rows of one ``grp`` are linked; NULL links nothing. Sizes must be positive. Shards differ
    by about the size of a small document, unless there are too few unlinked documents to level them.
    """
    members = rows.groupBy("grp").agg(F.count("*").alias("members"))
    rows = rows.join(members.where("grp IS NOT NULL"), "grp", "left")
    dealt = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")
    rows = stored(rows.select("id", "grp", "size", (F.col("members") > 1).alias("linked"), dealt.alias("shard")), "shard-rows")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    parts = 1 + count // ORDERED_ROWS
    linked = rows.where("linked").drop("linked")
    held = linked.agg(F.sum("size")).first()[0]
    if held:
        linked = stored(move_to_neighbours(linked, shards, max(QUOTA * total, held) / shards, parts), "shard-linked")
    linked = propagate(linked, shards, total, parts)
    loads = _loads(linked, shards)

    mean = total / max(1, count)
    wave = F.when(F.col("size") > 2 * mean, 0).when(F.col("size") > mean / 4, 1).otherwise(2)
    free = rows.where("linked IS NULL OR NOT linked").select("id", "grp", "size", wave.alias("wave"))
    free = stored(total_before(free, "size", ["wave"], ["id", "grp"], parts, "before"), "shard-free")
    amounts = {r[0]: r[1] for r in free.groupBy("wave").agg(F.sum("size")).collect()}
    placed = linked
    for step in sorted(amounts):
        poured = pour(free.where(F.col("wave") == step), loads, amounts[step]).select("id", "grp", "size", "shard")
        loads = [a + b for a, b in zip(loads, _loads(poured, shards))]
        placed = placed.unionByName(poured)
    placed = placed.withColumn("one", F.lit(1))
    return total_before(placed, "one", ["shard"], ["id", "grp"], 1 + parts // shards, "slot").drop("one")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and slot of each document; documents with equal texts are linked.

    A document's size is its text's UTF-8 bytes plus 8 for its id. NULL texts link with each
    other, as empty ones do. Repeated rows and ids keep a row each. Other columns are not read.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.struct(F.coalesce(F.crc32(text), F.lit(-1)).alias("crc"), F.coalesce(F.md5(text), F.lit("")).alias("md5")).alias("grp"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
    )
    placed = balanced_shards(rows, shards)
    crc = F.when(F.col("grp.crc") >= 0, F.col("grp.crc"))
    return placed.select(F.col("id").alias(id_col), "size", crc.alias("text_crc32"), "shard", "slot")


def with_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with their ``shard`` and ``slot`` (which replace columns of these names)."""
    placed = shard_documents(docs, shards, id_col, text_col)
    own = Window.partitionBy("id", "crc")
    placed = placed.select(F.col(id_col).alias("id"), F.col("text_crc32").alias("crc"), "shard", "slot")
    placed = placed.withColumn("place", F.row_number().over(own.orderBy("shard", "slot")))
    # Equal rows travel once, with the number of their places. Rows with one id and text that differ otherwise
    # take the places one after another. A whole row is one column, so that no name in it can clash.
    rows = docs.drop("shard", "slot")
    rows = rows.select(F.struct("*").alias("doc")).groupBy("doc").agg(F.count("*").alias("times"))
    rows = rows.select(F.col(f"doc.`{id_col}`").alias("own"), F.crc32(f"doc.`{text_col}`").alias("own_crc"), "doc", "times")
    order = Window.partitionBy("own", "own_crc").orderBy(F.xxhash64("doc")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("last", F.sum("times").over(order))
    same = rows.own.eqNullSafe(placed.id) & rows.own_crc.eqNullSafe(placed.crc)
    here = (placed.place <= rows["last"]) & (placed.place > rows["last"] - rows.times)
    return rows.join(placed, same & here).select("doc.*", "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
