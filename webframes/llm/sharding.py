"""Write shards of nearly equal size without splitting groups of equal texts.

Best-fit decreasing: indivisible groups, largest first, enter the fullest
shard that still holds them, found through a balanced search tree.  The shard
capacity is the least with which the groups fit the wanted number of shards.

Groups above 1/4096 of all bytes are placed one by one.  All smaller ones are
first dealt by hash into 4,096 bundles that are placed as wholes.  So at most
8,192 items are placed, however many groups there are.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webframes.session import checkpoint_root

BUNDLES = 4096
#: Rows that are numbered together in one task, on average.
ROWS_NUMBERED_TOGETHER = 20_000


class RoomTree:
    """Shards by remaining room: a treap, whose random priorities keep it balanced."""

    def __init__(self):
        self.root, self.random = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        """Enter ``shard`` with the room it has left."""
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, [(room, shard), self.random.random(), None, None]), high)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) with the least room of at least ``needed``."""
        low, high = self._split(self.root, (needed, -1))
        node, found = high, None
        while node:
            found, node = node[0], node[2]
        if found:
            _, high = self._split(high, (found[0], found[1] + 1))
        self.root = self._merge(low, high)
        return found

    def _split(self, node, key):
        """Trees of the entries below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item; ``sizes`` must be in descending order and none
    may exceed ``capacity``.  A shard is opened when an item fits no other."""
    tree, shards, opened = RoomTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        tree.add(found[0] - size, found[1])
        shards.append(found[1])
    return shards


def near_equal_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Place items (sizes in descending order) into ``shards`` shards of
    nearly equal size.  An item larger than an equal share of what is left has
    a shard of its own; the others are packed under the least capacity that
    does with the remaining shards."""
    left, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > left:
        left -= sizes[alone]
        alone += 1
    rest, n = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low, high = max(rest[0], -(-left // n)), max(rest[0], -(-left // n)) + rest[0]
    found = None
    while low < high or found is None:
        middle = (low + high) // 2
        placed = best_fit_decreasing(rest, middle)
        if max(placed) < n:
            found, high = placed, middle
        elif low < high:
            low = middle + 1
        else:
            high = 2 * high
    return [*range(alone), *(alone + s for s in found)]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal the rows of ``docs`` (doc_id, text) into ``shards`` shards of
    nearly equal bytes; rows with equal texts share a shard.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus
    1), text_crc32, shard, and slot, its gapless position in the shard.  A null
    text counts as an empty one.  Repeated rows are kept, each with a slot of
    its own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")).checkpoint()
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    large = groups.filter(F.col("bytes") * BUNDLES > total).select("group", "bytes").collect()
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("string"))
    item = (F.when(F.col("group").isin([g["group"] for g in large]), F.col("group")).otherwise(bundle)
            if large else bundle)
    items = sorted(((r["bytes"], r["item"]) for r in rows.groupBy(item.alias("item"))
                    .agg(F.sum("size").alias("bytes")).collect()), key=lambda x: (-x[0], x[1]))
    places = near_equal_shards([size for size, _ in items], shards) if items else []
    plan = spark.createDataFrame([(name, s) for (_, name), s in zip(items, places)], "item string, shard int")
    parts = max(1, n // (shards * ROWS_NUMBERED_TOGETHER))
    placed = (rows.withColumn("item", item).join(F.broadcast(plan), "item")
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
               .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("number", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("number") - 1).alias("slot")))
