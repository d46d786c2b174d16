"""Sharding: whole groups, near-equal bytes, gapless slots."""

import random
import zlib
from collections import defaultdict

from webframes.llm.sharding import best_fit_decreasing, near_equal_shards, shard_documents

SCHEMA = "doc_id long, text string, shard string"


def test_groups_stay_whole_and_slots_are_gapless(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 3000) + str(i), "clash") for i in range(1500)]
    rows += [(2000 + i, "copied text " * 20, None) for i in range(200)]
    rows += [(5000, None, None), (5001, "", None), (None, "é", None), (7, rows[7][1], None), (7, rows[7][1], None)]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in out:
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8


def test_best_fit_takes_the_fullest_shard_that_has_room():
    assert best_fit_decreasing([7, 6, 3, 3, 1], 10) == [0, 1, 0, 1, 1]


def test_one_large_group_leaves_the_others_balanced():
    shards = near_equal_shards([900, *[10] * 70], 8)
    assert shards[0] == 0 and sorted(shards[1:].count(s) for s in range(1, 8)) == [10] * 7
    assert near_equal_shards([5, 4], 8) == [0, 1]


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).collect() == []
