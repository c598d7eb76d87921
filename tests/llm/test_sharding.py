from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tidemill.llm.sharding import SlotLoad, first_map, load_map, rebalance, shard_documents


def test_every_record_placed_without_gaps_and_bytes_even(spark, odd_documents, odd_texts):
    rows = shard_documents(odd_documents, shards=4, slots=64).collect()
    expected = Counter((r[0], len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in odd_texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_table_bytes_nearly_even(spark, sf001):
    total = Counter()
    for r in shard_documents(spark.read.parquet(f"{sf001}/documents.parquet")).collect():
        total[r.shard] += r["size"]
    assert len(total) == 24
    assert max(total.values()) - min(total.values()) < 0.02 * sum(total.values()) / 24


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, odd_documents, tmp_path):
    loads = {slot: SlotLoad(100 + (slot == 3) * 60, 1) for slot in range(64)}
    before = first_map(64, 4)
    after = rebalance(before, loads, 4)
    assert sum(before[s] != after[s] for s in before) <= 1
    path = str(tmp_path / "map")
    shard_documents(odd_documents, shards=4, slots=64, map_path=path)
    assert load_map(spark, path, 1) == before
    assert load_map(spark, path) == load_map(spark, path, 2)


def test_empty_table(no_documents):
    assert shard_documents(no_documents).collect() == []
