"""Compare shard assignments with a greedy reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from lexiloom.llm import queries, sharding
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, documents

WEIGHTED_DOCS_SCHEMA = "doc_id long, family long, weight long"


def greedy_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def compute_shard_loads(spark, rows, num_shards, partitions=3):
    docs = documents(spark, rows, WEIGHTED_DOCS_SCHEMA, partitions)
    assigned = sharding.assign_shards(
        docs, num_shards, col("family"), col("weight")
    ).collect()
    assert Counter(row[:3] for row in assigned) == Counter(rows)
    assert len({(row.family, row.shard) for row in assigned}) == len(
        {row[1] for row in rows}
    )
    return [
        sum(row.weight or 0 for row in assigned if row.shard == n)
        for n in range(num_shards)
    ]


def test_shard_loads_match_greedy_reference(spark):
    rng = random.Random(1)
    rows = [(n, rng.randrange(200), rng.randint(1, 999)) for n in range(600)]
    rows += [(None, None, 5), (1, None, None), rows[0]]
    sizes = Counter()
    for _, family, weight in rows:
        sizes[family] += weight or 0
    assert compute_shard_loads(spark, rows, 7) == greedy_loads(sizes.values(), 7)


def test_oversized_group_leaves_other_shards_balanced(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(sharding, "ITEMS_PER_SHARD", 30)
    rng = random.Random(2)
    rows = [(n, n, int(rng.paretovariate(1.5) * 10)) for n in range(9000)]
    rows += [(n, -1, 30) for n in range(4500)]
    loads = compute_shard_loads(spark, rows, 6)
    assert loads == compute_shard_loads(spark, rows[::-1], 6, partitions=5)
    assert loads[0] == 4500 * 30 and max(loads[1:]) < 1.05 * min(loads[1:])


def test_edge_case_rows_are_written_to_assigned_shards(spark, output):
    rows = [(1, None), (2, ""), (None, "é"), (3, "é"), (3, "é"), (3, "x" * 3_000_000)]
    sharded = sharding.assign_shards(
        corpus.with_conflicting_columns(documents(spark, rows)), 5
    )
    with_slots = sharding.assign_slots(sharded, "doc_id")
    written = sharding.write_shards(with_slots, output)
    corpus.assert_conflicting_columns_preserved(written)
    expected = [(3, 0, 0), (None, 1, 0), (3, 1, 1), (3, 1, 2), (1, 2, 0), (2, 2, 1)]
    assert collect_multiset(written.select("doc_id", "shard", "slot")) == Counter(
        expected
    )


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    sharded = sharding.assign_shards(documents(spark, []), 3)
    assert sharding.assign_slots(sharded, "doc_id").collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)


def test_query_balances_bytes_and_assigns_contiguous_slots(spark, small_dir):
    texts = {
        doc_id: text.encode() for doc_id, text in corpus.read_stored_rows(small_dir)
    }
    rows = queries.shard_layout(spark, small_dir).collect()
    slots = defaultdict(list)
    loads = [0] * 40
    group_sizes = Counter()
    for row in rows:
        text = texts[row.doc_id]
        assert row[1:4] + row[6:] == (len(text) + 16, zlib.crc32(text), "bytes", None)
        slots[row.shard].append(row.slot)
        loads[row.shard] += row.size
        group_sizes[text, row.shard] += row.size
    assert len(rows) == len(texts) and len(group_sizes) == len(set(texts.values()))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert loads == greedy_loads(group_sizes.values(), 40)
