"""Check SimHash groups against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lexiloom.execution.literals import literal_table
from lexiloom.llm import queries, simhash
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, documents, prose, split_words


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_components(distinct, find_pairs_within_distance(distinct, 4))
    with_ids = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    ids = {
        value: [i for i, other in with_ids if other in components[value]]
        for value in distinct
    }
    return Counter(
        (doc_id, value, min(ids[value], default=None)) for doc_id, value in fingerprints
    )


def make_edge_case_rows():
    rng = random.Random(1)
    base = prose(rng, 3000).split()
    near_duplicates = [
        (10 + n, " ".join(base[:n] + ["edit"] + base[n + 1 :]))
        for n in range(0, 400, 10)
    ]
    return near_duplicates + [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "One"),
            (5, "one"),
            (6, "É b"),
            (7, "é  B\r"),
        ],
        *[(8, "a b c d e"), (8, "a b c d e"), (8, "other text"), (None, "other text")],
        *[(None, "nameless"), (-1, "x y z \U0001f600 w v"), (9, prose(rng, 300_000))],
    ]


def test_edge_case_groups_match_brute_force(spark):
    rows = make_edge_case_rows()
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter((a, b % 2**64, c) for a, b, c in actual) == reference_groups(rows)


def test_query_matches_brute_force(spark, small_dir):
    expected = reference_groups(corpus.read_stored_rows(small_dir))
    actual = collect_multiset(queries.simhash_groups(spark, small_dir))
    assert actual == Counter((a, f"{b:016x}", c) for a, b, c in expected)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


@pytest.mark.parametrize("distance", [0, 3, 4])
@pytest.mark.parametrize("joined, searched", [(1000, 1000), (1, 1000), (1, 1), (3, 20)])
def test_all_bucket_strategies_match_brute_force(
    spark, monkeypatch, joined, searched, distance
):
    monkeypatch.setattr(simhash, "JOINED_BUCKET", joined)
    monkeypatch.setattr(simhash, "SEARCHED_BUCKET", searched)
    rng, values = random.Random(2), set()
    for centre, cluster_size in zip(
        [rng.getrandbits(64) for _ in range(12)], [120, *[8] * 11]
    ):
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            values.add((centre ^ flip_mask) - 2**63)
    fingerprints = literal_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints, 10**6, distance).collect()
    assert all(find_pairs_within_distance(edge, distance) for edge in edges)
    assert reference_components(values, edges) == reference_components(
        values, find_pairs_within_distance(values, distance)
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**10])
def test_four_bit_flips_leave_at_least_one_table_key_unchanged(count):
    masks = simhash.table_masks(count, 4)
    rng = random.Random(3)
    assert all(2 ** (mask.bit_count() + 2) >= count for mask in masks)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    rows = make_edge_case_rows()[:-1] + [(8, "a b c d e")] * 30
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [-1, 1, 4, 6, 7, 8, 8, 10, None]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        expected_ids
    )
    corpus.assert_conflicting_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
