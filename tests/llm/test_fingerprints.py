"""Test feature digests against a reference implementation, and similarity under known edits."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit

from lexiloom.llm import fingerprints
from lexiloom.llm.fingerprints import (
    digest,
    fingerprint_documents,
    fit_rarity_ranks,
    digest_similarity,
)
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def byte_windows(text):
    data = (text or "").encode().ljust(32, b"\xff")
    return [data[pos : pos + 32] for pos in range(len(data) - 31)]


def entropy_class(window):
    counts = Counter(window).values()
    return 1000 - sum(round(n * math.log2(n) / 160 * 1000 * 256) for n in counts) // 256


def reference_digest(text, rarity):
    windows = byte_windows(text)
    ranks = [(rarity[entropy_class(window)], pos) for pos, window in enumerate(windows)]
    votes = Counter(
        min(ranks[max(pos, 0) : pos + 32])[1] for pos in range(-31, len(ranks))
    )
    features = list(
        dict.fromkeys(windows[pos] for pos in sorted(votes) if votes[pos] >= 8)
    )
    bits = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for i, feature in enumerate(features):
        for shift in range(0, 55, 11):
            bits[i // 160, (xxhash.xxh64_intdigest(feature) >> shift) % 2048] = True
    return np.packbits(bits).tobytes()


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    texts = [None, "", "a", "é" * 16, "x" * 33, "ab " * 400, prose(rng, 30_000)]
    return [
        (None, text)
        for text in texts + [prose(rng, n) for n in range(1, 200, 9)] + texts[:4]
    ]


@pytest.fixture(scope="module")
def rarity(spark, odd_rows):
    return fit_rarity_ranks(documents(spark, odd_rows))


def test_rarity_counts_every_window(odd_rows, rarity):
    counts = Counter(
        entropy_class(window) for _, text in odd_rows for window in byte_windows(text)
    )
    assert list(np.argsort(rarity)) == sorted(
        range(1001), key=lambda c: (counts[c], -c)
    )


def test_edge_case_digests_match_reference(spark, odd_rows, rarity):
    result = fingerprint_documents(
        corpus.with_conflicting_columns(documents(spark, odd_rows))
    )
    corpus.assert_conflicting_columns_preserved(result)
    rows = result.collect()
    assert len(rows) == len(odd_rows)
    assert all(row.fingerprint == reference_digest(row.text, rarity) for row in rows)


def test_features_are_independent_of_segment_size(monkeypatch, odd_rows, rarity):
    buffer = fingerprints._TextBuffer(pa.array([text for _, text in odd_rows]))
    ranks = np.append(rarity, 1001)
    expected = np.concatenate(list(buffer.features(ranks)))
    monkeypatch.setattr(fingerprints, "_SEGMENT", 101)
    assert np.array_equal(np.concatenate(list(buffer.features(ranks))), expected)


@pytest.mark.parametrize("words", [200, 2000, 200_000])
def test_similarity_approximates_overlap_fraction(spark, rarity, words):
    rng = random.Random(words)
    text, other = prose(rng, words), prose(rng, words)
    rows = [
        (
            overlap,
            text,
            text[: int(overlap * len(text))] + other[: int((1 - overlap) * len(text))],
        )
        for overlap in (0.0, 0.25, 0.5, 0.9, 1.0)
    ]
    pairs = documents(spark, rows, "share double, a string, b string")
    digests = pairs.select(
        "share", digest("a", rarity).alias("a"), digest("b", rarity).alias("b")
    )
    similarities = digests.select(
        "share", digest_similarity("a", "b"), digest_similarity("b", "a")
    )
    for overlap, sim_ab, sim_ba in similarities.collect():
        assert (
            sim_ab
            == pytest.approx(sim_ba)
            == pytest.approx(overlap, abs=0.15 if overlap % 1 else 0.01)
        )


def test_similarity_is_high_for_reordered_passages_and_null_for_null_digest(
    spark, rarity
):
    first, second = (prose(random.Random(seed), 250) for seed in (1, 2))
    pair = documents(
        spark, [(f"{first} {second}", f"{second} {first}")], "a string, b string"
    )
    left = digest("a", rarity)
    right = digest("b", rarity)
    reordered_similarity, null_similarity = pair.select(
        digest_similarity(left, right),
        digest_similarity(left, lit(None).cast("binary")),
    ).first()
    assert reordered_similarity > 0.85 and null_similarity is None


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
