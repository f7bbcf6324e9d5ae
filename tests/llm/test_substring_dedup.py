"""Check relative Lempel-Ziv deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lexiloom.llm import queries, substring_dedup
from lexiloom.llm.substring_dedup import remove_repeated_substrings
from tests.llm import corpus
from tests.llm.corpus import documents, prose, split_words


def assert_matches_reference(spark, rows, window):
    texts = [
        (float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in texts:
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    expected = Counter()
    for (doc_id, _), (rank, words) in zip(rows, texts):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i for i in starts if min_rank[tuple(words[i : i + window])] < rank
        ]
        removed = frozenset(
            i + offset for i in duplicate_starts for offset in range(window)
        )
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[doc_id, remaining_words, len(words), len(removed), removed] += 1

    actual = Counter()
    for row in remove_repeated_substrings(documents(spark, rows), window).collect():
        removed = frozenset(
            i for start, n in row.removed_spans for i in range(start, start + n)
        )
        actual[
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            row.n_removed,
            removed,
        ] += 1
    assert actual == expected and any(key[3] for key in actual)


def make_overlapping_texts(rng, num_texts):
    """Yield ``(doc_id, text)`` rows built from overlapping slices of a few source texts."""
    sources = [prose(rng, 120, "abc").split() for _ in range(4)]
    for _ in range(num_texts):
        slices = [
            rng.choice(sources)[rng.randrange(100) :][: rng.randint(1, 30)]
            for _ in range(5)
        ]
        yield rng.randrange(-20, 200), "".join(
            w + rng.choice(" \n\t") for w in sum(slices, [])
        )


@pytest.mark.parametrize("window", [1, 4, 13, 28])
def test_overlapping_texts_match_reference(spark, window):
    assert_matches_reference(
        spark, list(make_overlapping_texts(random.Random(window), 150)), window
    )


def test_two_word_vocabulary_matches_reference(spark):
    rng = random.Random(1)
    assert_matches_reference(
        spark, [(n, " ".join(rng.choices("ab", k=60))) for n in range(100)], 13
    )


def test_window_spanning_two_factors_is_checked(spark):
    assert_matches_reference(
        spark, [(1, "a b c d"), (2, "c d e"), (3, "a b c d e f")], 3
    )


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(2)
    shared = prose(rng, 20)
    long_text = prose(rng, 250_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, shared),
        (None, None),
        (4, f"{shared} {shared}"),
    ]
    rows += [
        (4, shared),
        (5, shared),
        (5, shared),
        (5, f"x {shared} y"),
        (6, shared.upper()),
    ]
    rows += [
        (7, "was " * 500),
        (8, "was " * 14),
        (9, long_text),
        (10, f"new {long_text} end"),
    ]
    assert_matches_reference(spark, rows, 13)


def test_hot_key_splitting_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SAMPLE_FRACTION", 1.0)
    rng = random.Random(3)
    common_phrase = "as it was in the days of old"
    rows = [(n, f"{prose(rng, 9)} {common_phrase} {prose(rng, 9)}") for n in range(300)]
    docs = documents(spark, rows)
    assert len(substring_dedup._Router(13).without_crowds(docs).crowded) > 0
    assert_matches_reference(
        spark, rows + [(500 + n, text) for n, text in rows[:20]], 13
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "b c d"), (2, " a\n\nb c\td  b c d e\n"), (3, None)]
    docs = documents(spark, rows).withColumn("n_chars", lit(0))
    result = remove_repeated_substrings(corpus.with_conflicting_columns(docs), 3)
    corpus.assert_conflicting_columns_preserved(result)
    expected = [(1, "b c d", 5), (2, " a\n\nb c\td  e\n", 13), (3, None, None)]
    assert corpus.collect_multiset(
        result.select("doc_id", "text", "n_chars")
    ) == Counter(expected)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.deduplicated_substrings(spark, small_dir)
    corpus.assert_matches_sql(result, small_dir, queries.DEDUPLICATED_SUBSTRINGS_SQL)
