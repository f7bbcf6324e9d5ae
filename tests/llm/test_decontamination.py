"""Test pigeonhole matching against a reference dynamic-programming edit distance."""

import random
import re

import numpy as np
import pytest

from lexiloom.llm import queries
from lexiloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import corpus
from tests.llm.corpus import documents, prose

ITEMS_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "Which river flows through the old town of Élmora, and where does it end?"


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(pattern, text):
    code_points = np.array([ord(c) for c in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(rng, text, num_edits):
    """Perturb synthetic text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rate, block_chars", [(0, 10**6), (0.1, 10**6), (0.25, 10**6), (0.1, 400)]
)
def test_edited_items_match_brute_force(spark, rate, block_chars):
    rng = random.Random(1)
    items = [(n, prose(rng, rng.randint(6, 40), "abcd")) for n in range(10)]
    rows = []
    for doc_id in range(120):
        item = rng.choice(items)[1]
        leak = apply_random_edits(
            rng, item, rng.randint(0, int(1.6 * rate * len(item)) + 1)
        )
        rows.append(
            (
                doc_id,
                f"{prose(rng, doc_id % 30, 'abcd')} {leak} {prose(rng, doc_id % 4)}",
            )
        )
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in rows
        for item_id, item in items
        if (distance := min_edit_distance(item, f" {normalise_text(text)} "))
        <= int(rate * len(item))
    }
    benchmark = documents(spark, items, ITEMS_SCHEMA)
    result = find_contamination(
        documents(spark, rows), benchmark, rate, block_chars=block_chars
    )
    matches = [(row, match) for row in result.collect() for match in row.matches]
    assert {
        (row.doc_id, match.item_id, match.distance) for row, match in matches
    } == expected
    assert 20 < len(expected) == len(matches) < 120
    for row, match in matches:
        passage = normalise_text(row.text[match.start : match.start + match.length])
        assert (
            min_edit_distance(items[match.item_id][1], f" {passage} ") == match.distance
        )


def test_handles_edge_case_rows_and_items(spark):
    long_text = prose(random.Random(2), 300_000)
    noisy_question = "» " + QUESTION.upper().replace(" ", "!!\n")
    midpoint = len(QUESTION) // 2
    rows = [
        (1, None),
        (2, ""),
        (None, noisy_question),
        (3, QUESTION),
        (3, QUESTION),
        (3, "yes"),
    ]
    rows += [
        (4, f"{long_text} {QUESTION}"),
        (5, QUESTION[:midpoint]),
        (6, QUESTION[midpoint:]),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (7, QUESTION),
        (7, QUESTION),
        (None, QUESTION),
    ]
    docs = documents(spark, rows, partitions=1)
    actual = find_contamination(docs, documents(spark, items, ITEMS_SCHEMA)).collect()
    expected_spans = {
        noisy_question: (2, len(noisy_question) - 3),
        QUESTION: (0, 71),
        rows[6][1]: (len(long_text) + 1, 71),
    }
    assert len(actual) == len(rows)
    for row in actual:
        span = expected_spans.get(row.text)
        assert row.matches == ([(0, None, *span), (0, 7, *span)] if span else [])


@pytest.mark.parametrize("block_chars", [10**6, 50])
def test_drops_contaminated_rows_and_preserves_columns(spark, block_chars):
    rows = [(1, QUESTION, "x"), (1, "clean", "x"), (None, None, "x")]
    docs = documents(spark, rows, "doc_id long, text string, matches string")
    docs = corpus.with_conflicting_columns(docs)
    items = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    clean_docs = drop_contaminated(docs, items, block_chars=block_chars)
    corpus.assert_conflicting_columns_preserved(clean_docs)
    assert set(
        corpus.collect_multiset(clean_docs.select("doc_id", "text", "matches"))
    ) == set(rows[1:])


@pytest.mark.parametrize("block_chars", [10**6, 25])
def test_short_items_require_exact_match_and_skipped_items_are_counted(
    spark, block_chars
):
    # Synthetic questions and answers; document 3 contains a deliberate misspelling.
    items = [
        (1, "哪条河流经古城？"),
        (2, "Who built Élmora?"),
        (3, "yes"),
        (4, "1, 2, 3"),
    ]
    rows = [
        (1, "请问哪条河流经古城呢"),
        (2, "So WHO built Élmora"),
        (3, "Who built Élmira?"),
    ]
    docs = documents(spark, [*rows, (4, "yes: 1, 2, 3")])
    with pytest.warns(UserWarning, match="skipped 2 item"):
        result = find_contamination(
            docs, documents(spark, items, ITEMS_SCHEMA), block_chars=block_chars
        )
    expected = {1: [(0, 1, 2, 7)], 2: [(0, 2, 3, 16)], 3: [], 4: []}
    assert {row.doc_id: row.matches for row in result.collect()} == expected


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert find_contamination(docs, items.limit(0)).first().matches == []
    assert find_contamination(docs.limit(0), items).collect() == []


def test_query_finds_exact_matches_without_false_positives(spark, small_dir):
    items = {
        n: normalise_text(text)
        for n, text in corpus.read_stored_rows(small_dir, "benchmark", "*")
    }
    texts = {
        doc_id: normalise_text(text)
        for doc_id, text in corpus.read_stored_rows(small_dir)
    }
    exact_matches = {
        (d, n) for d, text in texts.items() for n, item in items.items() if item in text
    }
    rows = queries.benchmark_leaks(spark, small_dir).collect()
    actual = {(row.doc_id, match.item_id) for row in rows for match in row.matches}
    assert len(rows) == len(texts) and all(
        row.contaminated == bool(row.matches) for row in rows
    )
    assert exact_matches and exact_matches <= actual
    assert all(
        min_edit_distance(items[n], texts[d]) <= len(items[n]) / 10 for d, n in actual
    )
