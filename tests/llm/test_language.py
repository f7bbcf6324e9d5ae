"""Test hyperdimensional profiles against their definition, and accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexiloom.llm import language, queries
from lexiloom.llm.language import ProfileSpace
from tests.llm import corpus
from tests.llm.corpus import documents, prose

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with different alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aourstn", "cc": "джзиклы", "dd": "山川日月火水木"}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    return rows + [(None, None, "ee"), (1, "123", "ff"), (2, "unlabelled", None)]


@pytest.fixture(scope="module")
def prototypes(spark, examples):
    return language.fit_prototypes(documents(spark, examples, LABELLED_SCHEMA))


@pytest.mark.parametrize("ngram", [1, 3, 5])
def test_profiles_are_sums_of_bound_letter_vectors(ngram):
    space = ProfileSpace(256, ngram)
    texts = {
        "Abba, 12 Été!": " abba été ",
        None: " ",
        "x": " x ",
        "no " * 9: " no" * 9 + " ",
    }
    for profile, letters in zip(space.profiles(pa.array(texts.keys())), texts.values()):
        signs = [
            1.0 - 2 * np.unpackbits(space.letter_vector(ord(letter)))
            for letter in letters
        ]
        bundle = np.zeros(256)
        for pos in range(len(letters) - ngram + 1):
            bundle += np.prod(
                [np.roll(signs[pos + k], 8 * k) for k in range(ngram)], axis=0
            )
        assert profile == pytest.approx(bundle / max(np.linalg.norm(bundle), 1))


def test_handles_edge_case_rows(spark, prototypes):
    rng = random.Random(2)
    # The short prefix is in a different language from the rest of the document.
    long_text = prose(rng, 2000, ALPHABETS["aa"]) + prose(rng, 200_000, ALPHABETS["cc"])
    expected = {None: "und", "": "und", "12 + 3?": "und", "́": "und", long_text: "cc"}
    expected |= {
        prose(rng, 12, letters).upper(): lang for lang, letters in ALPHABETS.items()
    }
    docs = corpus.with_conflicting_columns(
        documents(spark, [(None, text) for text in expected] * 2)
    )
    result = language.identify_language(docs, prototypes)
    corpus.assert_conflicting_columns_preserved(result)
    assert prototypes.languages == tuple(ALPHABETS) and result.count() == 2 * len(
        expected
    )
    for row in result.collect():
        assert row.lang_pred == expected[row.text]
        assert 0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")


def test_prototypes_are_invariant_to_duplicates_and_partitioning(
    spark, examples, prototypes
):
    train_df = documents(
        spark, examples + examples[:1] * 100, LABELLED_SCHEMA, partitions=7
    )
    assert np.array_equal(language.fit_prototypes(train_df).vectors, prototypes.vectors)


def test_duplicates_and_non_alphabetic_texts_do_not_shrink_sample(
    spark, examples, prototypes
):
    noise_rows = examples[:1] * 3000 + [(n, str(n), "bb") for n in range(3000)]
    train_df = documents(spark, examples + noise_rows, LABELLED_SCHEMA)
    fitted = language.fit_prototypes(train_df, max_examples=30)
    assert fitted.languages == prototypes.languages
    assert np.array_equal(fitted.vectors, prototypes.vectors)


def test_max_examples_yields_similar_prototypes(spark, examples, prototypes):
    sampled = language.fit_prototypes(
        documents(spark, examples, LABELLED_SCHEMA), max_examples=10
    )
    cosines = (sampled.vectors * prototypes.vectors).sum(axis=1)
    assert all(0.9 < cosine < 0.999 for cosine in cosines)


def test_rejects_unknown_scripts_and_non_alphabetic_texts(spark, prototypes):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, 20, ALPHABETS["bb"])),
        (2, prose(rng, 99, "αβγδε")),
        (3, "7"),
        (4, None),
    ]
    result = language.keep_known_languages(documents(spark, rows), prototypes)
    assert result.collect() == rows[:1]


def test_empty_training_set(spark):
    empty_model = language.fit_prototypes(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "7")])
    assert set(
        corpus.collect_multiset(
            language.identify_language(docs, empty_model).drop(*docs.columns)
        )
    ) == {("und", 0)}
    assert language.keep_known_languages(docs, empty_model).collect() == [(1, "words")]
    assert language.identify_language(docs.limit(0), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    true_labels = dict(corpus.read_stored_rows(small_dir, columns="doc_id, lang"))
    rows = queries.predicted_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) > 0.95
