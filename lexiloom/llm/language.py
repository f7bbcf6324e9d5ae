"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random sign vector. An n-gram *binds* its letters: each vector is rotated
by its position, and the results are multiplied. A text's profile *bundles* (sums) its n-grams, and
a language's prototype bundles the profiles of its training examples. Texts are assigned to the
prototype with the highest cosine similarity. Model size is independent of vocabulary and script.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, posexplode, when, xxhash64

from lexiloom.execution.literals import literal_table
from lexiloom.execution.partitions import shuffle_partitions
from lexiloom.functions.columns import deterministic_uniform
from lexiloom.llm.arrays import NormalizedTexts, dense_ids, run_indices, text_slices
from lexiloom.llm.documents import in_place

UNDETERMINED = "und"
# Prototypes are sent to every executor: 32 MB at this limit with the default dimensions.
MAX_LANGUAGES = 2000

_SLICE_BYTES = 1 << 18
_SLICE_TEXTS = 128
_TILE_SIZE = 256
# Sum normalized profiles as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 20
_GRAM_BASE = np.int64(0x200003)


@dataclass(frozen=True)
class ProfileSpace:
    """Random vector space used to encode texts. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 8 or not 0 < self.ngram <= self.dimensions // 8:
            raise ValueError(
                "dimensions must be a multiple of 8, and at least 8 times ngram"
            )

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length profile for each text, or a zero vector if it has no n-grams."""
        normalized = NormalizedTexts(texts, _is_letter_or_mark)
        codes = normalized.codes
        text_indices = run_indices(np.diff(normalized.bounds))
        bundles = np.zeros((len(texts), self.dimensions))
        for start in range(0, len(codes) - self.ngram + 1, _SLICE_BYTES):
            chunk = slice(start, start + _SLICE_BYTES + self.ngram - 1)
            ngrams, counts = self._count_grams(
                codes[chunk], text_indices[chunk], len(texts)
            )
            bundles += self._bundle(ngrams, counts)
        return _normalize_rows(bundles)

    def letter_vector(self, code_point: int) -> np.ndarray:
        """Return a letter's sign vector as packed bits, where a set bit represents -1."""
        hasher = hashlib.shake_128(f"{self.seed}:{code_point}".encode())
        return np.frombuffer(hasher.digest(self.dimensions // 8), np.uint8)

    def _count_grams(self, codes: np.ndarray, text_indices: np.ndarray, num_texts: int):
        """Return the distinct n-grams as rows of code points, and their counts per text."""
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.ngram)
        keys = np.zeros(len(windows), np.int64)
        for letters in windows.T:
            keys = keys * _GRAM_BASE + letters
        ids, num_distinct = dense_ids(keys)
        window_indices = np.empty(num_distinct, np.int64)
        window_indices[ids] = np.arange(len(ids))
        start_rows = text_indices[: len(ids)]
        end_rows = text_indices[self.ngram - 1 :]
        counts = np.bincount(
            (start_rows * num_distinct + ids)[start_rows == end_rows],
            minlength=num_texts * num_distinct,
        )
        return windows[window_indices], counts.reshape(num_texts, num_distinct).astype(
            np.float32
        )

    def _bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        vectors = np.stack([self.letter_vector(code) for code in alphabet])
        # With bit-packed signs, multiplication is XOR, and rolling the bytes is a permutation.
        ngram_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position, column in enumerate(letter_ids.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(vectors, position, axis=1)[column]
        negative_counts = np.zeros((len(counts), self.dimensions), np.float32)
        for start in range(0, len(ngrams), _TILE_SIZE):
            tile = slice(start, start + _TILE_SIZE)
            negative_counts += counts[:, tile] @ np.unpackbits(
                ngram_vectors[tile], axis=1
            ).astype(np.float32)
        return counts.sum(axis=1, keepdims=True) - 2 * negative_counts


@dataclass(frozen=True)
class Prototypes:
    """Fitted language labels, sorted by code point, with a unit prototype vector for each."""

    space: ProfileSpace
    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(
    labelled_df: DataFrame,
    space: ProfileSpace = ProfileSpace(),
    max_examples: int | None = 10_000,
) -> Prototypes:
    """Fit one prototype per language by summing the profiles of ``(text, lang)`` rows.

    Rows with a null ``lang`` or no letters are ignored. Texts are deduplicated per language and
    weighted equally regardless of length. Languages with more than ``max_examples`` distinct texts
    are downsampled by text hash to about that many; ``None`` disables sampling.
    """
    examples_df = labelled_df.select("lang", "text").filter(col("lang").isNotNull())
    hashes_df = (
        examples_df.filter(_has_letter()).select("lang", xxhash64("text")).distinct()
    )
    lang_counts = hashes_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [
        (lang, (max_examples or num_texts) / num_texts)
        for lang, num_texts in lang_counts
    ]
    fractions = literal_table(
        labelled_df.sparkSession, fractions, "lang string, share double"
    )
    sampled_df = (
        examples_df.join(broadcast(fractions), "lang")
        .filter(
            (deterministic_uniform(space.seed, "text") < col("share")) & _has_letter()
        )
        .select("lang", "text")
        .distinct()
        .repartition(shuffle_partitions(labelled_df), xxhash64("text"))
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
        for batch in batches:
            for chunk in text_slices(batch["text"], _SLICE_BYTES, _SLICE_TEXTS):
                profiles = np.rint(
                    space.profiles(batch["text"][chunk]) * _FIXED_POINT_SCALE
                ).astype(np.int64)
                for lang, profile in zip(batch["lang"][chunk].to_pylist(), profiles):
                    sums[lang] += profile
        if sums:
            yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})

    totals = (
        sampled_df.mapInArrow(sum_profiles, "lang string, sums array<bigint>")
        .select("lang", posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    vectors = totals["total"].to_numpy().astype(float).reshape(-1, space.dimensions)
    return Prototypes(
        space, tuple(totals["lang"].unique().to_pylist()), _normalize_rows(vectors)
    )


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), based only on ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in code point order. Rows are scored
    independently with no shuffle, so IDs may be null or duplicated. Texts are never truncated,
    other columns are preserved, and empty input produces empty output.
    """
    prediction = _predict_language(when(_has_letter(), col("text")), prototypes)
    scored_df = docs.withColumn("lang_pred", prediction)
    return scored_df.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def keep_known_languages(
    docs: DataFrame, prototypes: Prototypes, min_score: float | None = None
) -> DataFrame:
    """Drop documents that have no letters or score below ``min_score`` for every language.

    The default threshold is three standard deviations above the expected cosine similarity of
    unrelated vectors. If the model has no languages, only documents without letters are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not prototypes.languages:
        return docs_with_letters
    if min_score is None:
        min_score = 3 / prototypes.space.dimensions**0.5
    return docs_with_letters.filter(
        _predict_language(col("text"), prototypes)["score"] >= min_score
    )


def _predict_language(text: Column, prototypes: Prototypes) -> Column:
    labels = pa.array([UNDETERMINED, *prototypes.languages])

    @in_place
    @arrow_udf("lang_pred string, score double")
    def find_nearest_prototype(texts: pa.Array) -> pa.Array:
        label_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        for chunk in (
            text_slices(texts, _SLICE_BYTES, _SLICE_TEXTS)
            if prototypes.languages
            else ()
        ):
            similarities = np.round(
                prototypes.space.profiles(texts[chunk]) @ prototypes.vectors.T, 12
            )
            label_ids[chunk], scores[chunk] = similarities.argmax(
                axis=1
            ) + 1, similarities.max(axis=1)
        label_ids[texts.is_null().to_numpy(zero_copy_only=False)] = 0
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores.clip(0, 1))],
            ["lang_pred", "score"],
        )

    return find_nearest_prototype(text)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
