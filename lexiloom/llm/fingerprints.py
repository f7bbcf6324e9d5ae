"""Similarity digests from statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. Windows that outrank their
neighbours often enough are selected as features and inserted into a chain of Bloom filters.
Selection depends only on nearby bytes, so a passage yields the same features at any position.
Similarity is the bit overlap between two digests' filters beyond that expected by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lexiloom.llm.arrays import (
    to_arrow_strings,
    run_offsets,
    concat_ranges,
    find_runs,
    sliding_min,
    span_hashes,
    encode_texts,
    text_slices,
)

FEATURE_BYTES = 32
# A feature must rank best in at least MIN_VOTES spans of NEIGHBOURHOOD consecutive windows.
NEIGHBOURHOOD = 32
MIN_VOTES = 8
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
# An overlap is significant if it is this many standard deviations above the expected overlap.
SIGNIFICANCE_THRESHOLD = 4

_PADDING_BYTE = b"\xff"
_SEGMENT = 1 << 16
_POSITION_BITS = 17
_COMPARISON_BATCH_SIZE = 1 << 14
# Reduction in a window's entropy from a byte occurring 0, 1, ... times, in 256ths of a class.
_COUNTS = np.arange(FEATURE_BYTES + 1)
_REDUNDANCY = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_REDUNDANCY_DELTAS = np.diff(
    np.rint(_REDUNDANCY / _REDUNDANCY[-1] * (ENTROPY_CLASSES - 1) * 256)
).astype("i4")


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by their frequency across all windows in the corpus, with 0 the rarest.

    Digests are comparable only if built with the same ranks. Ties are broken by higher entropy
    first, so empty input is ranked by entropy alone.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                buffer = _TextBuffer(batch["text"][chunk])
                for start in range(0, buffer.windows, _SEGMENT):
                    classes = buffer.entropy_classes(start, start + _SEGMENT)
                    histogram += np.bincount(classes, minlength=len(histogram))
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": histogram[:-1]}
        )

    counts_df = docs.select("text").mapInArrow(
        count_windows, "entropy bigint, windows bigint"
    )
    totals = dict(counts_df.groupBy("entropy").sum("windows").collect())
    by_rarity = sorted(
        range(ENTROPY_CLASSES), key=lambda level: (totals.get(level, 0), -level)
    )
    return np.argsort(by_rarity)


def digest(text: Column | str, rarity_ranks: np.ndarray) -> Column:
    """Return the full text's Bloom filter chain as binary, about 256 bytes per 4 kB of text.

    Identical texts have identical digests, and null is treated as empty. A text shorter than one
    window is a single feature, so it matches only itself. Duplicate features are inserted once.
    """
    ranks = np.append(rarity_ranks, ENTROPY_CLASSES).astype(np.int32)

    @arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        chains = [
            _build_filter_chains(_TextBuffer(texts[chunk]), ranks)
            for chunk in text_slices(texts)
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *chains])

    return compute_digests(text)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate the fraction of content two digests share, from 0 (unrelated) to 1 (identical).

    Each filter is scored against its best match in the other chain. A null digest returns null.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_chain_overlap(a, b) if a and b else None for a, b in pairs], pa.float64()
        )

    return compare(first, second)


def fingerprint_documents(
    docs: DataFrame, rarity_ranks: np.ndarray | None = None
) -> DataFrame:
    """Add each row's ``digest`` as ``fingerprint``, fitting the ranks on ``docs`` by default.

    IDs are not read, so they may be null or duplicated, and no text is shuffled. Null text is
    treated as empty, and digest size grows with text length. Rank ties go to the earliest window.
    Other columns are preserved, and empty input produces empty output.
    """
    ranks = fit_rarity_ranks(docs) if rarity_ranks is None else rarity_ranks
    return docs.withColumn("fingerprint", digest("text", ranks))


class _TextBuffer:
    """Concatenated texts, padded so that no neighbourhood contains windows from two texts."""

    def __init__(self, texts: pa.Array):
        padded = [
            text.ljust(FEATURE_BYTES, _PADDING_BYTE) for text in encode_texts(texts)
        ]
        separator = _PADDING_BYTE * NEIGHBOURHOOD
        self.data = separator.join([b"", *padded, b""])
        self.windows = len(self.data) - FEATURE_BYTES + 1
        self.starts = run_offsets(
            np.fromiter(map(len, padded), np.int64) + len(separator)
        ) + len(separator)
        margin = len(separator) + FEATURE_BYTES - 1
        self._outside = np.zeros(len(self.data), bool)
        self._outside[
            concat_ranges(self.starts - margin, np.full(len(self.starts), margin))
        ] = True

    def entropy_classes(self, start: int, stop: int) -> np.ndarray:
        """Return the entropy class of each window starting in ``[start, stop)``.

        Windows not fully inside a text get the sentinel class ``ENTROPY_CLASSES``.
        """
        data = np.frombuffer(self.data, np.uint8)[start : stop + FEATURE_BYTES - 1]
        # Update entropy incrementally from the in-window counts of the incoming and outgoing bytes.
        counts_before, counts_after = np.zeros((2, len(data)), np.uint8)
        for lag in range(1, FEATURE_BYTES):
            is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
            counts_before[lag:] += is_equal
            counts_after[:-lag] += is_equal
        deltas = _REDUNDANCY_DELTAS.take(counts_before)
        deltas[FEATURE_BYTES:] -= _REDUNDANCY_DELTAS.take(counts_after[:-FEATURE_BYTES])
        redundancy = np.cumsum(deltas, dtype=np.int32)[FEATURE_BYTES - 1 :] >> 8
        classes = ENTROPY_CLASSES - 1 - redundancy
        classes[self._outside[start : start + len(classes)]] = ENTROPY_CLASSES
        return classes

    def features(self, ranks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted start offsets of windows that rank best in enough neighbourhoods."""
        for segment_start in range(0, self.windows, _SEGMENT):
            start = max(segment_start - NEIGHBOURHOOD, 0)
            window_ranks = ranks.take(
                self.entropy_classes(start, segment_start + _SEGMENT + NEIGHBOURHOOD)
            )
            sort_keys = (window_ranks << _POSITION_BITS) | np.arange(
                len(window_ranks), dtype=np.int32
            )
            min_keys = sliding_min(sort_keys, NEIGHBOURHOOD)
            run_starts, votes = find_runs(min_keys)
            selected_keys = min_keys[run_starts[votes >= MIN_VOTES]].astype(np.int64)
            offsets = (selected_keys & ((1 << _POSITION_BITS) - 1)) + start
            yield offsets[
                (offsets >= segment_start)
                & (offsets < segment_start + _SEGMENT)
                & ~self._outside[offsets]
            ]


def _build_filter_chains(buffer: _TextBuffer, ranks: np.ndarray) -> pa.Array:
    offsets = np.concatenate(list(buffer.features(ranks)))
    hashes = span_hashes(buffer.data, offsets, offsets + FEATURE_BYTES).view(np.int64)
    text_indices = np.searchsorted(buffer.starts, offsets, "right") - 1
    unique_indices = np.sort(np.unique(hashes + text_indices, return_index=True)[1])
    hashes = hashes[unique_indices]
    text_indices = text_indices[unique_indices]

    feature_counts = np.bincount(text_indices, minlength=len(buffer.starts) - 1)
    chain_offsets = run_offsets(-(-feature_counts // FILTER_FEATURES))
    filter_indices = (
        chain_offsets[text_indices]
        + concat_ranges(0, feature_counts) // FILTER_FEATURES
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return to_arrow_strings(
        np.packbits(bits), chain_offsets * (FILTER_BITS // 8), pa.binary()
    )


def _chain_overlap(first: bytes, second: bytes) -> float:
    """Return the chance-corrected fraction of set bits shared with each filter's best match."""
    if first == second:
        return 1.0
    left, right = (
        np.frombuffer(x, (np.uint64, FILTER_BITS // 64)) for x in (first, second)
    )
    left_bits, right_bits = (
        np.bitwise_count(x).sum(axis=1, dtype=float) for x in (left, right)
    )
    left_shared = 0.0
    right_shared = np.zeros(len(right))
    step = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        filters = left[start : start + step, None]
        bits = left_bits[start : start + step, None]
        expected_overlap = bits * right_bits / FILTER_BITS
        max_overlap = np.minimum(bits, right_bits)
        excess = np.bitwise_count(filters & right).sum(axis=2) - expected_overlap
        is_significant = excess > SIGNIFICANCE_THRESHOLD * np.sqrt(expected_overlap) + 1
        shared = (
            is_significant * excess / (max_overlap - expected_overlap) * max_overlap
        )
        left_shared += shared.max(axis=1).sum()
        right_shared = np.maximum(right_shared, shared.max(axis=0))
    return min(
        1.0, (left_shared + right_shared.sum()) / (left_bits.sum() + right_bits.sum())
    )
