"""NumPy utilities for processing Arrow text batches on executors.

Tasks process each batch in slices, so peak memory scales with the longest single text.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SLICE_BYTES = 1 << 20
SPACE = 32


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, cutoff, "right")))
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Slice a batch within ``max_bytes`` and ``max_rows``; an oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_size(np.maximum(sizes, max_bytes // max_rows), max_bytes)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all starts and counts."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def interval_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def dense_ids(values: np.ndarray | pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode values and return their zero-based ids and the distinct count."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def span_hashes(
    data: bytes, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each ``data[start:stop]``."""
    spans = map(data.__getitem__, map(slice, starts.data, stops.data))
    return np.fromiter(
        map(xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers, as one step of a hash."""
    product = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (product ^ (product >> 32)).view(np.int64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    hashes = np.ones(max(len(values) - width + 1, 0), np.int64)
    for offset in range(width):
        hashes = mix_bits(hashes + values[offset : offset + len(hashes)])
    return hashes


def to_arrow_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and its value ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the whole batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``bounds[t]``. ``offsets`` holds the byte
    offset of each word within its text.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        if lower_ascii:
            texts = pc.ascii_lower(texts)
        padded = pc.binary_join_element_wise(texts, "", " ")
        self._text_starts = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, self._text_starts[-1])
        is_space = (data == SPACE) | ((data >= 9) & (data <= 13))
        follows_space = np.roll(is_space, 1)
        self._word_starts = np.flatnonzero(follows_space & ~is_space)
        self.bounds = np.searchsorted(self._word_starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        # Collapse whitespace to one space after each word, so a phrase is a contiguous slice.
        self._spaced = np.maximum(data, is_space * np.uint8(SPACE))[
            ~(is_space & follows_space)
        ]
        self._starts = np.concatenate([[0], np.flatnonzero(self._spaced == SPACE) + 1])

    @property
    def offsets(self) -> np.ndarray:
        """The byte offset of each word within its text."""
        return self._word_starts - np.repeat(self._text_starts[:-1], self.counts)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words, so two share an id if and only if they are equal."""
        return dense_ids(to_arrow_strings(self._spaced, self._starts))[0]

    def sketches(self) -> np.ndarray:
        """Hash each word from its length, prefix and suffix. Hashes are stable across batches."""
        lengths = np.diff(self._starts)
        padded = np.append(self._spaced, np.zeros(8, np.uint8))
        int64_windows = np.ndarray(len(self._spaced), np.int64, padded, strides=1)
        prefixes = int64_windows[self._starts[:-1]] << 8 * np.maximum(8 - lengths, 0)
        suffixes = int64_windows[np.maximum(self._starts[1:] - 8, 0)] * (lengths > 8)
        return mix_bits(mix_bits(prefixes) + suffixes) + lengths

    def hashes(
        self, first_word: np.ndarray, length: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Hash the space-joined phrase of ``length`` words at each ``first_word`` index."""
        stops = self._starts[first_word + length] - 1
        return span_hashes(
            self._spaced.tobytes(), self._starts[first_word], stops, seed
        )

    def phrases(self, first_word: np.ndarray, length: np.ndarray) -> pa.Array:
        """Return the space-joined phrase of ``length`` words at each ``first_word`` index."""
        starts = self._starts[first_word]
        stops = self._starts[first_word + length] - 1
        spans = map(
            self._spaced.tobytes().__getitem__, map(slice, starts.data, stops.data)
        )
        return pa.array(list(spans), pa.binary()).view(pa.string())


class NormalizedTexts:
    """A batch of texts as lowercase code points, with a single space around each word.

    Each run of characters that fail ``is_word_char`` collapses to one space. Text ``t`` is stored
    in ``codes[bounds[t]:bounds[t + 1]]``.
    """

    def __init__(self, texts: pa.Array, is_word_char: Callable[[str], bool]):
        padded = [f" {text.decode(errors='replace')} " for text in encode_texts(texts)]
        self._starts = run_offsets(np.fromiter(map(len, padded), np.int64))
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
        code_counts = np.bincount(codes)
        translation_table = np.full(len(code_counts), SPACE, np.int32)
        for char in filter(is_word_char, map(chr, np.flatnonzero(code_counts))):
            # Case folding must preserve length, so U+00DF (sharp s) is not folded to "ss".
            translation_table[ord(char)] = ord(
                min(char.casefold(), char.lower(), key=len)[0]
            )
        codes = translation_table[codes]
        is_space = codes == SPACE
        self._kept = ~(is_space & np.roll(is_space, 1))
        self._kept[self._starts[:-1]] = True
        self.codes = codes[self._kept]
        self.bounds = self._starts - np.searchsorted(
            np.flatnonzero(~self._kept), self._starts
        )

    def origins(self, text_index: int, positions: list[int]) -> list[int]:
        """Map positions in ``codes`` back to character offsets in the original text."""
        retained_offsets = np.flatnonzero(
            self._kept[self._starts[text_index] : self._starts[text_index + 1]]
        )
        return (
            retained_offsets[np.subtract(positions, self.bounds[text_index])] - 1
        ).tolist()
