"""Detect benchmark contamination in a corpus using approximate string matching.

An item that may differ by ``k`` edits is split into ``k + 1`` pieces, so any match contains at
least one piece exactly. An Aho-Corasick automaton finds the pieces, and Myers' bit-parallel edit
distance (1999) verifies each hit in two stages: first the adjacent pieces, vectorized across hits
(Navarro and Baeza-Yates, 1999), then the whole item. No match within ``k`` edits is missed.
"""

import math
import re
import warnings
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    size,
    sort_array,
    struct,
)

from lexiloom.execution.joins import lookup
from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import total
from lexiloom.llm.arrays import (
    NormalizedTexts,
    run_offsets,
    concat_ranges,
    slice_by_size,
    text_slices,
)
from lexiloom.llm.documents import document_key, in_place, pack_rows, unpack_rows

_MATCH_FIELDS = ("distance", "item_id", "start", "length")
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)
_WORD_BITS = 64
# The prefilter compares code points modulo this value. Collisions can only add false positives.
_CHARACTER_CLASSES = 127
_HIT_BATCH_SIZE = 1 << 13
# Spaces do not reliably delimit East and South-East Asian words, so two characters count as a word.
_DENSE_SCRIPT_RANGES = r"\u0e00-\u109f\u1780-\u17ff\u3005-\u9fff\uac00-\ufaff\uff66-\uffdc\U00020000-\U0003ffff"
_WORD_PATTERN = re.compile(
    rf"[{_DENSE_SCRIPT_RANGES}]{{1,2}}|\d{{1,4}}|[^ \d{_DENSE_SCRIPT_RANGES}]+"
)
# Shorter items, such as "yes", "New York" or "1 2 3", occur in unrelated texts by chance.
_MIN_DISTINCTIVE_WORDS = 3
_MIN_DISTINCTIVE_BYTES = 10


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Add ``matches``: the ``(item_id, text)`` items found in each text, sorted by edit distance.

    Texts and items are lowercased, and runs of non-alphanumeric characters become single spaces.
    An item matches if its character edit distance is at most ``error_rate`` times its length. Each
    match has the minimum ``distance``, the ``item_id``, and the zero-based ``start`` and
    ``length``, in code points, of the first occurrence at that distance. Items are sent to the
    executors in blocks of ``block_chars``, and each block requires one scan of the corpus.

    Items shorter than ``min_chars`` must match exactly. Those that also have fewer than three words
    or ten bytes would match by chance and are skipped, with a warning reporting the count. Two
    characters in scripts such as Chinese count as one word, as do four digits.

    Null items are ignored, and null or empty texts have no matches. IDs may be null or duplicated;
    duplicate items count once. Empty ``items`` produces no matches, and empty ``docs`` produces no
    rows. Other columns are preserved. Texts are never truncated, and the cost of verifying an item
    is quadratic in its length.
    """
    if not 0 <= error_rate < 0.5 or min_chars < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 0.5, and min_chars positive"
        )
    blocks = _item_blocks(items, block_chars)
    if len(blocks) == 1:
        matches, skipped = _search_block(blocks[0], error_rate, min_chars)
        _report_skipped(skipped)
        return docs.withColumn("matches", matches)

    def scan_corpus(block: DataFrame) -> tuple[DataFrame, int]:
        matches, skipped = _search_block(block, error_rate, min_chars)
        match = explode(matches).alias("match")
        return materialize(docs.select(document_key().alias("doc"), match)), skipped

    match_dfs, skipped = zip(*map(scan_corpus, blocks))
    _report_skipped(sum(skipped))
    matches_by_doc = reduce(DataFrame.union, match_dfs).groupBy("doc")
    matches_df = matches_by_doc.agg(sort_array(collect_set("match")).alias("matches"))
    joined_df = lookup(pack_rows(docs), matches_df, "doc", "left")
    return unpack_rows(joined_df, matches=coalesce("matches", array()))


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Return the rows with no matches. ``settings`` are passed to ``find_contamination``."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    return unpack_rows(
        find_contamination(packed_df, items, **settings).filter(size("matches") == 0)
    )


def _item_blocks(items: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split the distinct items into blocks that exceed ``block_chars`` by at most one item."""
    distinct_df = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    snapshot = Snapshot(distinct_df, chars=total(F.length("text")))
    num_blocks = math.ceil(snapshot.metrics["chars"] / block_chars)
    if num_blocks <= 1:
        return [snapshot.frame]
    offsets_df = with_prefix_sum(
        snapshot.frame, "before", F.length("text"), ["item_id", "text"]
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", floor(col("before") / block_chars))
    )
    return [
        blocks_df.filter(col("block") == n).select("item_id", "text")
        for n in range(num_blocks)
    ]


def _report_skipped(count: int) -> None:
    if count:
        warnings.warn(
            f"skipped {count} item(s) too short to tell from chance", stacklevel=3
        )


def _search_block(
    block: DataFrame, error_rate: float, min_chars: int
) -> tuple[Column, int]:
    """Return a column of matches against a block of items, and the number of skipped items."""
    items = block.toArrow()
    index = _PieceIndex(
        items["item_id"].to_pylist(), items["text"], error_rate, min_chars
    )

    @in_place
    @arrow_udf(_MATCHES_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [set() for _ in range(len(texts))]
        for chunk in text_slices(texts):
            for row, match in index.search(NormalizedTexts(texts[chunk], str.isalnum)):
                matches[chunk.start + row].add(match)
        sorted_matches = [
            sorted(row, key=lambda m: (m[0], m[1] is not None, *m[1:]))
            for row in matches
        ]
        return pa.array(
            sorted_matches,
            pa.list_(pa.struct({name: pa.int64() for name in _MATCH_FIELDS})),
        )

    return find_matches("text"), index.skipped


class _PieceIndex:
    """Search index over a block of items, with adjacent pieces grouped to fit a machine word.

    If an item matches, then some group of ``p`` pieces matches with fewer than ``p`` edits, and
    one of that group's pieces matches exactly.
    """

    def __init__(self, ids: list, texts: pa.Array, error_rate: float, min_chars: int):
        normalized = NormalizedTexts(texts, str.isalnum)
        patterns = (
            _decode_code_points(normalized.codes[a:b]).strip(" ")
            for a, b in pairwise(normalized.bounds)
        )
        self._items = [
            (
                item_id,
                pattern,
                int(error_rate * len(pattern)) if len(pattern) >= min_chars else 0,
            )
            for item_id, pattern in zip(ids, patterns)
            if len(pattern) >= min_chars or _is_distinctive(pattern)
        ]
        self.skipped = len(ids) - len(self._items)
        postings, groups = {}, []
        for item, (_, pattern, max_edits) in enumerate(self._items):
            bounds = [
                len(pattern) * piece // (max_edits + 1)
                for piece in range(max_edits + 2)
            ]
            group_size = max(1, _WORD_BITS // math.ceil(len(pattern) / (max_edits + 1)))
            for pieces in np.array_split(
                range(max_edits + 1), math.ceil((max_edits + 1) / group_size)
            ):
                start = bounds[pieces[0]]
                stop = bounds[pieces[-1] + 1]
                for piece in pieces:
                    posting = (len(groups), bounds[piece + 1] - 1 - start)
                    postings.setdefault(
                        pattern[bounds[piece] : bounds[piece + 1]], []
                    ).append(posting)
                groups.append(
                    (item, start, min(stop - start, _WORD_BITS), len(pieces) - 1)
                )

        self._groups = np.array(groups, np.int64).reshape(-1, 4)
        self._masks = np.zeros((len(groups), _CHARACTER_CLASSES), np.uint64)
        for masks, (item, start, length, _) in zip(self._masks, groups):
            for character, mask in _position_masks(
                self._items[item][1][start:][:length]
            ).items():
                masks[ord(character) % _CHARACTER_CLASSES] |= mask
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._use_bounds = run_offsets(
            np.fromiter(map(len, postings.values()), np.int64)
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, texts: NormalizedTexts) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and best match for each item found in each text."""
        joined_text = _decode_code_points(texts.codes)
        best_matches = {}
        for row, item, start, stop in self._candidate_windows(joined_text, texts):
            _, pattern, max_edits = self._items[item]
            distance, end = _find_best_match(pattern, joined_text[start:stop])
            if distance < best_matches.get((row, item), (max_edits + 1,))[0]:
                best_matches[row, item] = distance, start, start + end
        for (row, item), (distance, start, end) in best_matches.items():
            item_id, pattern, max_edits = self._items[item]
            suffix = joined_text[max(start, end - len(pattern) - max_edits) : end]
            length = _find_best_match(pattern[::-1], suffix[::-1])[1]
            first, last = texts.origins(row, [end - length, end - 1])
            first = max(first, 0)
            stop = last + (joined_text[end - 1] != " ")
            yield row, (distance, item_id, first, stop - first)

    def _candidate_windows(
        self, joined_text: str, texts: NormalizedTexts
    ) -> list[list[int]]:
        """Return candidate match windows as ``[row, item, start, stop]``, with overlaps merged."""
        alignments = set()
        for ends, groups, starts in self._hits(joined_text):
            is_candidate = self._group_matches(texts.codes, groups, starts)
            items, offsets = self._groups[groups[is_candidate], :2].T
            rows = np.searchsorted(texts.bounds, ends[is_candidate], "right") - 1
            item_starts = starts[is_candidate] - offsets
            alignments.update(zip(rows.tolist(), items.tolist(), item_starts.tolist()))
        windows = []
        for row, item, item_start in sorted(alignments):
            _, pattern, max_edits = self._items[item]
            start = max(item_start - max_edits, texts.bounds[row])
            stop = min(item_start + len(pattern) + max_edits, texts.bounds[row + 1])
            if windows and windows[-1][:2] == [row, item] and start <= windows[-1][3]:
                windows[-1][3] = stop
            else:
                windows.append([row, item, start, stop])
        return windows

    def _hits(
        self, joined_text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact hits as end positions, group indices and group starts."""
        hit_iter = self._automaton.iter(joined_text) if self._items else iter(())
        while len(
            hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, _HIT_BATCH_SIZE)), np.int64
            )
        ):
            ends, pieces = hits.reshape(-1, 2).T
            posting_starts = self._use_bounds[pieces]
            counts = self._use_bounds[pieces + 1] - posting_starts
            for chunk in slice_by_size(counts, 2 * _HIT_BATCH_SIZE):
                groups, offsets = self._uses[
                    concat_ranges(posting_starts[chunk], counts[chunk])
                ].T
                hit_ends = np.repeat(ends[chunk], counts[chunk])
                yield hit_ends, groups, hit_ends - offsets

    def _group_matches(self, codes: np.ndarray, groups: np.ndarray, starts: np.ndarray):
        """Return a mask of hits whose group matches the surrounding text within its edit limit."""
        lengths, max_edits = self._groups[groups, 2:].T
        mask_offsets = groups * _CHARACTER_CLASSES
        window_starts = starts - max_edits
        match_masks = (
            self._masks.take(
                mask_offsets
                + codes.take(window_starts + step, mode="clip") % _CHARACTER_CLASSES
            )
            for step in range((lengths + 2 * max_edits).max())
        )
        distances = _myers_distances(
            match_masks, lengths.astype(np.uint64), 2**_WORD_BITS - 1
        )
        return reduce(np.minimum, distances) <= max_edits


def _is_distinctive(text: str) -> bool:
    return (
        len(_WORD_PATTERN.findall(text)) >= _MIN_DISTINCTIVE_WORDS
        and len(text.encode()) >= _MIN_DISTINCTIVE_BYTES
    )


def _myers_distances(match_masks: Iterable, length, all_ones: int) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Each mask marks the pattern positions equal to that text character. Masks and ``length`` may be
    arbitrary-width integers, or arrays of machine words to search many windows at once.
    """
    # Myers' notation: p/m are +1/-1 deltas, and v/h are vertical/horizontal.
    pv = all_ones
    mv = 0
    distance = length
    last_bit = length - 1
    for eq in match_masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        distance = distance + ((ph >> last_bit) & 1) - ((mh >> last_bit) & 1)
        ph, mh = ph << 1, mh << 1
        pv, mv = (mh | ~(xv | ph)) & all_ones, ph & xv
        yield distance


def _find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching substring."""
    masks = _position_masks(pattern)
    match_masks = (masks.get(character, 0) for character in text)
    distances = _myers_distances(match_masks, len(pattern), 2 ** len(pattern) - 1)
    return min(zip(distances, range(1, len(text) + 1)))


def _position_masks(pattern: str) -> dict[str, int]:
    masks = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")
