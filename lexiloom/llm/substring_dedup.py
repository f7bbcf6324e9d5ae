"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Text is greedily factorized against indexed blocks of reference text from earlier documents, and any
factor at least one window long is a duplicate span. Parsing every document against every block
would be quadratic and would rarely find a match. Instead, the corpus is split into overlapping
*passages*: runs of windows with the same minimizer (smallest n-gram hash). The minimizer is the
passage's partition key, or *route*, and a block holds all passages for a set of routes. Identical
windows have the same route, so a passage cannot have a window-length match in another block.

Only hashes are shuffled to find the routes that documents share. Passage text is then shuffled for
those routes alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    struct,
    xxhash64,
)

from lexiloom.execution.snapshots import materialize_and_release
from lexiloom.llm.arrays import (
    TokenizedTexts,
    run_offsets,
    interval_mask,
    dense_ids,
    run_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
    sliding_min,
    encode_texts,
    text_slices,
    window_hashes,
)
from lexiloom.llm.documents import unpack_rows

# A route is hot if a sample of the documents has at least the threshold number of distinct passages
# for it. Sampling only affects partitioning, never which spans are removed.
SAMPLE_FRACTION = 0.01
HOT_ROUTE_SAMPLE_THRESHOLD = 20
MAX_HOT_ROUTES = 100_000

_MAX_RANK = 2**63 - 1
_DOC_KEY = ["rank", "text_hash"]
_SPANS_SCHEMA = "rank bigint, text_hash bigint, first int, length int"
_PASSAGES_SCHEMA = f"{_SPANS_SCHEMA}, route bigint, words string"
_ROUTE_METADATA_SCHEMA = (
    "rank long, text_hash long, number int, route long, shared boolean, repeat int"
)
_DEDUP_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, length: long>>"
)
# Fewer bits make the shuffle cheaper; a route collision only costs an unnecessary parse.
_UNUSED_ROUTE_BITS = 16
# Routes above this count in a batch are marked shared, even within one document, to get salted.
_REPEATS_IN_BATCH = 64
_BLOCK_WORDS = 1 << 19
_COMPARISON_OFFSETS = np.arange(24)


def remove_repeated_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Every row is returned with its remaining ``text``, ``n_words``, ``n_removed`` and
    ``removed_spans`` as ``(start, length)`` in zero-based word offsets. Removing a word also
    removes its trailing whitespace.

    Null text stays null and has no words. Duplicates within a document, or across rows with the
    same id, are kept. Null ids sort last. Texts are never truncated, other columns pass through,
    and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    keyed_docs = _with_doc_key(docs)
    spans = _find_duplicate_spans(keyed_docs, _Router(window).without_crowds(docs))
    spans_by_doc = spans.groupBy(*_DOC_KEY).agg(
        collect_set(struct("first", "length")).alias("spans")
    )
    deduplicated = keyed_docs.join(spans_by_doc, _DOC_KEY, "left").select(
        "row", _remove_spans("row.text", "spans").alias("cut")
    )
    output_cols = ("text", "n_words", "n_removed", "removed_spans")
    return unpack_rows(deduplicated, **{name: col("cut")[name] for name in output_cols})


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``(rank, text_hash, row)``. If ids are unique, the hash is 0 and compresses away.

    Non-nullable join keys add no null filter to the plan, so both joins reuse the same shuffle.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank")
    has_unique_ids = docs.groupBy(rank).count().filter("count > 1").isEmpty()
    text_hash = xxhash64("text").bitwiseAND(0 if has_unique_ids else -1)
    return docs.select(rank, text_hash.alias("text_hash"), struct("*").alias("row"))


def _find_duplicate_spans(keyed_docs: DataFrame, router: "_Router") -> DataFrame:
    """Return the duplicate spans in ``keyed_docs`` as ``(rank, text_hash, first, length)``."""
    route_metadata = keyed_docs.select(*_DOC_KEY, "row.text").mapInArrow(
        router.announce, _ROUTE_METADATA_SCHEMA
    )
    route_window = Window.partitionBy("route", "repeat")
    ranks_differ = F.min("rank").over(route_window) < F.max("rank").over(route_window)
    flagged = route_metadata.withColumn(
        "shared", F.max("shared").over(route_window) | ranks_differ
    )
    candidates = (
        flagged.filter("shared")
        .groupBy(*_DOC_KEY)
        .agg(collect_set("number").alias("numbers"))
    )

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_route(batches):
            yield block.filter(block["words"].is_null()).drop_columns(
                ["route", "words"]
            )
            yield _factor_spans(block.filter(block["words"].is_valid()), router.window)

    return (
        keyed_docs.join(materialize_and_release(candidates).hint("merge"), _DOC_KEY)
        .mapInArrow(router.extract, _PASSAGES_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(parse_blocks, _SPANS_SCHEMA)
    )


@dataclass(frozen=True)
class _Router:
    """Splits texts into passages. Windows on hot routes (``crowded``) are keyed by window hash."""

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def without_crowds(self, docs: DataFrame) -> "_Router":
        """Return a router that splits hot routes, so that common phrases do not skew one block."""

        def hash_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, words in _tokenize_batch(batch, batch["text"]):
                    _, first, length, route = self.passages(words)
                    passage_hashes = words.hashes(first, length).view(np.int64)
                    yield pa.record_batch({"route": route, "wording": passage_hashes})

        sample = docs.select("text").sample(SAMPLE_FRACTION, seed=0)
        distinct_passages = sample.mapInArrow(
            hash_passages, "route bigint, wording bigint"
        ).distinct()
        hot_routes = (
            distinct_passages.groupBy("route")
            .count()
            .filter(col("count") >= HOT_ROUTE_SAMPLE_THRESHOLD)
        )
        top_routes = hot_routes.orderBy(desc("count"), "route").take(MAX_HOT_ROUTES)
        return replace(
            self, crowded=np.array([row.route for row in top_routes], np.int64)
        )

    def passages(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the text index, first word offset, word count and route of every passage."""
        ngram_size = max(1, self.window * 2 // 5)
        minimizers = sliding_min(
            window_hashes(words.sketches(), ngram_size), self.window - ngram_size + 1
        )
        window_counts = np.maximum(words.counts - self.window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        text_indices = run_indices(window_counts)
        routes = minimizers[starts] << _UNUSED_ROUTE_BITS
        is_hot = pc.is_in(routes, pa.array(self.crowded)).to_numpy(zero_copy_only=False)
        routes[is_hot] = words.hashes(starts[is_hot], self.window).view(np.int64)
        run_starts, run_lengths = find_runs(routes, text_indices)
        return (
            text_indices[run_starts],
            starts[run_starts],
            run_lengths + self.window - 1,
            routes[run_starts],
        )

    def announce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each passage's route and its index within its text (``number``).

        If a route is already ``shared`` within a batch, one passage is enough to propagate the flag
        to other batches. The rest get a positive ``repeat``, a salt that spreads them across tasks.
        """
        for batch in filter(len, batches):
            metadata_batches = []
            for rows, words in _tokenize_batch(batch, batch["text"]):
                text_indices, _, _, routes = self.passages(words)
                passage_numbers = concat_ranges(0, np.bincount(text_indices)).astype(
                    np.int32
                )
                metadata_batches.append(
                    _with_columns(
                        rows.select(_DOC_KEY).take(text_indices),
                        number=passage_numbers,
                        route=routes,
                    )
                )
            passages = pa.concat_batches(metadata_batches)
            order = np.argsort(passages["route"].to_numpy())
            routes, ranks = (
                passages[name].to_numpy()[order] for name in ("route", "rank")
            )
            starts, counts = find_runs(routes)
            ranks_differ = np.minimum.reduceat(ranks, starts) < np.maximum.reduceat(
                ranks, starts
            )
            is_shared = np.empty(len(order), bool)
            salt = np.empty(len(order), np.int32)
            is_shared[order] = np.repeat(
                ranks_differ | (counts > _REPEATS_IN_BATCH), counts
            )
            salt[order] = concat_ranges(0, counts)
            yield _with_columns(passages, shared=is_shared, repeat=salt * is_shared)

    def extract(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the passages listed in each row's ``numbers`` column."""
        for batch in batches:
            for rows, words in _tokenize_batch(batch, batch["row"].field("text")):
                passages = np.stack(self.passages(words))
                text_indices = run_indices(rows["numbers"].value_lengths().to_numpy())
                passage_indices = (
                    np.searchsorted(passages[0], text_indices)
                    + rows["numbers"].flatten().to_numpy()
                )
                for chunk in slice_by_size(passages[2, passage_indices], _BLOCK_WORDS):
                    yield self._settle(
                        rows, words, *passages[:, passage_indices[chunk]]
                    )

    def _settle(
        self,
        rows: pa.RecordBatch,
        words: TokenizedTexts,
        text_indices,
        first,
        length,
        route,
    ):
        """Factorize passages against each other on the map side, before the shuffle.

        A passage covered by a single factor is a full duplicate and is not needed as a reference.
        Its text is dropped and it is routed by document key, so that duplicates do not cause skew.
        """
        spans = _build_span_batch(
            rows, text_indices, first - words.bounds[text_indices], length
        )
        phrases = words.phrases(first, length)
        ranks = spans["rank"].to_numpy()
        passage_indices, _, match_lengths = _factorize(
            TokenizedTexts(phrases), ranks, self.window
        )
        is_duplicate = np.zeros(len(spans), bool)
        is_duplicate[passage_indices[match_lengths == length[passage_indices]]] = True
        route = np.where(is_duplicate, ranks ^ spans["text_hash"].to_numpy(), route)
        return _with_columns(
            spans, route=route, words=pc.if_else(is_duplicate, None, phrases)
        )


def _tokenize_batch(
    batch: pa.RecordBatch, texts: pa.Array
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for chunk in text_slices(texts):
        yield batch[chunk], TokenizedTexts(texts[chunk])


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _build_span_batch(
    rows: pa.RecordBatch, text_indices, first, length
) -> pa.RecordBatch:
    keys = rows.select(_DOC_KEY).take(text_indices)
    return _with_columns(
        keys, first=first.astype(np.int32), length=length.astype(np.int32)
    )


def _rebatch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by route so that no route is split across batches."""
    remainder = []
    for batch in batches:
        block = pa.concat_batches([*remainder, batch])
        routes = block["route"].to_numpy()
        last_route_start = int(np.searchsorted(routes, routes[-1]))
        yield block[:last_route_start]
        remainder = [block[last_route_start:]]
    yield from remainder


def _factor_spans(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(block["words"])
    text_indices, first, length = _factorize(words, block["rank"].to_numpy(), window)
    doc_offsets = (
        first - words.bounds[text_indices] + block["first"].to_numpy()[text_indices]
    )
    return _build_span_batch(block, text_indices, doc_offsets, length)


def _factorize(words: TokenizedTexts, ranks: np.ndarray, window: int) -> np.ndarray:
    """Factorize a block's texts in lockstep; return each factor's text index, start and length.

    The index maps each window to its position in the lowest-ranked text containing it. A factor
    starts wherever that reference has a lower rank, and extends while the words match. Parsing
    resumes at the first window that crosses the factor's end, since it may match another text.
    """
    ids = words.ids()
    text_indices = run_indices(words.counts)
    rank_order = np.argsort(ranks, kind="stable")
    starts = concat_ranges(
        words.bounds[rank_order], np.maximum(words.counts[rank_order] - window + 1, 0)
    )
    window_ids, _ = dense_ids(window_hashes(ids, window)[starts])
    references = np.arange(len(ids))
    references[starts] = starts[np.unique(window_ids, return_index=True)[1][window_ids]]
    candidate_starts = np.append(
        np.flatnonzero(ranks[text_indices[references]] < ranks[text_indices]), len(ids)
    )

    factors = [np.empty((3, 0), np.int64)]
    active = np.arange(len(ranks))
    cursors = words.bounds[:-1]
    ends = words.bounds[1:]
    while len(active):
        positions = candidate_starts[np.searchsorted(candidate_starts, cursors)]
        active, positions = (
            active[positions < ends[active]],
            positions[positions < ends[active]],
        )
        ref_positions = references[positions]
        max_length = np.minimum(
            ends[active] - positions, ends[text_indices[ref_positions]] - ref_positions
        )
        length = _common_prefix_length(ids, positions, ref_positions, max_length)
        factors.append(np.stack([active, positions, length])[:, length >= window])
        cursors = positions + np.maximum(length - window + 1, 1)
    return np.hstack(factors)


def _common_prefix_length(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: np.ndarray
):
    """Return the common prefix length in words for each pair of offsets, up to ``max_length``."""
    length, active = np.zeros(len(left), np.int64), np.arange(len(left))
    while len(active):
        offsets = length[active, None] + _COMPARISON_OFFSETS
        left_ids, right_ids = (
            ids.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matches = (left_ids == right_ids) & (offsets < max_length[active, None])
        all_match = matches.all(axis=1)
        length[active] += np.where(
            all_match, len(_COMPARISON_OFFSETS), matches.argmin(axis=1)
        )
        active = active[all_match]
    return length


def _remove_spans(text: str, spans: str) -> Column:
    """Merge each text's overlapping spans and remove the words they cover."""

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_from_slice(texts[chunk], spans[chunk])
                for chunk in text_slices(texts)
            ]
        )

    return remove_spans_udf(text, spans)


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    first, length = (column.to_numpy() for column in spans.flatten().flatten())
    first = first + np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    is_removed = interval_mask(first, first + length, words.bounds[-1])
    text_indices = run_indices(words.counts)
    first, length = find_runs(is_removed, text_indices)
    first, length = first[is_removed[first]], length[is_removed[first]]
    rows = text_indices[first]
    merged_spans = pa.record_batch(
        {"start": first - words.bounds[rows], "length": length}
    )
    columns = {
        "text": _remove_word_ranges(texts, words, rows, first, first + length),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices[is_removed], minlength=len(texts)),
        "removed_spans": pa.ListArray.from_arrays(
            run_offsets(np.bincount(rows, minlength=len(texts))),
            merged_spans.to_struct_array(),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_word_ranges(
    texts: pa.Array, words: TokenizedTexts, rows, starts, stops
) -> pa.Array:
    """Remove sorted, disjoint word ranges from the texts indexed by ``rows``."""
    encoded = encode_texts(texts)
    offsets = words.offsets
    segments_by_row = {}
    cursors = {}
    for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist()):
        segments_by_row.setdefault(row, []).append(
            encoded[row][cursors.get(row, 0) : offsets[start]]
        )
        cursors[row] = (
            offsets[stop] if stop < words.bounds[row + 1] else len(encoded[row])
        )
    for row, segments in segments_by_row.items():
        encoded[row] = b"".join([*segments, encoded[row][cursors[row] :]])
    return pc.if_else(texts.is_valid(), pa.array(encoded).view(pa.string()), None)
