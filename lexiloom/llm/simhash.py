"""Near-duplicate detection with SimHash and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

The 64 bits are split into ``b`` blocks. Two fingerprints within Hamming distance ``d`` match on at
least ``b - d`` blocks, so they share a bucket in the hash table keyed by those blocks. Only
distinct fingerprints are bucketed, and ``b`` grows with their count to keep random collisions rare.

Near-duplicates cause bucket skew under any key. Edges are therefore generated by one of three exact
strategies, chosen by bucket size, none of which emits all pairs of a large group.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    when,
)

from lexiloom.execution.joins import lookup
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.graph.components import connected_components
from lexiloom.llm.arrays import TokenizedTexts, run_indices, concat_ranges, text_slices
from lexiloom.llm.documents import document_key, pack_rows, unpack_rows

BITS = 64
HASH_SEED = 42
# Larger distances need thousands of hash tables, and random matches alone connect a large corpus.
MAX_DISTANCE = 8
# Maximum bucket sizes for the self-join and the single-task graph traversal, respectively.
JOINED_BUCKET = 16
SEARCHED_BUCKET = 1 << 15

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_EDGES_SCHEMA = "array<struct<source_id: bigint, destination_id: bigint>>"


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. Text shorter than
    ``shingle_words`` forms a single shingle; text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        result = np.zeros(len(texts), np.int64)
        for chunk in text_slices(texts):
            words = TokenizedTexts(texts[chunk], lower_ascii=True)
            lengths = np.minimum(words.counts, shingle_words)
            counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            hashes = words.hashes(starts, np.repeat(lengths, counts), HASH_SEED)
            result[chunk] = _majority_bits(hashes, counts)
        return pa.array(result)

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Texts with no words have fingerprint 0 and are matched like any other.

    Duplicate rows are all returned, and rows that share an id are each grouped by their own text.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, choosing the smallest id."""
    canonical_keys = _group_near_duplicates(docs, shingle_words, max_distance).select(
        col("first").alias("doc")
    )
    rows = pack_rows(docs).dropDuplicates(["doc"])
    return unpack_rows(rows.join(canonical_keys.distinct(), "doc", "left_semi"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return ``(source_id, destination_id)`` edges between the given distinct fingerprints.

    Every edge is within ``max_distance``, and every pair within it is connected by a path.
    """
    masks = posexplode(_long_array(table_masks(num_fingerprints, max_distance))).alias(
        "table", "mask"
    )
    bucket_keys = ["table", "block"]
    entries = fingerprints.select("fingerprint", masks).select(
        "table",
        col("fingerprint").bitwiseAND(col("mask")).alias("block"),
        "fingerprint",
    )
    bucket_size = col("count")
    bucket_counts = Snapshot(
        entries.groupBy(*bucket_keys).count().filter(bucket_size > 1),
        largest=F.max(bucket_size),
    )
    members = materialize(lookup(entries, bucket_counts.frame, bucket_keys))

    small_buckets = members.filter(bucket_size <= JOINED_BUCKET).select(
        *bucket_keys, "fingerprint"
    )
    edges = (
        small_buckets.withColumnRenamed("fingerprint", "source_id")
        .join(
            small_buckets.withColumnRenamed("fingerprint", "destination_id"),
            bucket_keys,
        )
        .filter(col("source_id") < col("destination_id"))
        .filter(_hamming_distance("source_id", "destination_id") <= max_distance)
        .drop(*bucket_keys)
    )
    max_bucket_size = bucket_counts.metrics["largest"] or 0
    if max_bucket_size > JOINED_BUCKET:
        medium_buckets = members.filter(
            bucket_size.between(JOINED_BUCKET + 1, SEARCHED_BUCKET)
        )
        grouped = medium_buckets.groupBy(*bucket_keys).agg(
            collect_list("fingerprint").alias("members")
        )
        edges = edges.union(
            grouped.select(inline(_spanning_edges("members", max_distance)))
        )
    if max_bucket_size > SEARCHED_BUCKET:
        large_bucket_members = (
            members.filter(bucket_size > SEARCHED_BUCKET)
            .select("fingerprint")
            .distinct()
        )
        edges = edges.union(_midpoint_edges(large_bucket_members, max_distance))
    return edges


def table_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the key bitmask of each hash table.

    Uses the fewest blocks that give a key space of at least ``num_fingerprints``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    num_blocks = max_distance + 1
    while 2 ** (BITS * (num_blocks - max_distance) / num_blocks) < num_fingerprints:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(masks) for masks in combinations(block_masks, num_blocks - max_distance)
    ]


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(doc, fingerprint, first)``, where ``first`` is the smallest key in the group."""
    hashed_docs = materialize(
        docs.select(
            document_key().alias("doc"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = Snapshot(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    edges = materialize(
        find_near_duplicate_edges(
            fingerprints.frame, fingerprints.rows, max_distance
        ).distinct()
    )
    nodes = materialize(edges.select(explode(array("*")).alias("node_id")).distinct())
    components = connected_components(nodes, edges).withColumnRenamed(
        "node_id", "fingerprint"
    )
    labelled = materialize(
        fingerprints.frame.join(components, "fingerprint", "left").select(
            "fingerprint",
            "first",
            coalesce("component_id", "fingerprint").alias("group"),
        )
    )
    canonical_keys = labelled.groupBy("group").agg(F.min("first").alias("first"))
    return lookup(
        hashed_docs,
        lookup(labelled.drop("first"), canonical_keys, "group"),
        "fingerprint",
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's ``counts`` consecutive hashes."""
    bin_offsets = run_indices(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(counts) * 256)
        .reshape(-1, 256)
        .astype(float)
        @ _BYTE_BITS.astype(float)
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def _spanning_edges(members_col: str, max_distance: int) -> Column:
    """Build a spanning forest per bucket, linking each member to the first node that reaches it."""

    def build_spanning_forest(unvisited: np.ndarray) -> list[tuple[int, int]]:
        edges, frontier = [], []
        while len(unvisited):
            if not frontier:
                frontier = [int(unvisited[0])]
                unvisited = unvisited[1:]
            source = frontier.pop()
            is_neighbour = (
                np.bitwise_count((unvisited ^ source).view(np.uint64)) <= max_distance
            )
            if neighbours := unvisited[is_neighbour].tolist():
                edges += [
                    (min(source, neighbour), max(source, neighbour))
                    for neighbour in neighbours
                ]
                frontier += neighbours
                unvisited = unvisited[~is_neighbour]
        return edges

    @arrow_udf(_EDGES_SCHEMA)
    def spanning_forest_udf(buckets: pa.Array) -> pa.Array:
        edge_type = pa.struct({"source_id": pa.int64(), "destination_id": pa.int64()})
        forests = [
            build_spanning_forest(np.sort(bucket.values.to_numpy()))
            for bucket in buckets
        ]
        return pa.array(forests, pa.list_(edge_type))

    return spanning_forest_udf(members_col)


def _midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate edges at a cost linear in the number of fingerprints, regardless of density.

    Two fingerprints within ``max_distance`` share a midpoint within half that distance of each,
    rounded up for one and down for the other. All fingerprints that reach a midpoint are connected
    to a hub: the smallest fingerprint within ``max_distance // 2`` of it.
    """
    hub_radius = max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(max_distance - hub_radius + 1)
        for bits in combinations(range(BITS), num_flips)
    ]
    midpoints = fingerprints.select(
        "fingerprint", explode(_long_array(flip_masks)).alias("flip")
    ).select(
        "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint")
    )
    hub_candidate = when(
        _hamming_distance("fingerprint", "midpoint") <= hub_radius, col("fingerprint")
    )
    hub = F.min(hub_candidate).over(Window.partitionBy("midpoint"))
    edges = midpoints.select(
        hub.alias("source_id"), col("fingerprint").alias("destination_id")
    )
    return edges.filter(col("source_id") != col("destination_id"))


def _hamming_distance(first: str, second: str) -> Column:
    return bit_count(col(first).bitwiseXOR(col(second)))


def _long_array(values: list[int]) -> Column:
    return lit(np.array(values, np.uint64).view(np.int64))
