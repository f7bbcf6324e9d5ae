"""A hierarchical k-means index of word vectors, for searches that must avoid scoring all pairs.

The tree is a list of tables and is built one level at a time: every cell is split by k-means on a
bounded sample, and its words are assigned to the nearest new centroid.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from lexiloom.catalog import SEED
from lexiloom.execution.joins import expand, lookup
from lexiloom.execution.partitions import shuffle_partitions
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import total, deterministic_uniform
from lexiloom.functions.matrices import (
    best_columns,
    closeness,
    cluster_sample,
    to_matrix,
    to_vectors,
)
from lexiloom.operators.ranking import top_per_group

# Pickle scorers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = ""
QUERY_KEY = ["topic", "word"]
PROBE_KEY = [*QUERY_KEY, "cell"]
SCORED_SCHEMA = "topic string, word string, target string, score double"

# Scores candidates (columns) for the queries (rows) of one topic and cell, given a mask of allowed
# pairs. Queries have a ``vector`` and candidates a ``target_vector``. Pairs scored NaN are skipped.
Scorer = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]

# A task compares about this many words at a time with one cell's targets.
_BLOCK_ROWS = 2048
_SAMPLE_ROWS_PER_CENTRE = 32
# Cell sizes are uneven; a cell of up to this many times the target size is not split again.
_LEAF_SLACK = 6
# A cluster with more than this fraction of its cell indicates (near-)duplicate vectors.
_HEAP_FRACTION = 0.75


@dataclass(frozen=True)
class WordIndex:
    """Tables of ``(cell, target, vector)``, in which every cell has a bounded number of targets.

    In ``levels``, starting at the cell ``ROOT``, a target is a cell of the next level and its
    vector is that cell's centroid. In ``leaves`` the targets are the words of ``vectors``.
    """

    vectors: DataFrame
    levels: list[DataFrame]
    leaves: DataFrame
    leaf_count: int
    word_count: int


def build_index(
    vectors: DataFrame, leaf_size: int, fan_out: int = 256, seed: int = SEED
) -> WordIndex:
    """Index a ``(word, vector)`` table in cells of about ``leaf_size`` words."""
    vectors = materialize(vectors.select("word", "vector"))
    assignments = vectors.select("word", lit(ROOT).alias("cell"))
    levels = []
    sizes = _count_cell_sizes(assignments)
    while sizes.metrics["largest"] > leaf_size * _LEAF_SLACK:
        level_seed = seed + len(levels)
        with_sizes = lookup(assignments, sizes.frame, "cell")
        centroids = materialize(
            _split_cells(with_sizes, vectors, fan_out, leaf_size, level_seed)
        )
        probes = assignments.withColumn("topic", lit(""))
        nearest = best_targets(
            probes, vectors, centroids, by_closeness, keep=1, seed=level_seed
        )
        assignments = materialize(nearest.select("word", col("target").alias("cell")))
        sizes = _count_cell_sizes(assignments)
        levels.append(
            centroids.join(
                sizes.frame.selectExpr("cell AS target"), "target", "left_semi"
            )
        )
    leaves = lookup(assignments, vectors, "word").selectExpr(
        "cell", "word AS target", "vector"
    )
    return WordIndex(vectors, levels, leaves, sizes.rows, sizes.metrics["words"])


def beam_search(
    index: WordIndex, queries: DataFrame, scorer: Scorer, beam_width: int
) -> DataFrame:
    """Route each ``(topic, word)`` query to its top ``beam_width`` leaf cells by centroid score."""
    probes = queries.withColumn("cell", lit(ROOT))
    for level in index.levels:
        scored = best_targets(probes, index.vectors, level, scorer, beam_width)
        probes = materialize(
            rank_top_targets(scored, beam_width).selectExpr(
                *QUERY_KEY, "target AS cell"
            )
        )
    return probes


def rank_top_targets(scored: DataFrame, keep: int) -> DataFrame:
    """Rank each query's ``keep`` highest-scoring targets."""
    return top_per_group(scored, QUERY_KEY, [desc("score"), "target"], keep)


def best_targets(
    probes: DataFrame,
    vectors: DataFrame,
    targets: DataFrame,
    scorer: Scorer,
    keep: int,
    excluded: DataFrame | None = None,
    seed: int = SEED,
    block_rows: int = _BLOCK_ROWS,
    chunk_rows: int | None = None,
) -> DataFrame:
    """For each ``(topic, word, cell)`` probe, find the cell's ``keep`` highest-scoring targets.

    Returns ``(topic, word, target, score)``, omitting any ``(topic, word, target)`` in
    ``excluded``. Targets that have a ``topic`` are candidates for that topic only. A cell's queries
    are split into blocks of about ``block_rows`` and its targets are replicated to each block, so a
    skewed cell spreads over many tasks and group size is bounded. With ``chunk_rows``, only that
    many queries of a block are scored at a time.
    """

    def score_block(visitors: pa.Table, offers: pa.Table) -> pa.Table:
        visitors, offers = visitors.sort_by("word"), offers.sort_by("target")
        chunk_size = chunk_rows or max(len(visitors), 1)
        starts = range(0, max(len(visitors), 1), chunk_size)
        return pa.concat_tables(
            score_chunk(visitors.slice(i, chunk_size), offers) for i in starts
        )

    def score_chunk(visitors: pa.Table, offers: pa.Table) -> pa.Table:
        allowed = np.ones((len(visitors), len(offers)), dtype=bool)
        if "barred" in visitors.column_names:
            exclusions = visitors["barred"].combine_chunks()
            positions = pc.index_in(
                pc.list_flatten(exclusions), offers["target"].combine_chunks()
            )
            allowed[
                pc.list_parent_indices(exclusions).to_numpy(), positions.to_numpy()
            ] = False
        scores = scorer(visitors, offers, allowed)
        rows, columns = best_columns(
            np.nan_to_num(scores),
            allowed & ~np.isnan(scores),
            keep,
            visitors["draw"].to_numpy(),
        )
        matches = visitors.select(QUERY_KEY).take(rows)
        matches = matches.append_column("target", offers["target"].take(columns))
        # Round so that identical vectors tie regardless of floating-point summation order.
        return matches.append_column("score", pa.array(scores[rows, columns].round(13)))

    return score_probes(
        probes, vectors, targets, score_block, excluded, seed, block_rows
    )


def score_probes(
    probes: DataFrame,
    vectors: DataFrame,
    targets: DataFrame,
    score_block: Callable[[pa.Table, pa.Table], pa.Table],
    excluded: DataFrame | None = None,
    seed: int = SEED,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Cogroup each block of a cell's queries with the cell's targets and apply ``score_block``.

    The output follows ``SCORED_SCHEMA``. If ``excluded`` is given, each query gets a ``barred``
    column listing its excluded targets in that cell.
    """
    block_count = ceil(count("*") / block_rows).alias("blocks")
    blocks_per_cell = materialize(probes.groupBy("topic", "cell").agg(block_count))
    queries = lookup(probes, blocks_per_cell, ["topic", "cell"]).withColumns(
        {"block": pmod(xxhash64("word"), "blocks"), "draw": xxhash64(lit(seed), "word")}
    )
    if excluded is not None:
        # Each exclusion list is bounded by the size of its cell.
        exclusions = lookup(excluded, targets.select("target", "cell"), "target")
        exclusions = exclusions.groupBy(*PROBE_KEY).agg(
            collect_set("target").alias("barred")
        )
        queries = queries.join(exclusions, PROBE_KEY, "left")
    join_keys = [column for column in ("topic", "cell") if column in targets.columns]
    candidates = expand(targets, blocks_per_cell, join_keys).selectExpr(
        "topic AS offer_topic",
        "cell AS offer_cell",
        "explode(sequence(0, blocks - 1)) AS offer_block",
        "target",
        "vector AS target_vector",
    )
    queries = lookup(queries, vectors, "word", sample=probes)
    cogrouped = repartition_and_group(queries, "topic", "cell", "block").cogroup(
        repartition_and_group(candidates, "offer_topic", "offer_cell", "offer_block")
    )
    return cogrouped.applyInArrow(score_block, SCORED_SCHEMA)


def by_closeness(
    visitors: pa.Table, offers: pa.Table, allowed: np.ndarray
) -> np.ndarray:
    """Score candidates (``offers``) by vector similarity to each query (``visitors``)."""
    return closeness(to_matrix(visitors["vector"]), to_matrix(offers["target_vector"]))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group over all shuffle partitions: blocks cost far more to score than their size suggests."""
    return df.repartition(shuffle_partitions(df), *keys).groupBy(*keys)


def _count_cell_sizes(assignments: DataFrame) -> Snapshot:
    sizes = assignments.groupBy("cell").agg(count("*").alias("size"))
    return Snapshot(sizes, largest=coalesce(F.max("size"), lit(0)), words=total("size"))


def _split_cells(
    assignments: DataFrame, vectors: DataFrame, fan_out: int, leaf_size: int, seed: int
) -> DataFrame:
    """Compute the centroids of every cell's children from a sample of bounded size."""

    def split_cell(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        size = sample["size"][0].as_py()
        k = min(fan_out, math.ceil(size / leaf_size))
        centroids, fractions = cluster_sample(
            to_matrix(sample.sort_by("word")["vector"]), k, seed
        )
        # K-means cannot separate duplicate vectors, so replicate their centroid to distribute them.
        centroids = centroids.repeat(np.where(fractions > _HEAP_FRACTION, k, 1), axis=0)
        children = [f"{cell}/{i}" for i in range(len(centroids))]
        return pa.table(
            {
                "cell": [cell] * len(centroids),
                "target": children,
                "vector": to_vectors(centroids),
            }
        )

    rate = fan_out * _SAMPLE_ROWS_PER_CENTRE / col("size")
    sample = lookup(
        assignments.filter(deterministic_uniform(seed, "word") < rate), vectors, "word"
    )
    return sample.groupBy("cell").applyInArrow(
        split_cell, "cell string, target string, vector array<double>"
    )
