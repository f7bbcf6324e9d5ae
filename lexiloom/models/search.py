"""Approximate nearest-neighbour search over the whole vocabulary, with measured recall.

Each word runs a beam search over a ``WordIndex``: it is scored against candidate centroids, probes
the best few cells, and at the leaves is scored against their words. That takes O(log n) scores per
word instead of n. Scores are exact; only cell selection is approximate, and its recall is checked.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from lexiloom.catalog import SEED
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import total
from lexiloom.models.word_index import (
    QUERY_KEY,
    PROBE_KEY,
    WordIndex,
    best_targets,
    by_closeness,
    beam_search,
    rank_top_targets,
)

_RECALL_SAMPLE_WORDS = 400
_RECALL_BLOCK_WORDS = 2048
_ROUNDING_TOLERANCE = 1e-9
# A cell is replicated for every block of queries, so blocks are large and are scored in chunks.
_BLOCK_ROWS = 16_384
_CHUNK_ROWS = 128
# At most about this many copies of each word's vector are on disk at once, for any beam width.
_PROBES_PER_BATCH = 8


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count, beam width and recall target for a search.

    ``beam`` is the initial number of cells that a word probes per level. It doubles until a full
    scan for sampled words shows that ``min_recall`` of the neighbours are in the true top ``k``.
    """

    k: int
    beam: int
    min_recall: float = 0.9


def search(index: WordIndex, settings: SearchSettings) -> DataFrame:
    """Return ``(word, rank, target, score)``: each word's nearest neighbours, excluding itself.

    Widening the beam keeps earlier results and scores only the cells a word has not yet probed.
    Once the recall target is met, only words with fewer than ``k`` neighbours are searched further.
    """
    queries = index.vectors.select(lit("").alias("topic"), "word")
    self_pairs = queries.withColumn("target", col("word"))

    def find_nearest(probes: DataFrame, targets: DataFrame) -> DataFrame:
        scoring_args = (
            by_closeness,
            settings.k,
            self_pairs,
            SEED,
            _BLOCK_ROWS,
            _CHUNK_ROWS,
        )
        return best_targets(probes, index.vectors, targets, *scoring_args)

    beam_width, ground_truth = settings.beam, None
    visited = beam_search(index, queries, by_closeness, beam_width)
    neighbours = Snapshot(
        rank_top_targets(find_nearest(visited, index.leaves), settings.k)
    )
    while beam_width < index.leaf_count:
        ground_truth = ground_truth or _get_score_thresholds(
            find_nearest(*_plan_full_scan(index, queries)), settings.k
        )
        pending = queries
        if _hits(neighbours.frame, ground_truth.frame) >= _min_required_hits(
            ground_truth, settings.min_recall
        ):
            if neighbours.rows == index.word_count * settings.k:
                break
            pending = queries.join(
                neighbours.frame.filter(col("rank") == settings.k), QUERY_KEY, "anti"
            )
        beam_width *= 2
        expanded_probes = beam_search(index, pending, by_closeness, beam_width)
        new_probes = Snapshot(expanded_probes.join(visited, PROBE_KEY, "anti"))
        batch_count = math.ceil(
            new_probes.rows / (index.word_count * _PROBES_PER_BATCH)
        )
        for batch in range(batch_count):
            probes = new_probes.frame.filter(
                pmod(xxhash64("cell"), lit(batch_count)) == batch
            )
            candidates = neighbours.frame.drop("rank").unionByName(
                find_nearest(probes, index.leaves)
            )
            neighbours = neighbours.replace(rank_top_targets(candidates, settings.k))
        visited = visited.union(new_probes.frame)
    return neighbours.frame.select("word", "rank", "target", "score")


def _plan_full_scan(
    index: WordIndex, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and targets for scoring a fixed-size query sample against all words."""
    block_count = math.ceil(index.word_count / _RECALL_BLOCK_WORDS)
    sample = materialize(queries.orderBy(xxhash64("word")).limit(_RECALL_SAMPLE_WORDS))
    probes = sample.selectExpr("*", f"explode(sequence(0, {block_count - 1})) AS cell")
    cell_expr = f"pmod(hash(word), {block_count}) AS cell"
    return probes, index.vectors.selectExpr(cell_expr, "word AS target", "vector")


def _get_score_thresholds(scored: DataFrame, k: int) -> Snapshot:
    top_k_by_word = rank_top_targets(scored, k).groupBy("word")
    thresholds = top_k_by_word.agg(
        count("*").alias("n"), F.min("score").alias("lowest")
    )
    return Snapshot(thresholds, wanted=total("n"))


def _min_required_hits(ground_truth: Snapshot, recall: float) -> float:
    """Return the hits needed to meet ``recall``, plus two standard errors for sampling error."""
    max_hits = ground_truth.metrics["wanted"]
    return min(
        max_hits * recall + 2 * math.sqrt(max_hits * abs(recall * (1 - recall))),
        max_hits,
    )


def _hits(neighbours: DataFrame, ground_truth: DataFrame) -> int:
    sample = neighbours.join(broadcast(ground_truth), "word")
    return sample.filter(col("score") >= col("lowest") - _ROUNDING_TOLERANCE).count()
