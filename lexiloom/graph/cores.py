"""K-core decomposition of the word graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from lexiloom.catalog import ENDPOINT_ID_COLUMNS, PAIR_COLUMNS
from lexiloom.execution.joins import (
    LookupJoin,
    lookup,
    lookup_endpoints,
    size_fits_broadcast,
)
from lexiloom.execution.snapshots import Snapshot, materialize, releasing_shuffles
from lexiloom.functions.columns import explode_rows, total
from lexiloom.graph.components import connected_components

# For k up to the word's bound, the k-th element of ``support`` counts neighbours with bound >= k.
# When a bound decreases, ``fell_from`` holds the old value, which neighbours' counts still reflect.
_STATE_SCHEMA = (
    "id bigint, partners bigint, bound int, fell_from int, support array<bigint>"
)
_BOUND_UPDATE_BYTES = 32
_CHANGE_BYTES = 96

_PASSES_PER_CASCADE = 6
# Approximate cost of a cascade step, measured in regular iterations.
_CASCADE_COST = 20
# A cascade is only worthwhile when at most this fraction of the bounds decreases per iteration.
_SLOW_PROGRESS_RATIO = 0.01


def core_numbers(pairs: DataFrame) -> DataFrame:
    """Return ``(word, partners, core_number)`` for every word that is paired with another.

    The core number is the largest k for which the word belongs to a subgraph of minimum degree k.
    Each word's upper bound starts from its degree and is repeatedly replaced by the h-index of its
    neighbours' bounds, converging to the core number (Lü, Zhou, Zhang and Stanley, 2016).
    Unlike peeling, this handles all values of k at once. Each word keeps a histogram of its
    neighbours' bounds, so an iteration shuffles only the edges of words whose bound just decreased.
    When progress is slow, a cascade step lowers whole chains, with backoff if it has little effect.
    """
    canonical_pairs = pairs.select(least(*PAIR_COLUMNS), greatest(*PAIR_COLUMNS)).toDF(
        *PAIR_COLUMNS
    )
    edges = materialize(
        canonical_pairs.filter("source_name != destination_name").distinct()
    )
    degrees = (
        edges.select(explode(array(*PAIR_COLUMNS)).alias("name"))
        .groupBy("name")
        .count()
    )
    # Shuffle numeric ids instead of strings. Materializing keeps the generated ids stable.
    words = materialize(degrees.withColumn("id", monotonically_increasing_id()))
    source, destination = map(col, ENDPOINT_ID_COLUMNS)
    both_directions = explode_rows(
        [{"id": source, "partner": destination}, {"id": destination, "partner": source}]
    )
    arcs = materialize(
        lookup_endpoints(edges, words.drop("count"), "name").select(both_directions)
    )

    # A k-core contains more than k * k arcs, which caps the core number.
    max_bound = math.isqrt(arcs.count()) + 1
    initial_state = words.selectExpr(
        "id", "count AS partners", f"int(least(count, {max_bound})) AS bound"
    )
    initial_state = initial_state.selectExpr(
        "*",
        f"if(bound < {max_bound}, {max_bound}, NULL) AS fell_from",
        "array_repeat(partners, bound) AS support",
    )
    arc_join = LookupJoin(arcs, initial_state, "id", grows=True)
    state = Snapshot(initial_state, **_progress_metrics())
    iteration = 0
    next_cascade = _PASSES_PER_CASCADE
    with releasing_shuffles(pairs.sparkSession):
        while lowered_count := state.metrics["fallen"]:
            if (
                iteration >= next_cascade
                and lowered_count <= _SLOW_PROGRESS_RATIO * state.rows
            ):
                state = state.replace(
                    _cascade_bounds(arcs, state), **_progress_metrics()
                )
                was_effective = state.metrics["fallen"] >= _CASCADE_COST * lowered_count
                next_cascade = (
                    iteration + _PASSES_PER_CASCADE if was_effective else 3 * iteration
                )
            state = state.replace(
                _update_bounds(arcs, arc_join, state), **_progress_metrics()
            )
            iteration += 1
    return words.join(state.frame, "id").selectExpr(
        "name AS word", "partners", "bound AS core_number"
    )


def _progress_metrics() -> dict[str, Column]:
    is_lowered = isnotnull("fell_from")
    return {
        "fallen": count_if(is_lowered),
        "told": total("partners", is_lowered),
        "highest_fall": F.max("fell_from"),
        "lowest_landing": F.min(when(is_lowered, col("bound"))),
    }


def _update_bounds(arcs: DataFrame, arc_join: LookupJoin, state: Snapshot) -> DataFrame:
    """Propagate lowered bounds to neighbours and recompute each bound from its support counts.

    A graph with m edges has fewer than 2 * sqrt(m) distinct bounds, so even a hub gets few deltas.
    """

    def apply_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            old_bounds = batch["bound"].to_numpy()
            old_offsets = np.cumsum(old_bounds) - old_bounds
            row_indices = pc.list_parent_indices(batch["changes"]).to_numpy()
            levels, amounts = (
                field.to_numpy() for field in batch["changes"].flatten().flatten()
            )
            # Each row's deltas sum to 0, so the cumulative sum does not leak into the next row.
            flat_indices = old_offsets[row_indices] + np.minimum(
                levels, old_bounds[row_indices]
            )
            flat_deltas = np.bincount(
                flat_indices, amounts, old_bounds.sum() + 1
            ).astype(np.int64)
            support = (
                batch["support"].flatten().to_numpy() + np.cumsum(flat_deltas)[:-1]
            )
            is_supported = support > np.arange(len(support)) - old_offsets.repeat(
                old_bounds
            )
            new_bounds = np.add.reduceat(is_supported, old_offsets, dtype=np.int32)
            new_offsets = np.append(0, np.cumsum(new_bounds)).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "partners": batch["partners"],
                    "bound": new_bounds,
                    "fell_from": pa.array(old_bounds, mask=new_bounds == old_bounds),
                    "support": pa.ListArray.from_arrays(
                        new_offsets, support[is_supported]
                    ),
                }
            )

    updates = state.frame.filter("fell_from IS NOT NULL").select(
        "id", "bound", "fell_from"
    )
    can_broadcast_updates = size_fits_broadcast(
        updates, state.metrics["fallen"] * _BOUND_UPDATE_BYTES
    )
    messages = (
        arcs.join(broadcast(updates), "id")
        if can_broadcast_updates
        else arc_join.join(updates)
    )
    delta_rows = explode_rows(
        [
            {"level": col("bound"), "amount": -1},
            {"level": col("fell_from"), "amount": 1},
        ]
    )
    deltas = (
        messages.select(col("partner").alias("id"), delta_rows)
        .groupBy("id", "level")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("id")
        .agg(collect_list(struct("level", "amount")).alias("changes"))
    )
    can_broadcast_deltas = size_fits_broadcast(
        deltas, state.metrics["told"] * _CHANGE_BYTES
    )
    deltas = broadcast(deltas) if can_broadcast_deltas else deltas.hint("merge")
    return state.frame.join(deltas, "id", "left").mapInArrow(
        apply_deltas, _STATE_SCHEMA
    )


def _cascade_bounds(arcs: DataFrame, state: Snapshot) -> DataFrame:
    """Lower the bounds along a chain in a single step instead of one word per iteration.

    A word with bound k needs k neighbours with bound >= k. If it has exactly k, losing any of them
    lowers its bound. In a component of such words with equal bounds, lowering one lowers them all.
    """
    in_affected_range = col("level").between(
        state.metrics["lowest_landing"] + 1, state.metrics["highest_fall"]
    )
    candidates = materialize(
        state.frame.filter("fell_from IS NOT NULL OR element_at(support, -1) = bound")
        .selectExpr(
            "id", "coalesce(fell_from, bound) AS level", "fell_from IS NOT NULL AS fell"
        )
        .filter(in_affected_range)
    )
    edges = arcs.filter("id < partner").toDF(*ENDPOINT_ID_COLUMNS)
    same_level_edges = lookup_endpoints(edges, candidates, "id").filter(
        "source_level = destination_level"
    )
    nodes = candidates.withColumnRenamed("id", "node_id")
    components = connected_components(
        nodes, materialize(same_level_edges.select(*ENDPOINT_ID_COLUMNS))
    )
    members = materialize(components.join(nodes, "node_id"))
    affected_components = members.filter("fell").select("component_id").distinct()
    nodes_to_lower = lookup(
        members.filter("NOT fell"), affected_components, "component_id", "left_semi"
    )
    return state.frame.join(
        nodes_to_lower.selectExpr("node_id AS id", "level"), "id", "left"
    ).selectExpr(
        "id",
        "partners",
        "coalesce(level - 1, bound) AS bound",
        "coalesce(level, fell_from) AS fell_from",
        "if(level IS NULL, support, slice(support, 1, level - 1)) AS support",
    )
