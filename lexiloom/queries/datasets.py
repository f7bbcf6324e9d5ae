"""Queries that build word-pair datasets, from a dump or from the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lexiloom.catalog import (
    HIGH_NODE_WEIGHT,
    MODELLED_RELATIONS,
    PAIR_COLUMNS,
    SEMANTIC_RELATIONS,
)
from lexiloom.execution.folders import scratch_path
from lexiloom.functions.columns import named
from lexiloom.functions.labels import sanitize_name
from lexiloom.operators import pairs
from lexiloom.operators.triples import Selection
from lexiloom.plans.dataset import (
    build_dataset,
    build_published_dataset,
    resplit_dataset,
)
from lexiloom.plans.revisions import refresh_dataset, resplit_by_word
from lexiloom.queries.inputs import (
    DUMP_TRIPLES_CTE,
    PAIR_LABELS_CTE,
    TRIPLES_CTE,
    read_stored_triples,
)
from lexiloom.sources.tables import table_path, write_table

_ALL_RELATIONS = sorted(SEMANTIC_RELATIONS.values())


def _get_text_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "dump_lines"), table_path(data_dir, "vector_lines")


def _build_count_dataset(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Run the dataset job and return counts for all twenty relations, filling missing ones with 0."""
    output_dir = scratch_path(spark, "dataset")
    dataset = build_dataset(
        spark, *_get_text_input_paths(data_dir), output_dir, selection
    ).rows
    count_cols = [
        (named(name) if name in dataset.columns else lit(0).cast("bigint")).alias(
            sanitize_name(name)
        )
        for name in _ALL_RELATIONS
    ]
    return dataset.select("split", *PAIR_COLUMNS, *count_cols)


def _build_count_dataset_sql(predicate: str) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER (relation_name = '{name}') OVER pair AS {sanitize_name(name)}"
        for name in _ALL_RELATIONS
    )
    return f"""
    WITH {DUMP_TRIPLES_CTE}
    SELECT source_name, destination_name, {count_exprs} FROM triples WHERE {predicate}
    WINDOW pair AS (PARTITION BY source_name, destination_name)
    """


def dump_to_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train and test pairs from the dump: one row per edge, with its pair's relation counts."""
    return _build_count_dataset(spark, data_dir, Selection())


# This reference query and the next two cover all columns except the pseudo-random split.
DATASET_SQL = _build_count_dataset_sql("true")


def dump_to_small_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the small variant of the dataset, restricted to high-weight nodes."""
    return _build_count_dataset(
        spark, data_dir, Selection(node_weight_above=HIGH_NODE_WEIGHT)
    )


SMALL_DATASET_SQL = _build_count_dataset_sql(
    "source_weight > 50 AND destination_weight > 50"
)


def dump_to_published_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the release dataset: ten binary labels per pair, with low-weight edges as negatives."""
    output_dir = scratch_path(spark, "published")
    dataset = build_published_dataset(
        spark, *_get_text_input_paths(data_dir), output_dir
    ).rows
    return dataset.select("split", *PAIR_COLUMNS, *MODELLED_RELATIONS)


RELIABLE_LABEL_EXPRS = ", ".join(
    f"(count_if(relation_name = '{name}' AND coalesce(weight > 50, false)) > 0)::INT AS {name}"
    for name in MODELLED_RELATIONS
)

PUBLISHED_DATASET_SQL = f"""
WITH {DUMP_TRIPLES_CTE}
SELECT source_name, destination_name, {RELIABLE_LABEL_EXPRS}
FROM named_edges WHERE relation_name IN {MODELLED_RELATIONS} GROUP BY ALL
"""


def semantic_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored semantic edges between in-vocabulary words, with node and relation names."""
    triples = read_stored_triples(spark, data_dir).select(
        "edge_id",
        "source_id",
        "source_name",
        "destination_id",
        "destination_name",
        "type_code",
        "relation_name",
        "weight",
    )
    return write_table(triples, scratch_path(spark, "triples"))


SEMANTIC_TRIPLES_SQL = f"""
WITH {TRIPLES_CTE}
SELECT edge_id, source_id, source_name, destination_id, destination_name, type_code,
       relation_name, weight
FROM triples
"""


def pair_relation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair-by-relation matrix with a column for each relation that occurs.

    The result has those columns as one ``counts`` array, in name order, and their sum as ``edges``.
    """
    matrix = pairs.build_pair_relation_matrix(read_stored_triples(spark, data_dir))
    stored_matrix = write_table(matrix, scratch_path(spark, "matrix"))
    count_cols = [
        named(column) for column in stored_matrix.columns if column not in PAIR_COLUMNS
    ]
    return stored_matrix.select(
        *PAIR_COLUMNS,
        array(*count_cols).cast("array<bigint>").alias("counts"),
        sum(count_cols, lit(0).cast("bigint")).alias("edges"),
    )


PAIR_RELATION_MATRIX_SQL = f"""
WITH {TRIPLES_CTE},
discovered AS (SELECT list_sort(list(DISTINCT relation_name)) AS relations FROM triples),
pairs AS (
    SELECT source_name, destination_name, list(relation_name) AS own FROM triples GROUP BY ALL
)
SELECT source_name, destination_name,
       [len([x FOR x IN own IF x = r]) FOR r IN relations] AS counts, len(own) AS edges
FROM pairs, discovered
"""


def top_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent semantic relations."""
    return pairs.rank_top_relations(read_stored_triples(spark, data_dir))


TOP_RELATIONS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT relation_name, row_number() OVER (ORDER BY count(*) DESC, relation_name)::INT AS rank,
       count(*) AS triples, count(*) / sum(count(*)) OVER () AS share
FROM triples GROUP BY relation_name QUALIFY rank <= 10
"""


def split_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the pair dataset 80/20, keeping all duplicates of a pair in the same split."""
    output_dir = scratch_path(spark, "resplit")
    dataset = resplit_dataset(spark, table_path(data_dir, "pair_rows"), output_dir).rows
    return dataset.select("row_no", *PAIR_COLUMNS, col("split").alias("new_split"))


def split_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pairs into train and test with disjoint vocabularies, marking excluded rows as lost."""
    output_dir = scratch_path(spark, "sides")
    dataset = resplit_by_word(spark, table_path(data_dir, "pair_rows"), output_dir).rows
    return dataset.selectExpr(
        "row_no", *PAIR_COLUMNS, "source_side", "destination_side", "split AS new_split"
    )


def refresh_dataset_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the pair dataset from the newer dump and list the labels that changed."""
    pairs_path = table_path(data_dir, "pair_rows")
    output_dir = scratch_path(spark, "refreshed")
    dataset = refresh_dataset(
        spark, pairs_path, *_get_text_input_paths(data_dir), output_dir
    ).rows
    return dataset.withColumn("changed", col("changes.relation")).drop("changes")


# Covers all columns except the split, which is pseudo-random for new pairs.
REFRESHED_DATASET_SQL = f"""
WITH {DUMP_TRIPLES_CTE}, {PAIR_LABELS_CTE},
old_labels AS (
    SELECT source_name, destination_name, relation, max(split) AS old_split, max(class) AS old_label
    FROM pair_labels WHERE source_name <> '' AND destination_name <> '' GROUP BY ALL
),
dump_labels AS (
    SELECT source_name, destination_name, relation,
           max((weight > 50)::INT) FILTER (relation_name = relation) AS dump_label
    FROM (SELECT *, unnest({list(MODELLED_RELATIONS)}) AS relation FROM named_edges)
    WHERE relation_name IN {MODELLED_RELATIONS} GROUP BY ALL
),
cells AS (
    SELECT *, coalesce(dump_label, if(old_split IS NULL, 0, old_label)) AS label
    FROM old_labels FULL JOIN dump_labels USING (source_name, destination_name, relation)
)
SELECT source_name, destination_name, old_split,
       {", ".join(f"max(label) FILTER (relation = '{r}') AS {r}" for r in MODELLED_RELATIONS)},
       coalesce(list(relation ORDER BY relation)
           FILTER (old_split IS NOT NULL AND label IS DISTINCT FROM old_label), []) AS changed
FROM cells GROUP BY source_name, destination_name, old_split
"""
