"""Queries that audit a dataset's labels and train/test split."""

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import MODELLED_RELATIONS
from lexiloom.operators import label_stats, leakage
from lexiloom.plans.distribution import label_distribution
from lexiloom.queries.inputs import (
    FEATURE_LABELS_CTE,
    PAIR_LABELS_CTE,
    TRIPLES_CTE,
    read_stored_pairs,
    read_stored_triples,
)
from lexiloom.sources.tables import table_path


def features_to_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution of each of the 17 relations in the feature files."""
    return label_distribution(spark, table_path(data_dir, "feature_lines"))


LABEL_DISTRIBUTION_SQL = f"""
WITH {FEATURE_LABELS_CTE},
repaired AS (
    SELECT split, relation, if(relation = 'r_isa' AND label = '2', '1', label) AS label
    FROM feature_labels
)
SELECT split, relation, label, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY split, relation)::BIGINT AS total, n / total AS share
FROM repaired GROUP BY split, relation, label
"""


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the test split overlaps with the train split."""
    return leakage.count_split_overlap(read_stored_pairs(spark, data_dir))


SPLIT_OVERLAP_SQL = f"""
WITH pairs AS (
    SELECT split, source_name AS s, destination_name AS d FROM pair_rows
    WHERE source_name IS NOT NULL AND destination_name IS NOT NULL
),
train AS (SELECT s, d FROM pairs WHERE split = 'train'),
seen AS (SELECT s FROM train UNION SELECT d FROM train),
graded AS (
    SELECT s, d,
           CASE WHEN EXISTS (FROM train t WHERE t.s = p.s AND t.d = p.d) THEN 'same_pair'
                WHEN EXISTS (FROM train t WHERE t.s = p.d AND t.d = p.s) THEN 'reversed_pair'
                WHEN s IN (FROM seen) AND d IN (FROM seen) THEN 'both_words'
                WHEN s IN (FROM seen) OR d IN (FROM seen) THEN 'one_word'
                ELSE 'none' END AS overlap
    FROM pairs p WHERE split = 'test'
)
SELECT overlap, count(s) AS test_rows, count(DISTINCT (s, d)) FILTER (s IS NOT NULL) AS test_pairs,
       count(s) / nullif(sum(count(s)) OVER (), 0) AS share
FROM (SELECT unnest({list(leakage.OVERLAP_TYPES)}) AS overlap) LEFT JOIN graded USING (overlap)
GROUP BY overlap
"""


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each split and each relation's positive rate, by row and by pair."""
    return label_stats.label_balance(read_stored_pairs(spark, data_dir))


LABEL_BALANCE_SQL = f"""
WITH {PAIR_LABELS_CTE},
keyed AS (
    SELECT *, if(source_name || destination_name IS NULL, NULL,
                 [source_name, destination_name]) AS pair
    FROM pair_labels
)
SELECT split, relation, count(*) AS total, count(*) FILTER (class = 1) AS positives,
       count(*) - count(class) AS unknowns, positives / total AS rate,
       count(DISTINCT pair) AS pairs, count(DISTINCT pair) FILTER (class = 1) AS positive_pairs
FROM keyed GROUP BY split, relation
"""


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often relations co-occur on the same pair, to assess their independence."""
    return label_stats.label_cooccurrence(read_stored_pairs(spark, data_dir))


LABEL_COOCCURRENCE_SQL = f"""
WITH {PAIR_LABELS_CTE},
relations AS (SELECT unnest({list(MODELLED_RELATIONS)}) AS name),
held AS (
    SELECT DISTINCT relation, source_name, destination_name FROM pair_labels
    WHERE class = 1 AND source_name IS NOT NULL AND destination_name IS NOT NULL
),
counts AS (
    SELECT a.name AS relation_a, b.name AS relation_b,
           (SELECT count(*) FROM held WHERE relation = a.name) AS pairs_a,
           (SELECT count(*) FROM held WHERE relation = b.name) AS pairs_b,
           (SELECT count(*) FROM held x JOIN held y USING (source_name, destination_name)
            WHERE x.relation = a.name AND y.relation = b.name) AS pairs_both
    FROM relations a JOIN relations b ON a.name < b.name
)
SELECT *, pairs_both / nullif(pairs_a + pairs_b - pairs_both, 0) AS jaccard FROM counts
"""


def dataset_labels_against_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels in the pair dataset that no longer match the stored graph."""
    triples = read_stored_triples(spark, data_dir)
    return label_stats.labels_against_graph(read_stored_pairs(spark, data_dir), triples)


OUTDATED_LABELS_SQL = f"""
WITH {PAIR_LABELS_CTE}, {TRIPLES_CTE},
dataset AS (
    SELECT source_name, destination_name, relation, max(class) AS dataset_label,
           count(*) AS dataset_rows
    FROM pair_labels WHERE source_name IS NOT NULL AND destination_name IS NOT NULL GROUP BY ALL
),
linked AS (
    SELECT DISTINCT source_name, destination_name, relation_name AS relation, 1 AS one FROM triples
)
SELECT source_name, destination_name, relation, dataset_label, coalesce(one, 0) AS graph_label,
       dataset_rows
FROM dataset LEFT JOIN linked USING (source_name, destination_name, relation)
WHERE dataset_label <> graph_label
"""
