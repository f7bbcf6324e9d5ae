"""Queries that run individual job steps on the stored tables so their output can be inspected."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import (
    ISA,
    LEXICAL_NODE_TYPES,
    MODELLED_RELATIONS,
    NODE_TYPES,
    PAIR_COLUMNS,
    SEMANTIC_CODES,
)
from lexiloom.models import classifiers
from lexiloom.models.learners import (
    BoostedTrees,
    DecisionTree,
    Learner,
    LinearSvm,
    RandomForest,
)
from lexiloom.operators import features, label_stats, pairs, triples
from lexiloom.queries.datasets import RELIABLE_LABEL_EXPRS
from lexiloom.queries.inputs import (
    PAIR_LABELS_CTE,
    TRIPLES_CTE,
    VALID_ROWS_CTE,
    VOCABULARY_CTE,
    class_sql,
    read_stored_edges,
    read_stored_examples,
    read_stored_graph,
    read_stored_nodes,
    read_stored_pairs,
    read_stored_triples,
    read_stored_vocabulary,
)
from lexiloom.sources.quarantine import filter_well_formed
from lexiloom.sources.tables import read_table


def filter_edges_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the attested edges, i.e. those above the weight threshold."""
    return triples.filter_edges_by_weight(read_stored_edges(spark, data_dir))


ATTESTED_EDGES_SQL = "SELECT * FROM graph_edges WHERE weight > 24"


def filter_edges_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the edges whose type is one of the twenty semantic relations."""
    return triples.filter_edges_by_type(read_stored_edges(spark, data_dir))


SEMANTIC_EDGES_SQL = f"SELECT * FROM graph_edges WHERE type_code IN {SEMANTIC_CODES}"


def filter_nodes_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the high-weight nodes used to build the small dataset."""
    return triples.filter_nodes_by_weight(read_stored_nodes(spark, data_dir))


HIGH_WEIGHT_NODES_SQL = "SELECT * FROM graph_nodes WHERE weight > 50"


def filter_nodes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lexical nodes, i.e. those that represent words."""
    return triples.filter_nodes_by_type(read_stored_nodes(spark, data_dir))


LEXICAL_NODES_SQL = f"SELECT * FROM graph_nodes WHERE node_type IN {LEXICAL_NODE_TYPES}"


def restrict_to_known_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the nodes whose type is in the catalog."""
    node_types = triples.build_node_type_catalog(spark)
    return triples.restrict_to_known_types(
        read_stored_nodes(spark, data_dir), node_types
    )


CATALOGUED_NODES_SQL = (
    f"SELECT * FROM graph_nodes WHERE node_type IN {tuple(NODE_TYPES)}"
)


def restrict_to_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the nodes whose name is in the word-vector vocabulary."""
    vocabulary = read_stored_vocabulary(spark, data_dir)
    return triples.restrict_to_vocabulary(
        read_stored_nodes(spark, data_dir), vocabulary
    )


VOCABULARY_NODES_SQL = f"""
WITH {VOCABULARY_CTE} SELECT * FROM graph_nodes WHERE node_name IN (SELECT word FROM vocabulary)
"""


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source and destination names to edges, dropping edges with an unmatched endpoint."""
    edges = read_stored_edges(spark, data_dir)
    resolved_edges = triples.resolve_endpoints(
        edges, read_stored_nodes(spark, data_dir)
    )
    return resolved_edges.select(*edges.columns, *PAIR_COLUMNS)


EDGES_WITH_ENDPOINT_NAMES_SQL = """
SELECT e.*, s.node_name AS source_name, d.node_name AS destination_name
FROM graph_edges e
JOIN graph_nodes s ON s.node_id = source_id JOIN graph_nodes d ON d.node_id = destination_id
"""


def resolve_relation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add relation names to edges, dropping edges with an undeclared type code."""
    edges = read_stored_edges(spark, data_dir)
    types = read_table(spark, data_dir, "relation_types")
    return triples.resolve_relation_names(edges, types).select(
        *edges.columns, "relation_name"
    )


EDGES_WITH_RELATION_NAMES_SQL = """
SELECT e.*, relation_name FROM graph_edges e JOIN relation_types USING (type_code)
"""


def attach_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-pair counts of the ten modelled relations to each stored triple."""
    return pairs.attach_pair_counts(
        read_stored_triples(spark, data_dir), MODELLED_RELATIONS
    )


_PAIR_COUNTS = ", ".join(
    f"count(*) FILTER (relation_name = '{name}') OVER pair AS {name}"
    for name in MODELLED_RELATIONS
)

TRIPLES_WITH_PAIR_COUNTS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT source_name, destination_name, {_PAIR_COUNTS} FROM triples
WINDOW pair AS (PARTITION BY source_name, destination_name)
"""


def label_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each semantically linked word pair in the graph by its reliable (high-weight) edges."""
    any_weight = triples.Selection(edge_weight_above=None)
    return pairs.label_by_weight(
        triples.resolve_triples(read_stored_graph(spark, data_dir), any_weight)
    )


WEIGHT_LABELS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT source_name, destination_name, {RELIABLE_LABEL_EXPRS}
FROM named_edges WHERE type_code IN {SEMANTIC_CODES} GROUP BY ALL
"""


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pair dataset's counts to 0/1 flags and its invalid labels to null."""
    return pairs.binarize_labels(read_stored_pairs(spark, data_dir))


BINARY_LABELS_SQL = f"""
SELECT row_no, split, source_name, destination_name,
       {", ".join(f"{class_sql(name)} AS {name}" for name in MODELLED_RELATIONS)}
FROM pair_rows
"""


def cast_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the numeric class used by the models alongside each raw label in the pair dataset."""
    return pairs.cast_labels(read_stored_pairs(spark, data_dir))


LABEL_CLASSES_SQL = f"""
SELECT *, {", ".join(f"{class_sql(name)} AS {name}_label" for name in MODELLED_RELATIONS)}
FROM pair_rows
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the two vectors of each valid feature row into a 40-element feature vector."""
    validated_df = features.validate_vectors(
        read_table(spark, data_dir, "feature_rows")
    )
    return features.assemble_features(filter_well_formed(validated_df))


ASSEMBLED_FEATURES_SQL = f"""
WITH {VALID_ROWS_CTE}
SELECT * EXCLUDE (source_features, destination_features),
       source_features || destination_features AS features
FROM usable_rows
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the graph's word pairs, with their ten relation counts, 80/20 into train and test."""
    matrix = pairs.build_pair_relation_matrix(
        read_stored_triples(spark, data_dir), MODELLED_RELATIONS
    )
    return pairs.split_train_test(matrix)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pair dataset's train and test rows."""
    return label_stats.split_sizes(read_stored_pairs(spark, data_dir))


SPLIT_SIZES_SQL = "SELECT split, count(*) AS n FROM pair_rows GROUP BY split"


def label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pair dataset's rows by split, relation and raw label."""
    return label_stats.label_histogram(read_stored_pairs(spark, data_dir))


LABEL_HISTOGRAM_SQL = f"""
WITH {PAIR_LABELS_CTE}
SELECT split, relation, label, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY split, relation)::BIGINT AS total, n / total AS share
FROM pair_labels GROUP BY split, relation, label
"""


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair dataset's fraction of positive rows by split and relation."""
    return label_stats.positive_rate(read_stored_pairs(spark, data_dir))


POSITIVE_RATE_SQL = f"""
WITH {PAIR_LABELS_CTE}
SELECT split, relation, count(*) FILTER (class = 1) AS positives, count(*) AS total,
       positives / total AS rate
FROM pair_labels GROUP BY split, relation
"""


def _classify_isa(
    spark: SparkSession,
    data_dir: str,
    classify: Callable[..., DataFrame],
    learner: Learner,
) -> DataFrame:
    scored_df = classify(
        *classifiers.train_and_test(read_stored_examples(spark, data_dir)), ISA
    )
    return classifiers.select_predictions(
        scored_df, [ISA], [learner], keys=["row_no", *PAIR_COLUMNS]
    )


def classify_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the is-a relation for the test rows with a random forest."""
    return _classify_isa(
        spark, data_dir, classifiers.classify_random_forest, RandomForest()
    )


def classify_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the is-a relation for the test rows with a decision tree."""
    return _classify_isa(
        spark, data_dir, classifiers.classify_decision_tree, DecisionTree()
    )


def classify_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the is-a relation for the test rows with a linear SVM."""
    return _classify_isa(spark, data_dir, classifiers.classify_linear_svm, LinearSvm())


def classify_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the is-a relation for the test rows with boosted trees."""
    return _classify_isa(
        spark, data_dir, classifiers.classify_boosted_trees, BoostedTrees()
    )
