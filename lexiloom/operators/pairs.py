"""Pivot triples into word pairs with one column per relation and split them into train and test."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from lexiloom import catalog
from lexiloom.catalog import ENDPOINTS, PAIR_COLUMNS, TEST, TRAIN
from lexiloom.execution.joins import lookup
from lexiloom.execution.snapshots import Snapshot
from lexiloom.functions.columns import (
    null_as_false,
    named,
    fraction_of_group,
    deterministic_uniform,
)
from lexiloom.functions.labels import label_class, label_column

LOST = "lost"


def snapshot_with_relations(
    triples: DataFrame, extra_columns: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Snapshot the triples' name columns and collect the distinct relations in the same pass.

    The list is in code-point order, and has at most one name per selected relation code.
    """
    names = triples.select(*PAIR_COLUMNS, "relation_name", *extra_columns)
    snapshot = Snapshot(names, relations=collect_set("relation_name"))
    return snapshot.frame, sorted(snapshot.metrics["relations"])


def get_relation_columns(relations: Sequence[str]) -> dict[str, str]:
    """Map each relation to a unique column name.

    The relation name is used as is, with underscores appended if it is empty or collides
    case-insensitively with another column. The standard semantic relations take precedence.
    """
    standard_relations = set(catalog.SEMANTIC_RELATIONS.values())
    used_names = {"", "split", "line_no", *PAIR_COLUMNS}
    columns = {}
    for relation in sorted(
        set(relations), key=lambda name: (name not in standard_relations, name)
    ):
        column = relation
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[relation] = column
    return {relation: columns[relation] for relation in relations}


def build_pair_relation_matrix(
    triples: DataFrame, relations: Sequence[str] | None = None
) -> DataFrame:
    """Count the triples of each ordered name pair, with one column per relation.

    ``relations`` defaults to all relations in the data. A listed relation without triples gives
    zeros, and so does a pair with only unlisted relations.
    """
    if relations is None:
        triples, relations = snapshot_with_relations(triples)
    counts = [
        count_if(col("relation_name") == relation).alias(column)
        for relation, column in get_relation_columns(relations).items()
    ]
    return (
        triples.groupBy(*PAIR_COLUMNS).agg(*counts)
        if counts
        else triples.select(*PAIR_COLUMNS).distinct()
    )


def attach_pair_counts(
    triples: DataFrame,
    relations: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each triple to its pair's relation counts, so a pair with n triples appears n times.

    Other columns are dropped unless listed in ``extra_columns``. Unlike a window over the pair, the
    join lets a heavily skewed pair spread over several tasks.
    """
    triples, observed = snapshot_with_relations(triples, extra_columns)
    matrix = build_pair_relation_matrix(
        triples, observed if relations is None else relations
    )
    return lookup(triples.drop("relation_name"), matrix, PAIR_COLUMNS)


def label_by_weight(
    triples: DataFrame,
    relations: Sequence[str] = catalog.MODELLED_RELATIONS,
    threshold: float = catalog.RELIABLE_WEIGHT,
    default: int | None = 0,
) -> DataFrame:
    """Label a pair 1 for each relation with an edge weight above ``threshold``, and 0 otherwise.

    Pairs with only low-weight edges are kept as the dataset's negative examples. If a pair has no
    edge for a relation, its label is ``default``.
    """
    is_reliable = null_as_false(col("weight") > threshold).cast("int")
    labels = [
        F.max(
            when(col("relation_name") == relation, is_reliable).otherwise(default)
        ).alias(column)
        for relation, column in get_relation_columns(relations).items()
    ]
    return triples.groupBy(*PAIR_COLUMNS).agg(*labels)


def rank_top_relations(triples: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` relations with the most triples, with their share of all triples."""
    counts = triples.groupBy("relation_name").agg(count("*").alias("triples"))
    # The unpartitioned windows process only one row per relation.
    rank = row_number().over(Window.orderBy(desc("triples"), "relation_name"))
    ranked = counts.select(
        "relation_name",
        rank.alias("rank"),
        "triples",
        fraction_of_group("triples").alias("share"),
    )
    return ranked.filter(col("rank") <= k)


def split_train_test(
    rows: DataFrame,
    train_share: float = catalog.TRAIN_FRACTION,
    seed: int = catalog.SEED,
    by: Sequence[str] = PAIR_COLUMNS,
    method: Literal["hash", "random"] = "hash",
) -> DataFrame:
    """Set a ``split`` column to ``train`` or ``test``.

    The hash split depends only on the seed and the ``by`` columns. It needs no shuffle, keeps
    duplicate pairs together, and never reassigns a row when the data grows or a task is retried.
    The random split samples each row independently and depends on the partitioning.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    if method == "hash":
        in_train = deterministic_uniform(seed, *by) < train_share
        return rows.withColumn("split", when(in_train, TRAIN).otherwise(TEST))
    if method == "random":
        train, test = rows.randomSplit([float(train_share), 1.0 - train_share], seed)
        return train.withColumn("split", lit(TRAIN)).union(
            test.withColumn("split", lit(TEST))
        )
    raise ValueError(f"method must be 'hash' or 'random', not {method!r}")


def split_by_word(
    pairs: DataFrame,
    word_share: float = catalog.TRAIN_WORD_FRACTION,
    seed: int = catalog.SEED,
) -> DataFrame:
    """Assign each word to a split; a pair takes its words' ``split``, or ``lost`` if they differ.

    ``source_side`` and ``destination_side`` depend only on the seed and the word, with null treated
    as a distinct word. Train and test therefore have disjoint vocabularies, with no shuffle needed.
    """
    for endpoint, column in zip(ENDPOINTS, PAIR_COLUMNS):
        with_split = split_train_test(pairs, word_share, seed, by=[column])
        pairs = with_split.withColumn(f"{endpoint}_side", col("split"))
    same_split = col("source_side") == col("destination_side")
    return pairs.withColumn(
        "split", when(same_split, col("source_side")).otherwise(LOST)
    )


def binarize_labels(
    pairs: DataFrame,
    relations: Sequence[str] = catalog.MODELLED_RELATIONS,
    only: int | None = None,
) -> DataFrame:
    """Convert relation counts to 1 or 0, and unknown labels to null.

    If ``only`` is set, that value is replaced with 1 and all other labels are left unchanged.
    """
    if only is None:
        return pairs.withColumns(
            {relation: label_class(relation) for relation in relations}
        )
    label_exprs = {}
    for relation in relations:
        label = named(relation)
        positive = lit(1).cast(pairs.schema[relation].dataType)
        label_exprs[relation] = when(
            label.cast("string") == str(only), positive
        ).otherwise(label)
    return pairs.withColumns(label_exprs)


def cast_labels(
    pairs: DataFrame, relations: Sequence[str] = catalog.MODELLED_RELATIONS
) -> DataFrame:
    """Add ``<relation>_label`` for each relation: 1 if positive, 0 if negative, else null."""
    return pairs.withColumns(
        {label_column(name): label_class(name) for name in relations}
    )
