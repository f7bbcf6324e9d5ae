"""Jobs that write a new version of an existing pair dataset without modifying the original."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    least,
    length,
    lit,
    struct,
    when,
)

from lexiloom import catalog
from lexiloom.catalog import MODELLED_RELATIONS, PAIR_COLUMNS, SPLITS, TEST, TRAIN
from lexiloom.execution.folders import join_path, require_new_path
from lexiloom.execution.snapshots import materialize
from lexiloom.functions.columns import named
from lexiloom.functions.labels import label_class
from lexiloom.operators.pairs import LOST, split_by_word, split_train_test
from lexiloom.plans.dataset import DatasetOptions, published_pairs
from lexiloom.plans.results import JobResult, quarantine_path
from lexiloom.sources.csv_files import STANDARD_ESCAPE, read_pairs, write_pairs_csv
from lexiloom.sources.splits import SplitPaths
from lexiloom.sources.tables import table_path, write_table


@dataclass(frozen=True)
class WordSplit:
    """All rows with each word's assigned split, plus row and distinct pair counts per split."""

    rows: DataFrame
    sizes: dict[str, tuple[int, int]]

    def summary(self) -> str:
        """Return the row and pair counts for train, test and lost, one split per line."""
        sizes = self.sizes.items()
        return "\n".join(
            f"{split}: {rows} rows, {pairs} pairs" for split, (rows, pairs) in sizes
        )


def resplit_by_word(
    spark: SparkSession,
    pair_paths: SplitPaths,
    output_dir: str,
    train_word_fraction: float = catalog.TRAIN_WORD_FRACTION,
    seed: int = catalog.SEED,
    single_file: bool = False,
    escape: str = STANDARD_ESCAPE,
) -> WordSplit:
    """Write ``train`` and ``test`` splits with disjoint vocabularies, and excluded pairs to ``lost``.

    This prevents a model from scoring well on the test set by memorising words.
    """
    require_new_path(spark, output_dir)
    pairs = split_by_word(
        read_pairs(spark, pair_paths, escape), train_word_fraction, seed
    )
    split_dirs = {split: join_path(output_dir, split) for split in (*SPLITS, LOST)}
    write_pairs_csv(
        pairs.drop("row_no", "source_side", "destination_side"), split_dirs, single_file
    )
    split_counts = pairs.groupBy("split").agg(
        count("*"), count_distinct(struct(*PAIR_COLUMNS))
    )
    sizes = {
        split: (row_count, pair_count)
        for split, row_count, pair_count in split_counts.collect()
    }
    return WordSplit(pairs, dict.fromkeys(split_dirs, (0, 0)) | sizes)


def refresh_dataset(
    spark: SparkSession,
    pair_paths: SplitPaths,
    dump_path: str,
    vectors_path: str,
    output_dir: str,
    relations: Sequence[str] = MODELLED_RELATIONS,
    weight_threshold: float = catalog.RELIABLE_WEIGHT,
    options: DatasetOptions = DatasetOptions(),
    escape: str = STANDARD_ESCAPE,
) -> JobResult:
    """Update a published dataset from a newer dump, preserving existing split assignments.

    A label changes only where the dump has an edge of that relation; ``changes.parquet`` lists the
    old and new values. Existing pairs are deduplicated, with positive labels and the train split
    taking precedence. New pairs are assigned a pseudo-random split. Existing rows with a null or
    empty name are quarantined.
    """
    require_new_path(spark, output_dir)
    existing = read_pairs(spark, pair_paths, escape)
    incoming = published_pairs(
        spark,
        dump_path,
        vectors_path,
        output_dir,
        relations,
        weight_threshold,
        options.strict,
    )
    has_names = least(*[coalesce(length(name), lit(0)) for name in PAIR_COLUMNS]) > 0
    rejected = existing.filter(~has_names).withColumn(
        "reason", lit("a name is null or empty")
    )
    rejected_count = write_table(rejected, quarantine_path(output_dir, "pairs")).count()

    refreshed = materialize(
        _merge_labels(existing.filter(has_names), incoming.rows, relations, options)
    )
    dataset = refreshed.select("split", *PAIR_COLUMNS, *map(named, relations))
    write_pairs_csv(dataset, output_dir, options.single_file)
    write_table(
        refreshed.select(*PAIR_COLUMNS, inline("changes")),
        table_path(output_dir, "changes"),
    )
    return JobResult(refreshed, incoming.set_aside + rejected_count)


def _merge_labels(
    existing: DataFrame,
    incoming: DataFrame,
    relations: Sequence[str],
    options: DatasetOptions,
) -> DataFrame:
    """Return one row per pair, with ``old_split``, ``split``, the merged labels and ``changes``."""
    deduplicated = existing.groupBy(*PAIR_COLUMNS).agg(
        when(bool_or(col("split") == TRAIN), TRAIN).otherwise(TEST).alias("old_split"),
        struct(*[F.max(label_class(name)).alias(name) for name in relations]).alias(
            "old"
        ),
    )
    joined = deduplicated.join(incoming, list(PAIR_COLUMNS), "full")
    is_existing = isnotnull("old_split")
    labels, changes = {}, []
    for name in sorted(relations):
        old_label = col("old")[name]
        labels[name] = new_label = coalesce(
            named(name), when(is_existing, old_label).otherwise(0)
        )
        change = struct(
            lit(name).alias("relation"),
            old_label.alias("old_value"),
            new_label.alias("new_value"),
        )
        changes.append(when(is_existing & ~old_label.eqNullSafe(new_label), change))
    return split_train_test(joined, options.train_share, options.seed).select(
        *PAIR_COLUMNS,
        "old_split",
        coalesce("old_split", "split").alias("split"),
        *[labels[name].alias(name) for name in relations],
        array_compact(array(*changes)).alias("changes"),
    )
