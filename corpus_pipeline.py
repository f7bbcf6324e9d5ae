"""Five-stage pipeline that turns raw documents into balanced training shards.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. All stages except
the last preserve the input columns. Every stage handles nulls in any column, empty and very long
texts, ties, duplicate rows, extra columns and empty tables; see the underlying operator's docstring
for the behaviour in each case.
"""

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from lexiloom.execution.folders import Scratch, require_new_path
from lexiloom.execution.partitions import ensure_parallelism
from lexiloom.execution.session import get_session
from lexiloom.execution.snapshots import temporary_snapshots
from lexiloom.llm.decontamination import drop_contaminated
from lexiloom.llm.documents import read_corpus_table
from lexiloom.llm.language import keep_known_languages, fit_prototypes
from lexiloom.llm.mixing import mixed_documents
from lexiloom.llm.queries import SHARDS, plan_standard_mix
from lexiloom.llm.sharding import assign_shards, write_shards
from lexiloom.llm.simhash import drop_near_duplicates
from lexiloom.sources.tables import write_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language prototypes on labelled documents; drop null, letterless or unmatched texts."""
    return keep_known_languages(ensure_parallelism(docs), fit_prototypes(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash cluster to its lowest-id row. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Drop texts with no words."""
    return mixed_documents(docs, plan_standard_mix(docs))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column. Identical texts get the same shard; null is treated as empty."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output."""
    *_, (_, sharded) = run_stages(spark, sf_dir)
    return sharded


def run_stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and output, materialized in the shared directory.

    Once a stage's output is written, its temporary snapshots and the previous output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = Scratch(spark, name)
        with temporary_snapshots():
            docs = write_table(stage(spark, docs, sf_dir), output.path)
        if previous_output:
            previous_output.discard()
        previous_output = output
        yield name, docs


def main(argv: list[str] | None = None) -> None:
    """Run all stages over a data folder, and write the result as one Parquet folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = get_session()
    require_new_path(spark, args.output)
    for name, docs in run_stages(spark, args.data):
        print(f"{name}: {docs.count()} rows", flush=True)
    write_shards(docs, args.output)


if __name__ == "__main__":
    main()
