"""Check shuffles and Python UDF placement in the operators' physical plans."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit, when

from lexiloom.execution.snapshots import materialize
from lexiloom.llm import queries
from lexiloom.llm.chat import format_conversations
from lexiloom.llm.decontamination import drop_contaminated, find_contamination
from lexiloom.llm.documents import read_corpus_table
from lexiloom.llm.language import (
    identify_language,
    keep_known_languages,
    fit_prototypes,
)
from lexiloom.llm.licenses import scan_licenses
from lexiloom.llm.line_dedup import remove_repeated_lines
from lexiloom.llm.sharding import assign_shards
from lexiloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.plans import assert_scalable, get_physical_plan, watching_writes
from tests.test_execution import largest_task_share

FILTERS = {
    "known": lambda docs, _: keep_known_languages(docs, fit_prototypes(docs)),
    "scored": lambda docs, _: identify_language(docs, fit_prototypes(docs)).where(
        "score > 0.5"
    ),
    "clean": drop_contaminated,
    "leaking": lambda docs, benchmark: find_contamination(docs, benchmark).where(
        "size(matches) > 0"
    ),
    "unlicensed": lambda docs, _: scan_licenses(docs).where("size(licenses) = 0"),
}


def collect_plans(build_df):
    dfs = []
    with watching_writes(dfs.append):
        dfs.append(build_df())
    for df in dfs:
        assert_scalable(df)
    return [get_physical_plan(df) for df in dfs]


@pytest.mark.parametrize(
    "operator, table",
    [(remove_repeated_lines, "documents"), (format_conversations, "conversations")],
)
def test_relational_operators_use_no_python_udfs(spark, tiny_dir, operator, table):
    plans = collect_plans(lambda: operator(read_corpus_table(spark, tiny_dir, table)))
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(plans))


@pytest.mark.parametrize(
    "query",
    [queries.predicted_languages, queries.benchmark_leaks, queries.declared_licenses],
)
def test_scans_evaluate_udf_once_without_hash_shuffle(spark, tiny_dir, query):
    plan = collect_plans(lambda: query(spark, tiny_dir))[-1]
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize("keep", FILTERS.values(), ids=FILTERS)
def test_filters_evaluate_udf_once_after_repartition(spark, tiny_dir, keep):
    docs, benchmark = (
        read_corpus_table(spark, tiny_dir, name) for name in ("documents", "benchmark")
    )
    after, before = get_physical_plan(keep(docs.repartition(5), benchmark)).split(
        "RoundRobinPartitioning(5)"
    )
    assert after.count("ArrowEvalPython") == 1 and "ArrowEvalPython" not in before


def test_dropping_near_duplicates_shuffles_each_side_once(spark, tiny_dir, as_if_large):
    plan = collect_plans(
        lambda: drop_near_duplicates(read_corpus_table(spark, tiny_dir))
    )[-1]
    assert len(re.findall(r"hashpartitioning\((cast\()?doc#", plan)) == 2


@pytest.mark.parametrize(
    "operator",
    [remove_repeated_lines, near_duplicate_groups, lambda docs: assign_shards(docs, 4)],
)
def test_heavily_duplicated_row_does_not_skew_tasks(
    spark, setting, as_if_large, operator
):
    doc_id = when(col("id") % 3 > 0, col("id")).otherwise(99_999)
    text = concat(lit("a\nb\nc\n"), doc_id.cast("string"))
    docs = materialize(
        spark.range(6000).select(doc_id.alias("doc_id"), text.alias("text"))
    )
    result = operator(docs)
    with setting("spark.sql.adaptive.enabled", "false"):
        assert largest_task_share(result) < 0.22
