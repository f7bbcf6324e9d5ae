"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lexiloom.execution.snapshots import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, prose, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A synthetic benchmark question.
QUESTION = "Which of the seven bridges of Kalmira was built first, and by whom?"


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    items = documents(spark, [(1, QUESTION), (2, None)], "item_id long, text string")
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_each_stage_handles_edge_case_rows(spark, benchmark_dir):
    rng = random.Random(1)
    texts = {n: prose(rng, 150, "aeiklmn") for n in range(30)}
    texts[30] = prose(rng, 200_000, "aeiklmn")
    texts |= {
        None: prose(rng, 99, "aeiklmn"),
        40: None,
        41: "",
        42: "1 2 3",
        43: "αβγ δεζ",
    }
    texts |= {
        50: texts[0],
        51: texts[30] + " mail",
        60: f"{prose(rng, 99, 'aeiklmn')} {QUESTION}",
    }
    rows = [
        (n, text, None if n in (3, 43) else "aa", rng.choice(["a", "b", None]), None)
        for n, text in texts.items()
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows + rows[:2], DOCUMENTS_SCHEMA)
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, benchmark_dir))
        assert docs.columns[: len(columns)] == columns
        results.append(docs.collect())
    corpus.assert_conflicting_columns_preserved(docs)

    lang_filtered, deduped, decontaminated, mixed, sharded = (
        Counter(r.doc_id for r in rs) for rs in results
    )
    original_ids = [*range(31), None]
    assert lang_filtered == Counter([*original_ids, 0, 1, 50, 51, 60])
    assert deduped == Counter([*original_ids, 60]) and decontaminated == Counter(
        original_ids
    )
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and sharded == mixed
    )
    words_before_mix, words_after_mix = (
        sum(len(split_words(row.text)) for row in rs) for rs in results[2:4]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2)
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert len({(row.text, row.shard) for row in results[4]}) == len(
        {r.text for r in results[4]}
    )


def test_empty_corpus_returns_no_rows(spark, benchmark_dir):
    assert corpus_pipeline.run(spark, benchmark_dir).collect() == []


def test_main_writes_clean_documents_to_all_shards(spark, tiny_dir, output, capsys):
    corpus_pipeline.main([tiny_dir, output])
    rows = spark.read.parquet(output).collect()
    report = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert list(report) == [name for name, _ in corpus_pipeline.STAGES]
    assert report["sharding"] == f"{len(rows)} rows"
    items = [text for (text,) in corpus.read_stored_rows(tiny_dir, "benchmark", "text")]
    assert {row.shard for row in rows} == set(range(40))
    assert not any(item in row.text for item in items for row in rows)
    assert len({(row.text, row.doc_id) for row in rows}) == len(
        {row.text for row in rows}
    )
