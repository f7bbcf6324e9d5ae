"""End-to-end tests for every corpus command, from input tables to output table."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from lexiloom.llm.commands import COMMANDS, main
from lexiloom.sources.tables import table_path
from tests.llm.corpus import read_stored_rows, split_words


@pytest.fixture(scope="module")
def docs(spark, tiny_dir):
    return spark.read.parquet(table_path(tiny_dir, "documents")).collect()


@pytest.fixture(scope="module")
def written(spark, tiny_dir, docs, tmp_path_factory):
    """Run all commands concurrently and return their output rows by command name."""
    output_dir = tmp_path_factory.mktemp("commands")
    flags = {
        "languages": ["--examples", table_path(tiny_dir, "documents")],
        "line-dedup": ["--min-run", "1", "--gram-lines", "1"],
        "decontaminate": ["--benchmark", table_path(tiny_dir, "benchmark")],
        "mix": [
            "--weights",
            f'{{"{docs[0].source}": 1}}',
            "--budget",
            "9",
            "--max-epochs",
            "3",
        ],
        "shard": ["--shards", "3"],
    }

    def run_command(name):
        input_path = table_path(
            tiny_dir, "conversations" if name == "chat" else "documents"
        )
        main([name, input_path, str(output_dir / name), *flags.get(name, [])])
        return spark.read.parquet(str(output_dir / name)).collect()

    with ThreadPoolExecutor(len(COMMANDS)) as pool:
        return dict(zip(COMMANDS, pool.map(run_command, COMMANDS)))


@pytest.mark.parametrize(
    "name, column",
    [
        ("languages", "lang_pred"),
        ("line-dedup", "n_removed"),
        ("substring-dedup", "n_removed"),
        ("fingerprints", "fingerprint"),
        ("licenses", "licenses"),
        ("shard", "shard"),
    ],
)
def test_non_filtering_commands_preserve_all_rows(written, docs, name, column):
    assert sorted(row.doc_id for row in written[name]) == sorted(
        row.doc_id for row in docs
    )
    assert any(row[column] for row in written[name])


def test_filtering_commands_drop_contaminated_and_duplicate_rows(
    written, docs, tiny_dir
):
    items = [text for (text,) in read_stored_rows(tiny_dir, "benchmark", "text")]
    clean_rows = [row for row in docs if not any(item in row.text for item in items)]
    assert sorted(written["decontaminate"]) == sorted(clean_rows)
    deduped = written["near-dedup"]
    assert len({row.text for row in deduped}) == len(deduped) and set(deduped) < set(
        docs
    )


def test_mix_repeats_weighted_source_up_to_max_epochs(written, docs):
    expected_ids = [
        row.doc_id
        for row in docs
        if row.source == docs[0].source and split_words(row.text)
    ]
    assert Counter(row.doc_id for row in written["mix"]) == Counter(expected_ids * 3)


def test_chat_writes_each_conversation_once(written, tiny_dir):
    conversations = read_stored_rows(tiny_dir, "conversations", "DISTINCT conv_id")
    assert sorted((row.conv_id,) for row in written["chat"]) == sorted(conversations)


def test_raises_if_output_exists(spark, tiny_dir, tmp_path):
    with pytest.raises(FileExistsError):
        main(["licenses", table_path(tiny_dir, "documents"), str(tmp_path)])
