"""Check that operators return the same rows when Spark recomputes lost shuffle output."""

from collections import Counter

import pytest

from lexiloom.execution.threads import map_concurrently
from lexiloom.llm import queries
from lexiloom.llm.chat import format_conversations
from lexiloom.llm.documents import read_corpus_table
from lexiloom.llm.fingerprints import fingerprint_documents
from tests.settings import losing_shuffles

SHUFFLING = (
    queries.source_mix,
    queries.predicted_languages,
    queries.shard_layout,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.deduplicated_substrings,
    lambda spark, data_dir: fingerprint_documents(read_corpus_table(spark, data_dir)),
    lambda spark, data_dir: format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ),
)


@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_shuffle_loss(spark, tiny_dir):
    def collect_rows(query):
        return Counter(map(repr, query(spark, tiny_dir).collect()))

    expected = map_concurrently(spark, collect_rows, SHUFFLING)
    with losing_shuffles(spark):
        assert map_concurrently(spark, collect_rows, SHUFFLING) == expected
