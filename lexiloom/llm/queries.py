"""Queries that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars) and
``benchmark`` (item_id, text). As in ``lexiloom.queries``, a ``*_SQL`` constant provides the
equivalent DuckDB query wherever the result can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from lexiloom.execution.partitions import ensure_parallelism
from lexiloom.execution.snapshots import materialize
from lexiloom.llm import language, licenses, mixing, sharding, simhash
from lexiloom.llm.decontamination import find_contamination
from lexiloom.llm.documents import read_corpus_table, text_or_empty
from lexiloom.llm.line_dedup import remove_repeated_lines
from lexiloom.llm.substring_dedup import remove_repeated_substrings

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS = 40


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus, with source weights 3, 1 and 2 assigned round-robin."""
    weights = mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_BUDGET, MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(_read_documents(spark, data_dir)).usage()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    prototypes = language.fit_prototypes(
        read_corpus_table(spark, data_dir).filter(~held_out)
    )
    return language.identify_language(
        _read_documents(spark, data_dir), prototypes
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts.

    ``law`` is the balancing metric. Adding a shard requires a new plan, so ``grown_shard`` is null.
    """
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        sharding.stored_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_sizes), SHARDS, col("text_hash"), col("size")
    )
    return sharding.assign_slots(sharded, "doc_id", "text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, list(no) OVER below AS nos, list(bare) OVER below AS bares,
           list(greatest(len(regexp_extract_all(bare, '[^ \t-\r]+')), strlen(bare) // 10))
               OVER below AS words
    FROM (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM lines)
    WHERE bare <> ''
    WINDOW below AS (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, nos[1] AS first, nos[n] AS last, bares[1:n] AS run
    FROM ahead, range(1, 4) AS lengths(n) WHERE n = 3 OR list_sum(words[1:n]) >= 8
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS no, true AS gone
    FROM (SELECT * FROM runs WHERE last IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1)
)
SELECT doc_id, count(no) AS n_lines, count(gone) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (gone IS NULL), min(left(line, 0)))
           AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, no)
GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate runs of at least 3 lines or 8 words removed."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 10% of its characters edited."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), items).select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by SimHashes of 4-word shingles within Hamming distance 4."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS parts FROM documents)
), windows AS (
    SELECT doc_id, no, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS length
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(no, no + 13)) AS no, true AS gone
    FROM (SELECT * FROM windows WHERE length = 13
          QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
)
SELECT doc_id, count(no) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY no) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, no)
GROUP BY doc_id
"""


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document for repeating 13-word windows of earlier documents."""
    cleaned = remove_repeated_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    text_hash = sha2(_collapse_whitespace(text_or_empty()), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and detected license notices."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "notices")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir))


def _collapse_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))
