"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Line n-grams are hashed and each window's minimum is selected as a fingerprint, so two copies of a
long enough run are guaranteed to share one. Occurrences are matched by fingerprint and extended to
the left and right. Grouping on the hash of each extension handles all occurrences at once and
avoids pairwise comparisons. A run with too few lines for a window but enough words is fingerprinted
directly. Only DataFrame functions are used, and only the final join shuffles text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lexiloom.execution.joins import LookupJoin, lookup
from lexiloom.execution.snapshots import Snapshot
from lexiloom.llm.documents import document_key, pack_rows, text_or_empty, unpack_rows

_INLINE_WHITESPACE = " \t\r\x0b\f"
_WORD_BYTES = 10


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, gram_lines: int = 2, min_words: int = 8
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the earliest occurrence.

    To exclude chance matches, a run must have at least ``min_run`` lines or ``min_words`` words.
    A line counts as at least one word per ten bytes, since some writing systems have no spaces.

    Occurrences are ordered by document id, then line number, and are detected on the original
    input. ``gram_lines`` is the number of lines per fingerprint and affects only performance.
    Leading and trailing whitespace is ignored. Blank lines neither count toward nor break a run,
    and are removed only from inside one.

    Every row is returned with its remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed_runs`` as zero-based ``(start, length)`` line ranges. Null text stays null and has no
    lines. Null ids sort last. Rows with the same id and text are treated as one document; different
    texts with the same id are ordered by hash. Texts are never truncated, other columns pass
    through, and empty input produces empty output.
    """
    if not 1 <= gram_lines <= min_run or min_words < 1:
        raise ValueError("gram_lines must be from 1 to min_run, and min_words positive")
    # Salt the join key with the source partition id to avoid skew from frequent lines.
    positions = _winnow(docs, min_run, gram_lines, min_words)
    fingerprints = Snapshot(positions.withColumn("lane", spark_partition_id()))
    counts = fingerprints.frame.groupBy("fingerprint").agg(
        count("*").alias("count"), collect_set("lane").alias("lanes")
    )
    repeated = counts.filter("count > 1").select(
        "fingerprint", explode("lanes").alias("lane")
    )
    matches = fingerprints.frame.join(
        repeated.hint("merge"), ["fingerprint", "lane"], "left_semi"
    )
    runs = fingerprints.replace(_extend_matches(matches, min_run))

    join_keys = ["fingerprint", "extension"]
    position = struct("doc", "first")
    earliest = runs.frame.groupBy(*join_keys).agg(F.min(position).alias("earliest"))
    duplicates = lookup(runs.frame, earliest, join_keys).filter(
        position > col("earliest")
    )
    intervals = _normalize_intervals(collect_set(struct("first", "last"))).alias("cuts")
    deletions = runs.replace(duplicates.groupBy("doc").agg(intervals)).frame
    return _remove_marked_lines(
        LookupJoin(pack_rows(docs), deletions, "doc", grows=True).join(
            deletions, "left"
        )
    )


def _winnow(
    docs: DataFrame, min_run: int, gram_lines: int, min_words: int
) -> DataFrame:
    """Return ``(doc, fingerprint, around)``: each window's minimum hash and surrounding lines.

    Runs shorter than ``min_run`` lines with at least ``min_words`` words are also included, without
    surrounding lines.
    """
    window_size = min_run - gram_lines + 1
    lines, grams = col("lines"), col("grams")

    def build_line_struct(line: Column, line_number: Column) -> Column:
        token_count = size(split(line, r"\s+", min_words))
        num_words = greatest(token_count, floor(octet_length(line) / _WORD_BYTES))
        return struct(
            line_number.alias("no"),
            xxhash64(line).alias("hash"),
            num_words.alias("words"),
        )

    def start_positions(length: int) -> Column:
        return sequence(lit(1), size(lines) - length + 1)

    def find_min_position(start: Column) -> Column:
        candidates = F.slice(grams, start, window_size)
        return (start + array_position(candidates, array_min(candidates)) - 1).cast(
            "int"
        )

    def build_fingerprint(position: Column) -> Column:
        context_start = greatest(position - window_size + 1, lit(1))
        context = F.slice(lines, context_start, position + min_run - context_start)
        return struct(
            element_at(grams, position).alias("fingerprint"), context.alias("around")
        )

    trimmed = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_INLINE_WHITESPACE))
    )
    hashed = transform(trimmed, build_line_struct)
    non_blank = F.filter(hashed, lambda line: line["hash"] != xxhash64(lit("")))
    # The explode prevents downstream expressions from splitting and hashing each text again.
    doc_lines = docs.select(
        document_key().alias("doc"), explode(array(non_blank)).alias("lines")
    )
    gram_hashes = transform(
        start_positions(gram_lines),
        lambda start: xxhash64(F.slice(lines, start, gram_lines)["hash"]),
    )
    min_positions = array_distinct(
        transform(start_positions(min_run), find_min_position)
    )
    has_window = size(lines) >= min_run
    winnowed = when(has_window, transform(min_positions, build_fingerprint)).otherwise(
        array()
    )
    short_runs = [
        _fingerprint_runs_with_min_words(lines, length, min_words)
        for length in range(1, min_run)
    ]
    with_grams = doc_lines.withColumn("grams", when(has_window, gram_hashes))
    return with_grams.select("doc", inline(concat(winnowed, *short_runs)))


def _fingerprint_runs_with_min_words(
    lines: Column, length: int, min_words: int
) -> Column:
    """Return ``(fingerprint, around)`` for ``length``-line runs of at least ``min_words`` words."""

    def has_min_words(start: Column) -> Column:
        word_counts = (
            element_at(lines, start + offset)["words"] for offset in range(length)
        )
        return sum(word_counts) >= min_words

    def build_fingerprint(start: Column) -> Column:
        run = F.slice(lines, start, length)
        fingerprint = xxhash64(lit(length), run["hash"])
        return struct(fingerprint.alias("fingerprint"), run.alias("around"))

    starts = F.filter(sequence(lit(1), size(lines) - length + 1), has_min_words)
    return when(size(lines) >= length, transform(starts, build_fingerprint)).otherwise(
        array()
    )


def _extend_matches(matches: DataFrame, min_run: int) -> DataFrame:
    """Extend each match to ``min_run`` lines, using every combination of left and right context.

    The extensions shared by two occurrences overlap and together cover the full duplicate run.
    Shorter matches were selected by word count and are not extended.
    """
    length = least(size("around"), lit(min_run))

    def build_extension(start: Column) -> Column:
        run = F.slice("around", start, length)
        return struct(
            xxhash64(lit(min_run), run["hash"]).alias("extension"),
            run[0]["no"].alias("first"),
            element_at(run, -1)["no"].alias("last"),
        )

    starts = sequence(lit(1), size("around") - length + 1)
    return matches.select(
        "doc", "fingerprint", inline(transform(starts, build_extension))
    )


def _normalize_intervals(intervals: Column) -> Column:
    """Sort starts and ends independently, removing nesting while covering the same lines."""
    return zip_with(
        sort_array(intervals["first"]),
        sort_array(intervals["last"]),
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _remove_marked_lines(marked: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals in the sorted ``cuts`` and remove their lines."""
    intervals = col("cuts")
    lines = col("lines")
    removed = col("removed")

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["last"] + 1 < right["first"], lit(True))

    starts = F.filter(
        intervals, lambda interval, index: has_gap(get(intervals, index - 1), interval)
    )["first"]
    ends = F.filter(
        intervals, lambda interval, index: has_gap(interval, get(intervals, index + 1))
    )["last"]
    merged = zip_with(
        starts,
        ends,
        lambda first, last: struct(
            first.alias("start"), (last - first + 1).alias("length")
        ),
    )
    prepared = marked.select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce(merged, array()).alias("removed"),
    )
    retained_runs = zip_with(
        array_prepend(transform(removed, lambda run: run["start"] + run["length"]), 0),
        array_append(removed["start"], size(lines)),
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    return unpack_rows(
        prepared,
        text=array_join(flatten(retained_runs), "\n"),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_removed=aggregate(removed["length"], lit(0), lambda acc, x: acc + x).cast(
            "long"
        ),
        removed_runs=removed,
    )
