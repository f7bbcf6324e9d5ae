"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. Slot ``i`` of the mix maps the ``i``-th van der Corput point through the sources'
cumulative weights, and a source's ``k``-th slot receives its ``k``-th block. Both the full mix and
any contiguous range of it therefore match the source proportions to within a few blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from lexiloom.execution.joins import lookup
from lexiloom.execution.running import with_prefix_sum
from lexiloom.execution.snapshots import Snapshot, materialize
from lexiloom.functions.columns import total
from lexiloom.llm.documents import (
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
    word_count,
)

# Points per bucket, used to turn the point-to-source range join into an equi-join.
_CELL_SIZE = 1024
_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixPlan:
    """A metadata-only mix plan. Use ``mixed_documents`` or ``mixed_blocks`` to fetch the text.

    ``documents`` has one row per input row: ``row_no, doc, size, source_size, target``. ``pieces``
    has one row per document segment in a block: ``slot, position`` (in the block), ``row_no, doc,
    size, epoch, first_word, words``. The ``doc`` key contains ``source`` and ``key.doc_id``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, first_slot)`` per row."""
        usage_by_row = self.pieces.groupBy("row_no").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage_by_row, "row_no", "left").select(
            "doc.key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "doc.source",
            "first_slot",
        )


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_prefix_sum(sources, "rank", lit(1), [asc_nulls_last("source")])
    weight = lit(list(map(float, cycle)))[(col("rank") % len(cycle)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count to sources by ``(source, weight)`` rows.

    No document is used more than ``max_epochs`` times; a source's shortfall is redistributed to the
    others by weight. Each source contributes its target, rounded to a whole word, so its last block
    may be partial and its last document truncated. Slots near the end stay empty once their source
    is exhausted.

    Null is a valid source. Sources without a positive weight contribute nothing, and duplicate
    weight entries are summed. Texts that are null or have no words have size 0 and are never
    sampled. Duplicate rows and rows without an id count as separate documents. The plan depends on
    the rows and the seed, not on row order or partitioning; empty input produces an empty plan.
    Long texts span multiple blocks, and other columns are ignored.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            _mix_key().alias("doc"),
            struct("source").alias("origin"),
            word_count(text_or_empty()).alias("size"),
        )
    )
    quota = F.round("target").cast("long")
    sources = Snapshot(
        _allocate_source_targets(doc_sizes, weights, budget, max_epochs).withColumns(
            {"quota": quota, "blocks": ceil(quota / block_words)}
        ),
        blocks=total("blocks"),
    )
    documents = lookup(doc_sizes, sources.frame, "origin")
    blocks = _split_into_blocks(documents, block_words, seed)
    schedule = _schedule_blocks(sources.frame, sources.metrics["blocks"])
    segments = blocks.join(schedule, ["origin", "block"]).select(
        "slot", "position", "row_no", "doc", "size", "epoch", "first_word", "words"
    )
    return MixPlan(
        documents.select("row_no", "doc", "size", "source_size", "target"), segments
    )


def mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which it is sampled.

    The document at which a source reaches its target is truncated to the sampled words. Rows with
    the same id, source and text are treated as interchangeable.
    """
    doc_epochs = mix.pieces.groupBy("row_no", "doc", "size", "epoch").agg(
        F.sum("words").alias("words")
    )
    text = col("row.text")
    prefix = array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, col("words").cast("int")), ""
    )
    sampled_text = when(col("words") < col("size"), prefix).otherwise(text)
    return unpack_rows(_join_document_rows(doc_epochs, docs, mix), text=sampled_text)


def mixed_blocks(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return ``(slot, source, texts)``: each block's text segments, to be read in slot order."""
    segment = struct("slot", "position", "first_word", "words")
    doc_segments = mix.pieces.groupBy("row_no", "doc").agg(
        collect_list(segment).alias("stretches")
    )
    tokenized = _join_document_rows(
        doc_segments, docs.select("doc_id", "source", "text"), mix
    ).select(
        "doc.source",
        split("row.text", _WORD_END_PATTERN).alias("all_words"),
        "stretches",
    )
    first_word, num_words = (col(name).cast("int") for name in ("first_word", "words"))
    text = array_join(F.slice("all_words", first_word + 1, num_words), "").alias("text")
    sorted_segments = sort_array(collect_list(struct("position", text)))
    segments = tokenized.select("source", "all_words", inline("stretches"))
    return segments.groupBy("slot", "source").agg(
        sorted_segments["text"].alias("texts")
    )


def _mix_key() -> Column:
    return struct("source", document_key().alias("key"))


def _join_document_rows(
    plan_rows: DataFrame, docs: DataFrame, mix: MixPlan
) -> DataFrame:
    doc_rows = pack_rows(docs, _mix_key()).dropDuplicates(["doc"])
    return lookup(plan_rows, doc_rows, "doc", sample=mix.documents)


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling, redistributing capped sources' shortfall."""
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        total(weight.cast("double"), (weight > 0) & ~isnan(weight)).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = Snapshot(
        source_sizes.join(source_weights, "origin", "left").fillna(0),
        words=total("source_size"),
    )
    target_words = budget * sources.metrics["words"]
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= words_per_weight * weight)
        capped_words, uncapped_weight = sources.frame.agg(
            total(capacity, is_capped), total(weight, ~is_capped)
        ).first()
        if (
            not uncapped_weight
            or (target_words - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.frame.withColumn(
                "target", least(capacity.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (target_words - capped_words) / uncapped_weight


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source once per epoch, truncate to its quota and split at block boundaries."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")) - 1)
    doc_epochs = documents.filter("size > 0 AND quota > 0").select(
        "origin", "quota", "row_no", "doc", "size", explode(epochs).alias("epoch")
    )
    shuffled = doc_epochs.withColumn("draw", xxhash64(lit(seed), "epoch", "doc"))
    sort_keys = ["epoch", "draw", "doc", "row_no"]
    with_offsets = with_prefix_sum(
        shuffled, "start", col("size"), sort_keys, within=["origin"]
    )

    start = col("start")
    stop = least(col("start") + col("size"), "quota")
    block_ids = sequence(floor(start / block_words), floor((stop - 1) / block_words))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return (
        with_offsets.filter(start < col("quota"))
        .withColumn("block", explode(block_ids))
        .withColumn("position", segment_start - block_start)
        .withColumn("first_word", segment_start - start)
        .withColumn("words", least(stop, block_start + block_words) - segment_start)
    )


def _schedule_blocks(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``(origin, block, slot)``, mapping each source's blocks to slots in the mix.

    The first 2^n van der Corput points are the multiples of 2^-n, in bit-reversed order. With at
    least as many points as blocks, every source therefore gets a slot for each of its blocks.
    """
    num_bits = max(num_blocks - 1, 1).bit_length()
    num_points = 1 << num_bits

    def scale_to_point(cumulative_expr: str) -> Column:
        return expr(
            f"CAST({cumulative_expr} AS DECIMAL(19, 0)) * {num_points} DIV {max(num_blocks, 1)}"
        )

    active_sources = sources.filter("blocks > 0").select("origin", "blocks")
    intervals = with_prefix_sum(
        active_sources, "before", col("blocks"), ["origin"]
    ).select(
        "origin",
        scale_to_point("before").alias("low"),
        (scale_to_point("before + blocks") - 1).alias("high"),
    )
    cell_ids = sequence(floor(col("low") / _CELL_SIZE), floor(col("high") / _CELL_SIZE))
    cells = materialize(intervals.withColumn("cell", explode(cell_ids)))

    reversed_bits = conv(reverse(lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast(
        "long"
    )
    slots = (
        sources.sparkSession.range(num_points)
        .toDF("slot")
        .withColumn("point", reversed_bits)
    )
    source_slots = lookup(
        slots.withColumn("cell", floor(col("point") / _CELL_SIZE)), cells, "cell"
    )
    source_slots = source_slots.filter("point BETWEEN low AND high").select(
        "origin", "slot"
    )
    return with_prefix_sum(source_slots, "block", lit(1), ["slot"], within=["origin"])
