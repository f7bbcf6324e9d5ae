"""A keyed Parquet table for streaming upserts whose cost scales with batch size, not table size."""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from lexiloom.execution.folders import join_path, list_names
from lexiloom.execution.joins import lookup
from lexiloom.execution.literals import literal_table
from lexiloom.execution.snapshots import Snapshot
from lexiloom.sources.versions import VersionedFolder

_MAX_ID_RANGES = 32


class UpsertTable:
    """A merge-on-read table: each batch is stored as a part, and ``merge`` combines rows by key.

    ``merge`` must give the same result however its input is grouped, e.g. latest row or sum.
    Compaction is tiered: every ``fan_in`` parts of one level are merged into one part of the next,
    so a read opens O(log batches) parts. Superseded parts are skipped but never deleted. Setting
    ``sorted_by`` to an integer id column lets reads by id skip unrelated files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in
        self._sorted_by = sorted_by

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Batches that are already stored are skipped, so replay is idempotent."""
        self._store(df, batch_id, batch_id)
        span = self._fan_in
        while (batch_id + 1) % span == 0:
            first_batch = batch_id + 1 - span
            self._store(self._scan(first_batch, batch_id), first_batch, batch_id)
            span *= self._fan_in

    def read(
        self, through: float = math.inf, ids: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key as of batch ``through``, which defaults to the latest batch.

        If ``ids`` (a single column of distinct ids) is given, only matching rows are read and merged.
        """
        return self._merge(self.unmerged(through, ids))

    def unmerged(
        self, through: float = math.inf, ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows, optionally filtered by ``ids``; a key may occur once per part."""
        df = self._scan(0, through)
        if ids is None:
            return df
        (id_column,) = ids.columns
        id_snapshot = Snapshot(ids, low=F.min(id_column), high=F.max(id_column))
        return lookup(
            df.filter(_build_id_range_filter(id_snapshot, id_column)),
            id_snapshot.frame,
            id_column,
            "left_semi",
        )

    def _store(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        part = self._part(first_batch, last_batch)
        if part.current() is None:
            merged = self._merge(df.to(StructType.fromDDL(self._schema)))
            with part.new_version() as path:
                (
                    merged.sort(self._sorted_by) if self._sorted_by else merged
                ).write.parquet(path)

    def _scan(self, start: int, through: float) -> DataFrame:
        """Read batches ``start`` to ``through`` from the most compacted committed parts."""
        names = " ".join(list_names(self._spark, self._path))
        batch_ranges = [
            (int(first), int(last))
            for first, last in re.findall(r"batches-(\d+)-(\d+)", names)
        ]
        paths = []
        for first, last in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if (
                first >= start
                and last <= through
                and (path := self._part(first, last).current())
            ):
                paths.append(path)
                start = last + 1
        if not paths:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _part(self, first_batch: int, last_batch: int) -> VersionedFolder:
        return VersionedFolder(
            self._spark,
            join_path(self._path, f"batches-{first_batch:09d}-{last_batch:09d}"),
        )


def _build_id_range_filter(ids: Snapshot, column: str) -> Column:
    """Build a predicate that covers ``ids`` with a few ranges, for Parquet predicate pushdown."""
    predicate = lit(False)
    if ids.rows:
        width = (ids.metrics["high"] - ids.metrics["low"]) / _MAX_ID_RANGES + 1
        ranges = ids.frame.groupBy(floor(col(column) / width)).agg(
            F.min(column), F.max(column)
        )
        for _, low, high in ranges.collect():
            predicate |= col(column).between(low, high)
    return predicate
