"""Monitor class balance and corrupt line counts as feature files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from lexiloom.catalog import PROFILED_RELATIONS
from lexiloom.execution.folders import join_path
from lexiloom.execution.literals import literal_table
from lexiloom.functions.columns import explode_rows
from lexiloom.functions.labels import label_class
from lexiloom.sources.feature_files import parse_feature_lines
from lexiloom.sources.versions import VersionedFolder
from lexiloom.streaming.arrivals import for_each_batch

_SCHEMA = (
    "split string, relation string, records bigint, corrupt_lines bigint, positives bigint, "
    "unknowns bigint, rate double"
)


def label_rates(
    lines: DataFrame, relations: Sequence[str] = PROFILED_RELATIONS
) -> DataFrame:
    """Count records, corrupt lines and labels per split and relation (batch or streaming)."""
    records = parse_feature_lines(
        lines.select("split", "line"), relations, vectors=False
    )
    labels = explode_rows(
        {"relation": name, "label": label_class(name)} for name in relations
    )
    return (
        records.select("split", isnull("reason").alias("is_record"), labels)
        .groupBy("split", "relation")
        .agg(
            count_if("is_record").alias("records"),
            count_if(~col("is_record")).alias("corrupt_lines"),
            count_if(col("label") == 1).alias("positives"),
            count_if(col("is_record") & isnull("label")).alias("unknowns"),
        )
        .withColumn("rate", try_divide("positives", "records"))
    )


class LabelRates:
    """Running label counts, published under ``output`` after every micro-batch.

    The streaming state is one row per split and relation. Each version holds the complete counts,
    so replaying a batch does not double-count.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._versions = VersionedFolder(spark, join_path(output, "rates"))

    def start(
        self,
        lines: DataFrame,
        relations: Sequence[str] = PROFILED_RELATIONS,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating a stream of ``(split, line)``, resuming from the last checkpoint."""
        rates = label_rates(lines, relations)
        return for_each_batch(
            rates, self._output, self._publish, interval, mode="complete"
        )

    def read(self) -> DataFrame:
        """Return the most recently published counts."""
        version_path = self._versions.current()
        if version_path is None:
            return literal_table(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(version_path)

    def _publish(self, rates: DataFrame, batch_id: int) -> None:
        with self._versions.new_version() as version_path:
            rates.withColumn("batch_id", lit(batch_id)).write.parquet(version_path)
