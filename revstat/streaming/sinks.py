"""Exactly-once micro-batch sinks and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstat.sources.storage import completed, next_numbered


class EpochLog:
    """A table written as one Parquet folder per micro-batch (``epoch=<id>``).

    A batch that is replayed after a failure is written again beside its first
    version, and readers take the newest finished version of every batch, so
    the table reads as if the batch had run once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(next_numbered(batch.sparkSession, f"{self.path}/epoch={int(epoch_id)}"))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches; before the first one an empty table of ``schema``.  Unreadable data is an error."""
        newest = {p.rsplit("/", 1)[0]: p for p in completed(spark, f"{self.path}/epoch=*/version=*")}
        if schema is not None and not newest:
            return spark.createDataFrame([], schema + ", epoch bigint")
        return spark.read.option("basePath", self.path).parquet(*newest.values()).drop("version")

    def latest(self, spark: SparkSession, keys: list[str], schema: str | None = None) -> DataFrame:
        """The value of the latest batch for every key."""
        df = self.read(spark, schema)
        values = [c for c in df.columns if c not in keys and c != "epoch"]
        best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def rows(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All rows of all batches, without the batch id."""
        return self.read(spark, schema).drop("epoch")
