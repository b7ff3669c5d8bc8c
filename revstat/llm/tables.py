"""Results of one job that later steps read again."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from revstat.sources.storage import matching, run_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m"):
    """Hand rows to Python in batches of at most about ``size``, unless the session sets a size itself.

    Spark's batches hold 10,000 rows.  With long texts, the buffers and copies
    of such a batch take hundreds of megabytes, outside the JVM's heap and in
    the Python workers, which keep that memory for later steps.
    """
    own = spark.conf.get(BATCH_BYTES, None)
    if own is None:
        spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(BATCH_BYTES)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table in the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the step it was working on.
    """
    path = run_folder(frame.sparkSession, name)
    with small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def handed_out(frame: DataFrame, name: str) -> list[str]:
    """Write ``frame`` as Parquet files and give every executor a copy of them.

    Tasks open them by the returned names, in the order of the rows, through
    ``SparkFiles.get``.  The copies stay until the application ends.
    """
    spark = frame.sparkSession
    path = run_folder(spark, name)
    with small_batches(spark):
        frame.write.parquet(path)
    files = matching(spark, f"{path}/part-*")
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]
