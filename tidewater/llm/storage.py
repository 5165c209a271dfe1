"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_work_dir

#: Bytes of rows that a Python worker gets at a time. It holds them several times over, and so does the JVM.
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are.

    A worker lives on between jobs and keeps most of the memory that its largest batch took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and go on from the written table.

    The lineage ends here: losing an executor later costs no recomputation,
    and a table used several times is computed once.
    """
    use_small_batches(df.sparkSession)
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
