"""Rating files landed into bronze as they arrive.

The Parquet file sink commits each micro-batch through its metadata log, so
a restart from the checkpoint appends no file twice. ``current_timestamp()``
in a streaming query is the instant of its micro-batch, which becomes the
batch's ``_ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.ratings import RATINGS_SCHEMA, add_ingest_metadata
from tidewater.session import use_utc


def stream_ratings_to_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every rating CSV file under ``source_dir`` not landed before; returns bronze.

    Runs with ``availableNow``: all files present at the start are processed
    (in batches of ``max_files_per_trigger`` files) and the query stops.
    """
    use_utc(spark)
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stamped = add_ingest_metadata(reader.csv(source_dir))
    query = (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    return spark.read.parquet(bronze_path)
