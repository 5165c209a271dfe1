"""Lake tables: writes, catalog names, views and partition replacement.

Tables are Parquet folders addressed by path and optionally given a catalog
name. Parquet has no MERGE or DELETE, so changing a table means writing the
new contents of its touched partitions with a dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import list_names, partition_names, path_exists, scratch, shared_dir

#: A row group is the least that a task can read of a file.
ROW_GROUP_BYTES = 16 << 20
RUN_MODES = {"full": "overwrite", "incremental": "append"}


def save_mode(run_mode: str) -> str:
    """'full' replaces a table, 'incremental' appends; anything else is refused."""
    try:
        return RUN_MODES[run_mode]
    except KeyError:
        raise ValueError(f"run_mode must be 'full' or 'incremental', got {run_mode!r}") from None


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by partition columns into evenly sized tasks before a write.

    Adaptive execution merges small partitions and splits large ones, so a
    partitioned write yields few files per small day and several files for a
    very large day, instead of one file per task per day.
    """
    return df.hint("rebalance", *columns)


def write_table(
    df: DataFrame,
    path: str,
    run_mode: str = "full",
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Replace (``full``) or append to (``incremental``) a table folder."""
    if partition_by:
        df = rebalanced(df, *partition_by)
    writer = df.write.mode(save_mode(run_mode)).format(fmt)
    if fmt.lower() == "parquet":
        writer = writer.option("compression", "zstd")  # a quarter smaller than the default
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is absent.

    Without an explicit location the namespace folder goes to the shared
    area, never to the working directory of the Spark driver.
    """
    if spark.catalog.databaseExists(name):
        return
    location = location or f"{shared_dir(spark)}/tidewater/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def _table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    columns_ddl: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Give a table folder a catalog name, idempotently.

    An absent name is created as an external table over ``path``, with
    declared columns when ``columns_ddl`` is given. A name already bound to
    the same folder is refreshed; one bound elsewhere belongs to another lake
    and stays as it is.
    """
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    current = _table_location(spark, name)
    if current is None:
        cols = f" ({columns_ddl})" if columns_ddl else ""
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)}{cols} USING {fmt}{parts} LOCATION '{path}'")
    elif not _same_location(current, path):
        return
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def rebind_table(spark: SparkSession, name: str, old_path: str, path: str, fmt: str = "parquet") -> None:
    """Let a catalog name of the table at ``old_path`` show the one at ``path``.

    Only names of external tables move, so no files are touched. A name that
    belongs to another folder stays as it is; an absent one is created.
    """
    current = _table_location(spark, name)
    if current is not None and _same_location(current, old_path) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {_quote(name)}")
    register_table(spark, name, path, fmt)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Create or replace a named view."""
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {select_sql}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
) -> bool:
    """Create an empty typed table at ``path`` unless one exists; name it.

    Returns True when the table was created, False when it was left as it was.
    """
    created = not list_names(spark, path)
    if created:
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    register_table(spark, name, path, columns_ddl=ddl, partition_by=partition_by)
    return created


def replace_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Replace a small, unpartitioned table whose new rows may read the old ones."""
    if not list_names(spark, path):
        rows.write.mode("overwrite").parquet(path)
        return
    with scratch(spark, "table") as tmp:
        rows.write.parquet(tmp)
        spark.read.schema(rows.schema).parquet(tmp).write.mode("overwrite").parquet(path)


def _partition_name(columns: Sequence[str]) -> Column:
    """Folder of a row's partition below its table, such as ``block=3/day=2025-10-07``."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), value(c)) for c in columns])


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: str | Sequence[str],
    touched: Iterable,
    counts: dict[str, Column] | None = None,
) -> dict[str, int]:
    """Make the touched part of a table hold exactly ``rows``; returns ``counts``, gathered while writing.

    ``touched`` lists values of the partition column, of the last one where a
    table has several. A row outside them fails the write. ``rows`` may read
    the table itself: Spark writes new files beside the old ones and moves them
    in once every task has succeeded, so rows are written once, and a write
    that fails leaves the old ones readable. Partitions that receive no row are
    emptied afterwards, as the overwrite leaves them alone; all others are
    never rewritten. ``n_rows`` is always counted.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    touched = {str(v) for v in touched}
    if not touched:
        return {"n_rows": 0, **dict.fromkeys(counts or {}, 0)}
    old = {name for name in partition_names(spark, path, len(columns)) if name.rpartition("=")[2] in touched}
    outside = F.raise_error(F.lit("row outside the touched partitions"))
    inside = F.col(columns[-1]).cast("string").isin(sorted(touched))
    seen = Observation()
    # observed behind the shuffle, where a task that runs again is counted once
    (
        rebalanced(rows.where(F.when(inside, F.lit(True)).otherwise(outside)), *columns)
        .observe(
            seen,
            F.collect_set(_partition_name(columns)).alias("_filled"),
            F.count(F.lit(1)).alias("n_rows"),
            *[c.alias(name) for name, c in (counts or {}).items()],
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )
    found = dict(seen.get)
    empty = spark.createDataFrame([], StructType([f for f in rows.schema if f.name not in columns]))
    for name in sorted(old - set(found.pop("_filled"))):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")
    if not path_exists(spark, path):
        spark.createDataFrame([], rows.schema).write.partitionBy(*columns).parquet(path)
    return found
