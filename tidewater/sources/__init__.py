"""Scans, sinks and catalog names."""

from tidewater.sources.files import read_csv, read_delimited, read_legacy, write_csv
from tidewater.sources.tables import (
    ensure_database,
    ensure_table,
    publish_view,
    rebind_table,
    register_table,
    replace_partitions,
    replace_rows,
    save_mode,
    write_table,
)


def read_table(spark, path: str, fmt: str = "parquet"):
    """A lake table by path, in any installed format (Parquet by default)."""
    return spark.read.format(fmt).load(path)


def external_table(spark, name: str, columns_ddl: str, path: str) -> None:
    """Expose existing Parquet files under a catalog name with declared columns."""
    register_table(spark, name, path, columns_ddl=columns_ddl)


def read_source_table(spark, tables_dir: str, name: str):
    """One Parquet table of a folder that holds tables as ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


__all__ = [
    "ensure_database",
    "external_table",
    "read_table",
    "ensure_table",
    "publish_view",
    "read_csv",
    "read_delimited",
    "read_legacy",
    "read_source_table",
    "rebind_table",
    "register_table",
    "replace_partitions",
    "replace_rows",
    "save_mode",
    "write_csv",
    "write_table",
]
