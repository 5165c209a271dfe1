"""Delimited-file scans and writes.

CSV dialect used throughout: a header line, ``"`` as quote and as its own
escape (embedded quotes are doubled), and no trimming on either side.
Spark's CSV writer trims values unless told not to, and its reader misreads
doubled quotes unless ``escape='"'`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LATIN_1 = "ISO-8859-1"
LEGACY_DELIMITER = "::"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Comma-separated files with a header. Without a schema every column is a
    string named from the header; with one, columns bind by position."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str,
    header: bool = False,
    encoding: str = "UTF-8",
    quote: str | None = '"',
) -> DataFrame:
    """Files with any delimiter (``::`` included) into a declared schema.

    ``quote=None`` turns quoting off, so a value that starts with ``"`` is
    read literally instead of swallowing later delimiters.
    """
    reader = (
        spark.read.schema(schema)
        .option("sep", delimiter)
        .option("header", header)
        .option("encoding", encoding)
        .option("quote", "" if quote is None else quote)
    )
    if quote is not None:
        reader = reader.option("escape", quote)
    return reader.csv(path)


def read_legacy(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless Latin-1 ``::`` files, the legacy movie and rating format."""
    return read_delimited(spark, path, schema, LEGACY_DELIMITER, encoding=LATIN_1, quote=None)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """A folder of UTF-8 CSV part files, each with a header line.

    NULL is written as an empty field; values keep their outer spaces.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, compression=compression)
    )
