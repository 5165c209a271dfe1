"""Key and NOT NULL checks, before a table is written or while it is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

#: Parts of two tables that are compared by their sums first.
PARTS = 4096


class ConstraintViolation(ValueError):
    """A table about to be written breaks its declared key or NOT NULL columns."""


def constraint_violations(df: DataFrame, key: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """One row per broken rule: ``rule, detail, n_rows``.

    One aggregation on the key (combined map-side) yields both the duplicate
    keys and per-key NULL counts; a second, tiny aggregation sums them.
    """
    cols = list(dict.fromkeys([*key, *not_null]))
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
    )
    summary = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("_dup_keys"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("_dup_rows"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in cols],
    )
    checks = [F.struct(F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("detail"),
                       F.coalesce(F.col("_dup_rows"), F.lit(0)).alias("n_rows"))]
    checks += [
        F.struct(F.lit("null_value").alias("rule"), F.lit(c).alias("detail"),
                 F.coalesce(F.col(f"_null_{c}"), F.lit(0)).alias("n_rows"))
        for c in cols
    ]
    return summary.select(F.explode(F.array(*checks)).alias("x")).select("x.*").where("n_rows > 0")


def assert_constraints(df: DataFrame, key: Sequence[str], not_null: Sequence[str] = (), table: str = "table") -> None:
    """Raise ConstraintViolation, naming a few offenders, if any rule is broken."""
    found = constraint_violations(df, key, not_null).collect()
    if found:
        details = "; ".join(f"{r.rule} {r.detail} x{r.n_rows}" for r in found)
        raise ConstraintViolation(f"{table}: {details}")


def null_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Aggregates that count the NULLs of each column, for a write to gather on the way."""
    return {f"null_{c}": F.count_if(F.col(c).isNull()) for c in columns}


def assert_no_nulls(counted: dict[str, int], columns: Sequence[str], table: str = "table") -> None:
    """Raise ConstraintViolation if any of the gathered :func:`null_counts` is not 0."""
    found = [f"null_value {c} x{counted[f'null_{c}']}" for c in columns if counted[f"null_{c}"]]
    if found:
        raise ConstraintViolation(f"{table}: {'; '.join(found)}")


def _differing_parts(rows: DataFrame, columns: Sequence[str], part: Column) -> tuple[int, list[int]]:
    """Number of new rows, and the parts in which old and new rows differ.

    The rows of a part are equal, in any order, if their number and the sums of
    two 64-bit hashes are; the chance of an error is that of a 128-bit digest.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]  # hashes pass over NULLs
    hashes = [F.xxhash64(F.lit(salt), *values) for salt in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]  # sums can't overflow
    sign = F.when(F.col("_new") == 1, F.lit(1)).otherwise(F.lit(-1))
    sums = [F.sum(sign * v) != 0 for v in (F.lit(1).cast("bigint"), *halves)]
    apart = sums[0] | sums[1] | sums[2] | sums[3] | sums[4]
    per_part = rows.groupBy(part.alias("part")).agg(F.sum("_new").alias("n"), apart.alias("apart"))
    total = per_part.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_list(F.when(F.col("apart"), F.col("part")))).first()
    return total[0], total[1]


def differing_rows(old: DataFrame, new: DataFrame, inexact: Sequence[str] = (), tolerance: float = 1e-9) -> DataFrame:
    """Compare two tables row by row: one row with ``row_count`` of the new one and ``n_differing``.

    Counts the rows found in only one of them, repeats counted and NULLs
    equal. Columns in ``inexact`` hold sums of floating-point numbers, which
    may differ by a relative ``tolerance``; rows that are otherwise equal are
    matched in the order of these columns. Tables of plain columns are first
    compared part by part, so that only rows of differing parts are shuffled.
    """
    exact = [c for c in new.columns if c not in inexact]
    sides = [df.select(*new.columns, F.lit(side).alias("_new")) for side, df in enumerate((old, new))]
    rows = sides[0].unionByName(sides[1])
    n_new = None
    nested = (ArrayType, MapType, StructType, VariantType)
    if not inexact and not any(isinstance(f.dataType, nested) for f in new.schema):
        part = F.pmod(F.hash(*new.columns), F.lit(PARTS))
        n_new, differing_parts = _differing_parts(rows, new.columns, part)
        rows = rows.where(part.isin(differing_parts))
    if inexact:
        exact.append("_at")
        place = Window.partitionBy("_new", *exact[:-1]).orderBy(*inexact)
        rows = rows.withColumn("_at", F.row_number().over(place))
    counts = [F.count_if(F.col("_new") == side).alias(f"_n{side}") for side in (0, 1)]
    values = [F.max(F.when(F.col("_new") == side, F.col(c))).alias(f"_{c}{side}") for c in inexact for side in (0, 1)]
    apart = F.lit(False)
    for c in inexact:
        a, b = F.col(f"_{c}0"), F.col(f"_{c}1")
        close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        apart = apart | ~F.coalesce(a.eqNullSafe(b) | close, F.lit(False))
    lost = F.abs(F.col("_n0") - F.col("_n1"))
    differing = F.when((lost == 0) & apart, F.col("_n0") + F.col("_n1")).otherwise(lost)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    row_count = total(F.col("_n1")) if n_new is None else F.lit(n_new).cast("bigint")
    return rows.groupBy(*exact).agg(*counts, *values).agg(row_count.alias("row_count"), total(differing).alias("n_differing"))
