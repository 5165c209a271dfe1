"""DataFrame-to-DataFrame building blocks shared by the flows."""

from tidewater.operators.checks import (
    ConstraintViolation,
    assert_constraints,
    assert_no_nulls,
    constraint_violations,
    differing_rows,
    null_counts,
)
from tidewater.operators.dedup import deduplicate

__all__ = [
    "ConstraintViolation",
    "assert_constraints",
    "assert_no_nulls",
    "constraint_violations",
    "deduplicate",
    "differing_rows",
    "null_counts",
]
