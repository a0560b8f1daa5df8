"""The checks that a message table must pass before it is handed on."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrace.schemas import REQUIRED_COLUMNS


class ValidationError(ValueError):
    """A message table failed a check."""


class RowCheck(NamedTuple):
    """The rows that meet the SQL condition ``fault`` are counted in column ``count``."""

    count: str
    fault: str
    error: str


# The row checks, in the order in which they are reported.
SENDER_CHECK = RowCheck(
    "null_sender_count", "sender_email IS NULL", "sender_email contains null values"
)
SEQUENCE_CHECK = RowCheck(
    "bad_sequence_count", "message_sequence < 1", "message_sequence must be >= 1"
)
ROW_CHECKS = (SENDER_CHECK, SEQUENCE_CHECK)


def validate_columns(messages: DataFrame) -> DataFrame:
    """Return ``messages`` if it has all ``REQUIRED_COLUMNS``. No job runs."""
    absent = sorted(name for name in REQUIRED_COLUMNS if name not in messages.columns)
    if absent:
        raise ValidationError(f"Missing required columns: {absent}")
    return messages


def validation_report(
    messages: DataFrame,
    keys: Sequence[str] = ("export_id",),
    checks: Sequence[RowCheck] = ROW_CHECKS,
) -> DataFrame:
    """Per value of ``keys``: the rows that fail each check, and the first ``error``."""
    first_error = F.coalesce(
        *(F.when(F.col(check.count) > 0, check.error) for check in checks)
    )
    return (
        validate_columns(messages)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"count_if({check.fault}) AS {check.count}") for check in checks),
        )
        .withColumns({"passed": first_error.isNull(), "error": first_error})
    )


def assert_valid(messages: DataFrame) -> DataFrame:
    """The checks as a gate: return ``messages``, or raise the first ``ValidationError``."""
    error = validation_report(messages, keys=()).first().error
    if error:
        raise ValidationError(error)
    return messages


def required_column_nulls(messages: DataFrame) -> DataFrame:
    """Check that the required columns exist, and count how often each is null."""
    nulls = (f"count_if({name} IS NULL) AS {name}" for name in REQUIRED_COLUMNS)
    counts = validate_columns(messages).selectExpr("count(*) AS row_count", *nulls)
    return counts.unpivot(
        "row_count", list(REQUIRED_COLUMNS), "column_name", "null_count"
    )
