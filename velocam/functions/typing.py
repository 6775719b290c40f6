"""Strict typing of text fields from CSV exports.

A field converts only when its whole text, surrounding blanks ignored, has the
expected form: '12.0' is not an integer, and an empty or null field fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_RE = r"^[+-]?\d+$"
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """INT when the trimmed text is an integer in range, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_RE), t.try_cast("int"))


def strict_double(c) -> Column:
    """DOUBLE when the trimmed text is a decimal number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check (in list order) whose condition is false.

    Each check is (name, ok); a null `ok` counts as a failure.
    """
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def all_failures(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of all failing checks, in list order."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    )
