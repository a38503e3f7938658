"""Column-name rules for database targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NameCollisionError(ValueError):
    """Two column names become the same after normalizing."""


def standardize_name(name: str) -> str:
    """A column name as database targets use it: trimmed and lower-cased."""
    return name.strip().lower()


def standardized_names(names: Sequence[str]) -> list[str]:
    """Normalized names, failing when two of them collide."""
    out = [standardize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, norm in zip(names, out):
        if norm in seen:
            raise NameCollisionError(f"columns {seen[norm]!r} and {original!r} both become {norm!r}")
        seen[norm] = original
    return out


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to trimmed lower case, failing on a collision."""
    return df.toDF(*standardized_names(df.columns))


def standardize_name_expr(name: Column) -> Column:
    """Column-expression twin of :func:`standardize_name`, for names held as data."""
    return F.lower(F.trim(name))
