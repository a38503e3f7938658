"""Full refresh: replace each work-list target with a whole copy of its source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewater.functions.encoding import binary_to_base64, nested_to_json
from tidewater.functions.names import standardize_columns

Hook = Callable[[DataFrame], DataFrame]


def prepare_refresh(
    source: DataFrame,
    *,
    serialize_nested: bool = True,
    serialize_binary: bool = False,
    before_write: Hook | None = None,
) -> DataFrame:
    """The rows a refresh writes: names normalized, nested values as JSON, then the user hook.

    Binary columns become base64 text only on request. The hook runs last,
    just before the write, and is the identity by default.
    """
    df = standardize_columns(source)
    if serialize_nested:
        df = nested_to_json(df)
    if serialize_binary:
        df = binary_to_base64(df)
    return before_write(df) if before_write is not None else df
