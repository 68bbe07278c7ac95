"""Room for an operator's own columns next to those of any table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` without columns of these names, and a function that brings them back.

    The columns are kept under other names. The function gives a result its
    first names again, once the operator's own columns are gone.
    """
    taken, moved = {c.lower() for c in df.columns}, {}
    for column in df.columns:
        if column.lower() in names:
            spare = column
            while spare.lower() in taken:
                spare += "_"
            taken.add(spare.lower())
            moved[spare] = column
    return df.withColumnsRenamed({old: new for new, old in moved.items()}), lambda out: out.withColumnsRenamed(moved)
