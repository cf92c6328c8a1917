"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column, *aliases: str) -> Column:
    """Wrap an expression for ``select`` so it is evaluated once per row, however it is used later.

    The optimizer inlines a regular column's expression into every filter on it, and may move it
    into a lambda that runs per array element. It does neither with the output of a generator.
    For a struct, pass one alias per field to expand the fields into columns.
    """
    generator = F.explode if len(aliases) == 1 else F.inline
    return generator(F.array(expr)).alias(*aliases)
