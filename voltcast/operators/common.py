"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(expr: Column, name: str) -> Column:
    """A generator yielding ``expr`` as column ``name``, one row per input row.

    Use in ``select`` for an expensive expression (parsing a document) that
    later filters test: the optimizer pushes filters through projections by
    copying the projected expression, so a projected parse would run once per
    use; it never pushes a filter on generator output below the generator.
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


def spread(rows: DataFrame, *by: str, most: int | None = None) -> DataFrame:
    """Bring rows of equal ``by`` together, dealt out to as many tasks as the session gives a shuffle.

    Spark would join small partitions to a few tasks by their size alone. That
    is slow where each key becomes a file, and takes much memory where rows
    that pack well are counted by key. ``most`` limits the tasks where it is
    known how many keys there are.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(tasks, most or tasks), *by)
