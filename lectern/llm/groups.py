"""Aggregates of a row's group, attached to the row without piling a hot group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.sources.workdir import materialize

FREQUENT = 500
COUNTERS = 8192


def attach_group_values(rows: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """``rows`` plus one column per entry of ``values``, an aggregate over the rows of equal ``key``.

    A Misra-Gries summary (``approx_top_k``, 8192 counters) names at most 500
    frequent keys.  Their aggregates are counted exactly in one pre-aggregated
    pass, and that table, bounded at 500 rows, is broadcast: rows of frequent
    keys are completed where they are.  All other keys hold under about a
    thousandth of the rows each and take one ordinary shuffle.  The summary
    only decides the route, so the result is exact whatever it names.

    ``rows`` is read three times; pass a stored table.  ``key`` must not be null.
    """
    summary = rows.agg(F.expr(f"approx_top_k(`{key}`, {FREQUENT}, {COUNTERS})").alias("top"))
    named = summary.select(F.explode("top.item").alias(key))
    frequent = materialize(
        rows.join(F.broadcast(named), key, "left_semi").groupBy(key).agg(*[v.alias(n) for n, v in values.items()])
    )
    group = Window.partitionBy(key)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    rest = rest.withColumns({name: value.over(group) for name, value in values.items()})
    return rows.join(F.broadcast(frequent), key).unionByName(rest)
