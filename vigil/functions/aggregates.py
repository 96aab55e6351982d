"""Named window aggregates that rules can select.

A rule's ``type`` names the aggregate to compute over its window.  ``SUM`` and
``MAX`` (floored at zero) are built in; any other name, null included, means
the mean.  Names are matched exactly: ``sum`` or ``MAX `` also mean the mean.

Users register further aggregates, either from the window statistics every
window carries (rows, sum, min, max, first) or as any Spark aggregate over the
window's amounts, which is then computed only for transactions whose rule
selects it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.scalars import widen

StatsFn = Callable[[], Column]
RowsFn = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowAggregate:
    """One selectable aggregate.

    ``from_stats`` builds the value from window statistic columns
    (window_rows, window_sum, window_min, window_max, window_first).
    ``over_rows`` instead aggregates the window's amounts (as doubles).
    """

    name: str
    from_stats: StatsFn | None = None
    over_rows: RowsFn | None = None

    def column_name(self) -> str:
        return "_agg_" + self.name.encode("utf-8").hex()


def _mean() -> Column:
    return F.col("window_sum") / F.col("window_rows")


@dataclass
class AggregateRegistry:
    """Rule type name -> aggregate; unknown names fall back to the mean."""

    aggregates: dict[str, WindowAggregate] = field(default_factory=dict)

    def register(
        self,
        name: str,
        from_stats: StatsFn | None = None,
        over_rows: RowsFn | None = None,
    ) -> "AggregateRegistry":
        """Add an aggregate, built from window statistics or over the window's amounts."""
        if (from_stats is None) == (over_rows is None):
            raise ValueError("give exactly one of from_stats and over_rows")
        self.aggregates[name] = WindowAggregate(name, from_stats, over_rows)
        return self

    def row_aggregate_items(self) -> list[WindowAggregate]:
        """Aggregates computed over the window's amounts themselves."""
        return [a for a in self.aggregates.values() if a.over_rows is not None]

    def copy(self) -> "AggregateRegistry":
        return AggregateRegistry(dict(self.aggregates))

    def row_aggregates(self, rule_type: Column, amount: Column) -> list[Column]:
        """Pair-level aggregates for registered ``over_rows`` entries.

        Each only sees the amounts of probes whose rule selects it.
        """
        out = []
        for agg in self.aggregates.values():
            if agg.over_rows is not None:
                picked = F.when(rule_type == F.lit(agg.name), widen(amount))
                out.append(agg.over_rows(picked).alias(agg.column_name()))
        return out

    def selected_value(self, rule_type: Column) -> Column:
        """The value each row's rule type selects; the mean otherwise."""
        expr = None
        for agg in self.aggregates.values():
            value = agg.from_stats() if agg.from_stats is not None else F.col(agg.column_name())
            cond = rule_type == F.lit(agg.name)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        mean = _mean()
        return (expr.otherwise(mean) if expr is not None else mean).cast("double")


def default_registry() -> AggregateRegistry:
    """SUM and MAX (never below zero); everything else is the mean."""
    return (
        AggregateRegistry()
        .register("SUM", from_stats=lambda: F.col("window_sum"))
        .register("MAX", from_stats=lambda: F.greatest(F.col("window_max"), F.lit(0.0)))
    )


def extended_registry() -> AggregateRegistry:
    """The default aggregates plus COUNT (window rows) and MEDIAN (middle amount).

    MEDIAN of an even number of rows is the mean of the two middle amounts.
    """
    return (
        default_registry()
        .register("COUNT", from_stats=lambda: F.col("window_rows").cast("double"))
        .register("MEDIAN", over_rows=lambda amount: F.percentile(amount, F.lit(0.5)))
    )
