"""Helpers for detecting physical plan operators that do not scale to large data."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

from tests.support import overridden

# Physical operators to avoid, mapped to the reason each is expensive.
EXPENSIVE_OPERATORS = {
    "CartesianProduct": "pairs every row with every other",
    "BroadcastNestedLoopJoin": "compares every row with a whole table",
    "BatchEvalPython": "calls Python once per row",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            metric.get().value() if node.nodeName() == "Exchange" else 0
        )

    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def find_expensive_operators(df: DataFrame) -> list[str]:
    """Return one message per expensive operator type in the physical plan of ``df``."""
    plan = get_physical_plan(df)
    return [
        f"{operator} {reason}"
        for operator, reason in EXPENSIVE_OPERATORS.items()
        if operator in plan
    ]
