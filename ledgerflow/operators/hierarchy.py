"""The management hierarchy of the current staff. Chains may be arbitrarily deep, broken or cyclic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerflow.functions.logic import first_matching_label
from ledgerflow.functions.money import WIDE_MONEY
from ledgerflow.operators.history import is_open
from ledgerflow.operators.payroll import raise_cost
from ledgerflow.scaling.graphs import find_roots, descendant_sums
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import lookup_join


def reporting_lines(staff: DataFrame) -> DataFrame:
    """Return the root, depth and status of each employee's management chain.

    A chain is ``complete`` if its root has no manager, ``broken`` if the root's manager is not a
    current employee, and a ``loop`` if it runs into a cycle.
    """
    edges = _build_manager_edges(staff).withColumn("mark", col("mgr").isNull())
    status = first_matching_label(
        {"loop": col("top").isNull(), "complete": col("mark")}, otherwise="broken"
    )
    return find_roots(edges).select(
        col("node").alias("empno"),
        "mgr",
        status.alias("status"),
        col("top").alias("top_empno"),
        col("depth").cast("int"),
    )


def compute_raise_cost_by_manager(raises: DataFrame) -> DataFrame:
    """Count each manager's direct and indirect reports and sum the cost of their raises.

    ``raises`` is the result of :func:`ledgerflow.operators.payroll.with_raises`.
    """
    edges = _build_manager_edges(
        raises, lit(1).cast("long").alias("subordinates"), raise_cost().alias("cost")
    )
    return (
        descendant_sums(edges, ["subordinates", "cost"])
        .filter(col("subordinates") > 0)
        .select(
            col("node").alias("empno"), "subordinates", col("cost").cast(WIDE_MONEY)
        )
    )


def _build_manager_edges(staff: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Build one edge per current employee, from ``node`` to ``parent``.

    ``parent`` is their minimum ``mgr``, or null if that manager is not a current employee.
    """
    current_staff = staff.filter(is_open())
    employees = current_staff.groupBy(col("empno").alias("node")).agg(
        F.min("mgr").alias("mgr"), *agg_exprs
    )
    managers = current_staff.select(col("empno").alias("mgr")).distinct()
    return lookup_join(
        employees,
        managers.withColumn("parent", col("mgr")),
        ["mgr"],
        hot=find_hot_keys(current_staff, ["mgr"]),
    )
