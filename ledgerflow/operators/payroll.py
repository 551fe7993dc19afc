"""Salary indexation: raise salaries to a floor set at a fixed fraction of a key job's salary.

Only current rows (null ``date_end``) are indexed. Closed versions are left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    when,
)

from ledgerflow.errors import NoBenchmarkError
from ledgerflow.functions.money import (
    MONEY,
    WIDE_MONEY,
    divide_money,
    sum_money,
    coalesce_zero,
)
from ledgerflow.operators.history import is_open
from ledgerflow.operators.quality import Rule, first_error
from ledgerflow.scaling.running import OrderedGroups, running_sum
from ledgerflow.scaling.scratch import materialize

# The salary floor is a fifth of the key job's salary.
KEY_JOB = "PRESIDENT"
FLOOR_DIVISOR = 5


def benchmark_salaries(staff: DataFrame) -> DataFrame:
    """Return the benchmark salary and the salary range for each job.

    The benchmark is the salary of the job's current employee with the lowest ``empno``. If that
    employee has multiple current rows, the highest salary is used.
    """
    return (
        _job_holders(staff)
        .groupBy("job", "empno")
        .agg(F.min("sal").alias("lowest"), F.max("sal").alias("highest"))
        .groupBy("job")
        .agg(
            count("*").alias("holders"),
            F.min("empno").alias("empno"),
            min_by("highest", "empno").alias("sal"),
            F.min("lowest").alias("lowest_sal"),
            F.max("highest").alias("highest_sal"),
        )
    )


def salary_floor(
    staff: DataFrame, job: str = KEY_JOB, divisor: int = FLOOR_DIVISOR
) -> Column:
    """Return the salary floor as a constant, rounded to cents so that indexation is idempotent."""
    benchmark = (
        staff.filter(is_open() & (col("job") == job))
        .select("empno", "sal")
        .orderBy("empno", desc_nulls_last("sal"))
        .first()
    )
    if benchmark is None:
        raise NoBenchmarkError(f"no current employee has the job {job!r}")
    return divide_money(lit(benchmark["sal"]), lit(divisor))


def with_raises(
    staff: DataFrame, job: str = KEY_JOB, divisor: int = FLOOR_DIVISOR
) -> DataFrame:
    """Add the ``raised`` flag and ``new_sal``, each row's salary after indexation."""
    floor = salary_floor(staff, job, divisor)
    needs_raise = is_open() & (col("job") != job) & (col("sal") < floor)
    new_sal = when(needs_raise, floor).otherwise(col("sal"))
    return staff.withColumns({"raised": needs_raise, "new_sal": new_sal})


def reject_invalid_raises(raises: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Revert each raise from :func:`with_raises` whose updated row would fail validation.

    Rejected rows get the ``er_code`` and ``er_msg`` of the first failed rule, and the rejected
    salary in ``refused_sal``.
    """
    proposed = raises.withColumns({"old_sal": col("sal"), "sal": col("new_sal")})
    validated = proposed.withColumn("error", when(col("raised"), first_error(rules)))
    is_rejected = col("error").isNotNull()
    column_updates = {
        "sal": col("old_sal"),
        "raised": col("raised") & ~is_rejected,
        "new_sal": when(is_rejected, col("old_sal")).otherwise(col("new_sal")),
        "refused_sal": when(is_rejected, col("new_sal")),
    }
    return validated.withColumns(column_updates).select(
        *raises.columns, "refused_sal", "error.*"
    )


def below_salary_floor(raises: DataFrame) -> DataFrame:
    """Return the rows from :func:`with_raises` that receive a raise."""
    return raises.filter("raised").select(
        "empno", "ename", "job", "deptno", "sal", "new_sal"
    )


def index_salaries(raises: DataFrame) -> DataFrame:
    """Return the staff table with salaries overwritten, without creating new job versions."""
    return raises.withColumn("sal", col("new_sal")).drop("raised", "new_sal")


def salary_change_report(raises: DataFrame) -> DataFrame:
    """Return the employee name, old salary and new salary for each raise."""
    return raises.filter("raised").select(
        "ename", col("sal").alias("old_sal"), "new_sal"
    )


def raise_cost() -> Column:
    """Sum the monthly payroll increase over a group of :func:`with_raises` rows."""
    return coalesce_zero(sum_money(col("new_sal") - col("sal"), where=col("raised")))


def cost_by_department(raises: DataFrame) -> DataFrame:
    """Compute each department's raise count and its payroll before and after indexation."""
    return (
        raises.filter(is_open())
        .groupBy("deptno")
        .agg(
            count("*").alias("staff_rows"),
            count_if("raised").alias("raised_rows"),
            sum_money("sal").alias("payroll_before"),
            sum_money("new_sal").alias("payroll_after"),
            raise_cost().alias("cost"),
        )
    )


def staff_by_job(
    staff: DataFrame, job: str = KEY_JOB, divisor: int = FLOOR_DIVISOR
) -> DataFrame:
    """Compute each job's payroll and its counts of versions, open rows and rows due a raise."""
    try:
        raises = with_raises(staff, job, divisor)
    except NoBenchmarkError:
        raises = staff.withColumn("raised", lit(False))
    return raises.groupBy("job").agg(
        count("*").alias("versions"),
        count_if(is_open()).alias("open_rows"),
        sum_money("sal", where=is_open()).alias("payroll"),
        count_if("raised").alias("below_floor"),
    )


def indexation_scenarios(staff: DataFrame, divisors: Sequence[int]) -> DataFrame:
    """Compute the raise count and cost for every possible key job and each of ``divisors``.

    To avoid a cross join of scenarios and salaries, floors and salaries are sorted together, and
    running sums give the row count and payroll below each floor. The sums run over all staff (null
    ``scale``) and per job, because employees in the key job get no raise and must be subtracted.
    """
    group_key = explode(array(lit(None), "job")).alias("scale")
    floors = (
        benchmark_salaries(staff)
        .select("job", col("sal").alias("benchmark"))
        .withColumn("divisor", explode(lit(sorted(set(divisors)))))
        .withColumn("amount", divide_money(col("benchmark"), col("divisor")))
        .select("*", group_key)
    )
    salaries = (
        _job_holders(staff)
        .filter(col("sal").isNotNull())
        .select(group_key, col("sal").alias("amount"))
        .groupBy("scale", "amount")
        .agg(count("*").alias("earners"))
    )
    combined = materialize(
        floors.unionByName(salaries, allowMissingColumns=True), "scale"
    ).rows

    # Floors have null earners and sort first on ties, so an equal salary is not counted as below.
    ordered_groups = OrderedGroups(
        combined, ["scale"], ["amount", "earners", "job", "divisor"]
    )
    running_totals = ordered_groups.before(
        combined,
        rows_below=running_sum(col("earners")),
        pay_below=running_sum((col("amount") * col("earners")).cast(WIDE_MONEY)),
    )
    sign = when(col("scale").isNull(), 1).otherwise(-1)
    shortfall = col("amount") * col("rows_below") - col("pay_below")
    return (
        running_totals.filter(col("divisor").isNotNull())
        .groupBy(
            "job", "divisor", "benchmark", col("amount").cast(MONEY).alias("floor_sal")
        )
        .agg(
            coalesce(F.sum(sign * col("rows_below")), lit(0)).alias("raised_rows"),
            coalesce_zero(sum_money(sign * shortfall)).alias("cost"),
        )
    )


def _job_holders(staff: DataFrame) -> DataFrame:
    return staff.filter(is_open() & col("job").isNotNull())
