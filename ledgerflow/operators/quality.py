"""Schema enforcement, and validation that quarantines invalid rows instead of failing the load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    raise_error,
    try_to_date,
    when,
)
from pyspark.sql.types import DateType, StringType, StructType

from ledgerflow.errors import SchemaMismatchError
from ledgerflow.functions.logic import record
from ledgerflow.sources.schemas import ERROR_SCHEMA

DATE_FORMAT = "dd.MM.yyyy"
# Column constraints of the staff table.
MAX_JOB_LENGTH = 50
SALARY_TYPE = "decimal(8,2)"


def conform_rows(
    df: DataFrame, schema: StructType, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Rename and cast columns by position to match ``schema``.

    A value that cannot be cast fails the job instead of becoming null.
    """
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"expected {len(schema)} fields but got {len(df.columns)}"
        )
    renamed = df.toDF(*schema.names)
    columns = []
    for source, target in zip(renamed.schema, schema):
        value = col(source.name)
        if source.dataType != target.dataType:
            is_string_to_date = (source.dataType, target.dataType) == (
                StringType(),
                DateType(),
            )
            parsed = try_to_date(value, date_format) if is_string_to_date else value
            error_message = concat(
                lit(f"{target.name} cannot hold "), value.cast("string")
            )
            cast_error = when(value.isNotNull(), raise_error(error_message))
            value = coalesce(parsed.try_cast(target.dataType), cast_error)
        columns.append(value.alias(target.name))
    return renamed.select(*columns)


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. A row passes if ``broken`` evaluates to false or null."""

    code: str
    message: str
    broken: Column

    @property
    def error(self) -> Column:
        """An ``(er_code, er_msg)`` struct for rows that violate the rule, otherwise null."""
        return when(self.broken, record(er_code=self.code, er_msg=self.message))


def staff_rules() -> list[Rule]:
    """Return the validation rules for rows loaded into the staff table."""
    salary = col("sal")
    return [
        Rule(
            "SAL_RANGE",
            f"sal does not fit {SALARY_TYPE}",
            salary.isNotNull() & salary.try_cast(SALARY_TYPE).isNull(),
        ),
        Rule(
            "JOB_LENGTH",
            f"job is longer than {MAX_JOB_LENGTH} characters",
            length("job") > MAX_JOB_LENGTH,
        ),
        Rule("NO_MGR", "mgr is missing", col("mgr").isNull()),
    ]


def first_error(rules: Sequence[Rule]) -> Column:
    """Return ``(er_code, er_msg)`` for the first violated rule, or null for a valid row."""
    return coalesce(*(rule.error for rule in rules), lit(None).cast(ERROR_SCHEMA))


def split_rejects(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Return valid rows and rejects. Rejects have one row per violation, with code and message."""
    is_valid = first_error(rules).isNull()
    errors = array_compact(array(*(rule.error for rule in rules)))
    return df.filter(is_valid), df.filter(~is_valid).select("*", inline(errors))
