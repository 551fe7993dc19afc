"""Reports on a snapshot of the database catalog: its objects, columns and indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    format_string,
    lit,
    when,
)

from ledgerflow.functions.logic import is_distinct_from, first_matching_label
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.scaling.running import OrderedGroups, running_sum

MAIN_OWNER = "EMP_SH"
CATALOG_TABLES = ("all_objects", "all_tab_columns", "all_ind_columns")

# Schema report sections, as (section number, heading, line type, line template).
STATUS_SECTION = (
    1,
    "Основная информация",
    "TABLE",
    "Статус объекта: %s.Время последнего DDL: %s",
)
COLUMN_SECTION = (2, "Структура таблицы", "COLUMN", "%s %s")
INDEX_SECTION = (3, "Структура таблицы", "ИНДЕКСЫ", 'column "%s" has index "%s"')

TABLE_KEY = ("owner", "table_name")


def format_column_type() -> Column:
    """Format a column's type as it appears in DDL. Only VARCHAR2 includes its length."""
    data_type = col("data_type")
    type_with_length = concat_ws("", data_type, lit("("), "data_length", lit(")"))
    return when(data_type == "VARCHAR2", type_with_length).otherwise(data_type)


def schema_report(
    objects: DataFrame,
    columns: DataFrame,
    index_columns: DataFrame,
    owner: str = MAIN_OWNER,
    table: str | None = None,
) -> DataFrame:
    """Return the output of :func:`build_schema_lines` sorted by table, section and position."""
    lines = build_schema_lines(objects, columns, index_columns, owner, table)
    return lines.orderBy("table_name", "section", asc_nulls_last("position"), "info")


def build_schema_lines(
    objects: DataFrame,
    columns: DataFrame,
    index_columns: DataFrame,
    owner: str = MAIN_OWNER,
    table: str | None = None,
) -> DataFrame:
    """List the status, columns and non-constraint indexes of each table owned by ``owner``.

    If ``table`` is given, it is upper-cased and only that table is included.
    """
    table_filter = col("owner") == owner
    if table is not None:
        table_filter &= col("table_name") == table.upper()

    statuses = (
        _select_tables(objects)
        .filter(table_filter)
        .select("table_name", "status", "last_ddl_time")
    )
    last_ddl = date_format("last_ddl_time", "yyyy-MM-dd")

    sort_keys = ["index_name", "unnamed", "column_name"]
    indexed = index_columns.filter(table_filter).withColumn(
        "unnamed", col("column_name").isNull()
    )
    non_constraint_indexes = _filter_by_index_type(
        indexed, objects, constraint_index="NO"
    )
    numbered_indexes = OrderedGroups(indexed, ["table_name"], sort_keys).through(
        non_constraint_indexes.select("table_name", *sort_keys).distinct(),
        place=running_sum(lit(1)),
    )

    column_name = col("column_name")
    sections = [
        _lines(statuses.distinct(), STATUS_SECTION, lit(1), col("status"), last_ddl),
        _lines(
            columns.filter(table_filter),
            COLUMN_SECTION,
            col("column_id"),
            column_name,
            format_column_type(),
        ),
        _lines(
            numbered_indexes,
            INDEX_SECTION,
            col("place"),
            column_name,
            col("index_name"),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def index_coverage(
    objects: DataFrame, columns: DataFrame, index_columns: DataFrame
) -> DataFrame:
    """Count the columns and indexes of every table, to find those without a key or any index."""

    def select_distinct(df: DataFrame, column: str) -> DataFrame:
        return df.select(*TABLE_KEY, column).dropna().distinct()

    constraint_indexes = _filter_by_index_type(
        index_columns, objects, constraint_index="YES"
    )
    metric_sources = {
        "n_columns": columns,
        "n_indexes": select_distinct(index_columns, "index_name"),
        "indexed_columns": select_distinct(index_columns, "column_name"),
        "constraint_indexes": select_distinct(constraint_indexes, "index_name"),
    }
    coverage = _select_tables(objects).select(*TABLE_KEY).distinct()
    for metric, df in metric_sources.items():
        counts = df.groupBy(*TABLE_KEY).agg(count("*").alias(metric))
        coverage = coverage.join(counts, list(TABLE_KEY), "left")
    return coverage.fillna(0, subset=list(metric_sources))


def schema_drift(columns: DataFrame, main_owner: str, copy_owner: str) -> DataFrame:
    """Return the columns that are missing, extra or of a different type in a copy of a schema."""
    is_main = col("owner") == main_owner
    is_copy = col("owner") == copy_owner
    schema_columns = columns.filter(is_main | is_copy)
    in_main = col("in_main")
    in_copy = col("in_copy")
    drifted = (
        schema_columns.groupBy("table_name", "column_name")
        .agg(
            bool_or(is_main).alias("in_main"),
            bool_or(is_copy).alias("in_copy"),
            F.max(when(is_main, format_column_type())).alias("main_type"),
            F.max(when(is_copy, format_column_type())).alias("copy_type"),
        )
        .filter(
            (in_main != in_copy) | is_distinct_from(col("main_type"), col("copy_type"))
        )
    )
    tables = schema_columns.groupBy("table_name").agg(
        bool_or(is_main).alias("table_in_main"), bool_or(is_copy).alias("table_in_copy")
    )
    difference = first_matching_label(
        {
            "table_missing": ~col("table_in_copy"),
            "table_extra": ~col("table_in_main"),
            "column_missing": ~in_copy,
            "column_extra": ~in_main,
        },
        otherwise="type_changed",
    )
    hot_keys = find_hot_keys(schema_columns, ["table_name"])
    return lookup_join(drifted, tables, ["table_name"], "inner", hot=hot_keys).select(
        "table_name",
        "column_name",
        difference.alias("difference"),
        "main_type",
        "copy_type",
    )


def packages_to_recompile(objects: DataFrame) -> DataFrame:
    """Return the packages with an invalid specification or body.

    ``owners`` counts the schemas that contain any object with the package's name. If it is greater
    than one, the name is ambiguous and the owner must be specified when recompiling.
    """
    object_type = col("object_type")
    is_invalid = col("status").eqNullSafe("INVALID")
    per_owner = objects.groupBy("owner", col("object_name").alias("package_name")).agg(
        bool_or(is_invalid & object_type.eqNullSafe("PACKAGE")).alias(
            "invalid_specification"
        ),
        bool_or(is_invalid & object_type.eqNullSafe("PACKAGE BODY")).alias(
            "invalid_body"
        ),
    )
    owner_counts = per_owner.groupBy("package_name").agg(count("*").alias("owners"))
    invalid_packages = per_owner.filter(
        col("invalid_specification") | col("invalid_body")
    )
    hot_keys = find_hot_keys(objects, ["object_name"])
    joined = lookup_join(
        invalid_packages, owner_counts, ["package_name"], "inner", hot=hot_keys
    )
    return joined.select(*per_owner.columns, "owners")


def _select_tables(objects: DataFrame) -> DataFrame:
    tables = objects.filter(col("object_type") == "TABLE")
    return tables.withColumnRenamed("object_name", "table_name")


def _filter_by_index_type(
    df: DataFrame, objects: DataFrame, constraint_index: str
) -> DataFrame:
    """Return the rows whose index does (``YES``) or does not (``NO``) back a constraint."""
    indexes = objects.filter(
        (col("object_type") == "INDEX") & (col("constraint_index") == constraint_index)
    )
    index_keys = indexes.select(
        "owner", col("object_name").alias("index_name")
    ).distinct()
    return lookup_join(df, index_keys, ["owner", "index_name"], "left_semi")


def _lines(
    df: DataFrame, section: tuple[int, str, str, str], position: Column, *values: Column
) -> DataFrame:
    section_number, heading, line_type, template = section
    format_args = [coalesce(value, lit("")) for value in values]
    return df.select(
        "table_name",
        lit(section_number).alias("section"),
        position.cast("int").alias("position"),
        lit(heading).alias("msg"),
        lit(line_type).alias("ttype"),
        format_string(template, *format_args).alias("info"),
    )
