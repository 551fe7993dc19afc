"""Read and write headerless, tab-separated text extracts.

Special characters are backslash-escaped rather than quoted, so each record is a single line and
files of any size are splittable. Empty fields represent nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    date_format,
    lit,
    nullif,
    replace,
    size,
    split,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerflow.errors import SchemaMismatchError
from ledgerflow.operators.quality import DATE_FORMAT, conform_rows

DELIMITER = "\t"
BACKSLASH = "\\"
# Characters that would terminate a field or record, or be stripped from the start of a file.
ESCAPES = {
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
    "\N{BYTE ORDER MARK}": r"\z",
}


def write_extract(df: DataFrame, path: str) -> None:
    """Write one record per row to a new directory, formatting dates as day.month.year."""
    fields = [coalesce(_serialize_field(field), lit("")) for field in df.schema]
    df.select(concat_ws(DELIMITER, *fields)).write.text(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract, mapping its fields to ``schema`` by position.

    Raises ``SchemaMismatchError`` immediately if the first record has the wrong field count. A
    mismatch in any later record fails the Spark job that reads it.
    """
    num_fields = len(schema)
    error_message = f"every record must have {num_fields} fields"
    lines_df = spark.read.schema("record string").text(path)
    records_df = lines_df.select(split("record", DELIMITER).alias("fields"))
    first_row = records_df.select(size("fields")).first()
    if first_row is not None and first_row[0] != num_fields:
        raise SchemaMismatchError(f"{error_message}, but {path} has {first_row[0]}")

    validated_df = records_df.filter(
        assert_true(size("fields") == num_fields, error_message).isNull()
    )
    decoded_cols = [
        _decode_field(col("fields")[index], field) for index, field in enumerate(schema)
    ]
    return conform_rows(validated_df.select(*decoded_cols), schema)


def _serialize_field(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == DateType():
        return date_format(value, DATE_FORMAT)
    if field.dataType != StringType():
        return value.cast("string")
    for character, escaped in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
        value = replace(value, lit(character), lit(escaped))
    return value


def _decode_field(raw: Column, field: StructField) -> Column:
    text = nullif(raw, lit(""))
    if field.dataType != StringType():
        return text
    # Replace escaped backslashes with a placeholder first so they cannot start an escape sequence.
    placeholder = r"\b"
    text = replace(text, lit(BACKSLASH * 2), lit(placeholder))
    for character, escaped in {**ESCAPES, BACKSLASH: placeholder}.items():
        text = replace(text, lit(escaped), lit(character))
    return text
