"""Test reading and writing text extracts. The garbled names and malformed records are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerflow.errors import SchemaMismatchError
from ledgerflow.operators.quality import conform_rows
from ledgerflow.sources.extract import read_extract, write_extract
from ledgerflow.sources.schemas import DEBT_EXTRACT_SCHEMA
from tests.helpers import assert_rows_equal, frame, settings

SCHEMA = "namee string, balance_date date, period_type string, deb_dolg decimal(18,2)"
SPECIAL_CHARS = '\N{BYTE ORDER MARK}\\\t\n\r\0 "tnbz\N{LINE SEPARATOR}\N{GRINNING FACE}'


def test_round_trip_preserves_values_across_file_splits(spark, tmp_path):
    rows = [
        ("".join(chars), "2024-12-31", chars[0], "-0.01")
        for chars in product(SPECIAL_CHARS, repeat=3)
    ]
    rows += [(None, None, None, None)] * 2 + [("x", "9999-12-31", "R", 0)]
    rows += [("я" * 50_000, "0001-01-01", " R ", "9999999999999999.99")]
    extract_dir = str(tmp_path / "extract")
    write_extract(frame(spark, SCHEMA, rows), extract_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        assert_rows_equal(read_extract(spark, extract_dir, DEBT_EXTRACT_SCHEMA), rows)


def test_fields_are_mapped_by_position_and_empty_string_is_null(spark, tmp_path):
    (tmp_path / "debts.txt").write_text("Acme\t02.01.2025\t\t7.5\r\n")
    loaded_df = read_extract(spark, str(tmp_path), DEBT_EXTRACT_SCHEMA)
    assert loaded_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in DEBT_EXTRACT_SCHEMA
    ]
    assert_rows_equal(loaded_df, [("Acme", "2025-01-02", None, 7.5)])


@pytest.mark.parametrize("record", ["a\tb\tc", "a\t\t\t\t"])
def test_wrong_field_count_raises_schema_mismatch(spark, tmp_path, record):
    (tmp_path / "debts.txt").write_text(record)
    with pytest.raises(SchemaMismatchError):
        read_extract(spark, str(tmp_path), DEBT_EXTRACT_SCHEMA)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("a\t\t", "4 fields"),
        ("a\t31.02.2025\t\t", "date_srez"),
        ("a\t\t\tmuch", "c_sum"),
    ],
)
def test_malformed_record_raises_instead_of_parsing_as_null(
    spark, tmp_path, record, complaint
):
    (tmp_path / "debts.txt").write_text(f"good\t\t\t\n{record}\n")
    with pytest.raises(SparkRuntimeException, match=complaint):
        read_extract(spark, str(tmp_path), DEBT_EXTRACT_SCHEMA).collect()


def test_conform_rows_requires_matching_column_count(spark):
    with pytest.raises(SchemaMismatchError):
        conform_rows(frame(spark, "emp_clients", []), DEBT_EXTRACT_SCHEMA)
