"""Predefined reports: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each runs an operator or a job, by default with the parameters of the 2025 year-end close. Queries
that write tables use a new warehouse under the shared checkpoint directory and return the stored
rows. Each module has a companion ``<module>_sql.py`` with the equivalent DuckDB SQL.
"""
