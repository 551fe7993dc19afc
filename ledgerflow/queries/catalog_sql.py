"""DuckDB reference SQL for the catalog reports, favoring readability over performance."""

from ledgerflow.queries.staff_sql import LOOKUP_VERSIONS

_TYPE_TEXT = (
    "if(data_type = 'VARCHAR2', concat(data_type, '(', data_length, ')'), data_type)"
)

SCHEMA_REPORT = f"""
SELECT object_name AS table_name, 1 AS section, 1 AS position, 'Основная информация' AS msg,
       'TABLE' AS ttype,
       concat('Статус объекта: ', status, '.Время последнего DDL: ', last_ddl_time) AS info
FROM (
    SELECT DISTINCT object_name, status, last_ddl_time FROM all_objects
    WHERE owner = 'EMP_SH' AND object_type = 'TABLE'
)
UNION ALL
SELECT table_name, 2, column_id, 'Структура таблицы', 'COLUMN',
       concat(column_name, ' ', {_TYPE_TEXT})
FROM all_tab_columns WHERE owner = 'EMP_SH'
UNION ALL
SELECT table_name, 3,
       row_number() OVER (PARTITION BY table_name ORDER BY index_name, column_name NULLS LAST)::INT,
       'Структура таблицы', 'ИНДЕКСЫ',
       concat('column "', column_name, '" has index "', index_name, '"')
FROM (
    SELECT DISTINCT table_name, index_name, column_name FROM all_ind_columns WHERE owner = 'EMP_SH'
)
WHERE index_name IN (
    SELECT object_name FROM all_objects
    WHERE owner = 'EMP_SH' AND object_type = 'INDEX' AND constraint_index = 'NO'
)
"""

INDEX_COVERAGE = """
SELECT owner, table_name,
       (SELECT count(*) FROM all_tab_columns c
        WHERE c.owner = t.owner AND c.table_name = t.table_name) AS n_columns,
       count(DISTINCT index_name) AS n_indexes, count(DISTINCT column_name) AS indexed_columns,
       count(DISTINCT index_name) FILTER (backs_constraint) AS constraint_indexes
FROM (
    SELECT DISTINCT owner, object_name AS table_name FROM all_objects WHERE object_type = 'TABLE'
) t
LEFT JOIN (
    SELECT *, EXISTS (
        FROM all_objects o
        WHERE o.owner = i.owner AND object_name = index_name AND object_type = 'INDEX'
          AND constraint_index = 'YES'
    ) AS backs_constraint
    FROM all_ind_columns i
) USING (owner, table_name)
GROUP BY owner, table_name
"""

SCHEMA_DRIFT = f"""
WITH typed AS (SELECT owner, table_name, column_name, {_TYPE_TEXT} AS text FROM all_tab_columns),
m AS (FROM typed WHERE owner = 'EMP_SH'),
c AS (FROM typed WHERE owner = 'EMP_QA')
SELECT * FROM (
    SELECT table_name, column_name,
           CASE WHEN table_name NOT IN (SELECT table_name FROM c) THEN 'table_missing'
                WHEN table_name NOT IN (SELECT table_name FROM m) THEN 'table_extra'
                WHEN c.owner IS NULL THEN 'column_missing'
                WHEN m.owner IS NULL THEN 'column_extra'
                WHEN m.text IS DISTINCT FROM c.text THEN 'type_changed' END AS difference,
           m.text AS main_type, c.text AS copy_type
    FROM m FULL JOIN c USING (table_name, column_name)
)
WHERE difference IS NOT NULL
"""

PACKAGES_TO_RECOMPILE = """
SELECT owner, object_name AS package_name,
       bool_or(object_type = 'PACKAGE') AS invalid_specification,
       bool_or(object_type = 'PACKAGE BODY') AS invalid_body,
       (SELECT count(DISTINCT owner) FROM all_objects o WHERE o.object_name = p.object_name)
       AS owners
FROM all_objects p WHERE object_type IN ('PACKAGE', 'PACKAGE BODY') AND status = 'INVALID'
GROUP BY owner, object_name
"""

FAILED_CALLS_LOG = f"""
SELECT 'lookup' AS operation, empno, job, NULL::TEXT AS table_name,
       if(matches = 0, 'NO_DATA', 'TOO_MANY_ROWS') AS er_code,
       if(matches = 0, 'no staff row has', 'several staff rows have') || ' this employee and job'
       AS er_msg
FROM ({LOOKUP_VERSIONS}) WHERE matches <> 1
UNION ALL
SELECT DISTINCT 'schema_report', NULL, NULL, table_name, 'INFO_LENGTH',
       'a line of the description is longer than 100 characters'
FROM ({SCHEMA_REPORT}) WHERE length(info) > 100
"""
