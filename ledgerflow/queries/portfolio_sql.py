"""Reference DuckDB SQL for the portfolio reports, written for readability over performance."""

from ledgerflow.queries.common_sql import percent

_KNOWN_KPI = "kpi IN ('ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST')"
_ACTIVE = "date_end >= DATE '2024-01-01'"

REPORTABLE_BALANCES = f"""
SELECT date_report, kpi, tb_id, client_id, c_summ FROM emp_data_client
WHERE {_KNOWN_KPI} AND date_report IS NOT NULL AND c_summ <> 0
"""
_CLIENT_SUMS = f"""
SELECT date_report, kpi, tb_id, client_id, sum(c_summ) AS amount,
       row_number() OVER (
           PARTITION BY date_report, kpi, tb_id ORDER BY sum(c_summ) DESC, client_id
       )::INT AS rnk
FROM ({REPORTABLE_BALANCES}) WHERE client_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

KPI_SNAPSHOT = (
    f"{REPORTABLE_BALANCES} AND kpi = 'ACT_OST' AND date_report = DATE '2025-12-31'"
)

ACTIVE_BRANCHES = f"""
SELECT t.*, (SELECT count(*) FROM ({REPORTABLE_BALANCES}) WHERE tb_id = id_tb) AS n_balances,
       (SELECT max(date_report) FROM ({REPORTABLE_BALANCES}) WHERE tb_id = id_tb) AS last_report
FROM emp_spr_tb t WHERE {_ACTIVE}
"""

PORTFOLIO_SHARE = f"""
SELECT *, {percent("c_summ", "branch_total")}::DECIMAL(38, 2) AS pers
FROM (
    SELECT *, sum(c_summ) OVER (PARTITION BY date_report, kpi, tb_id) AS branch_total
    FROM ({REPORTABLE_BALANCES})
)
"""

TOP_N_BY_SHARE = f"""
SELECT date_report, kpi, tb_id,
       row_number() OVER (
           PARTITION BY date_report, kpi, tb_id
           ORDER BY pers DESC, c_summ DESC, client_id NULLS LAST
       )::INT AS rnk,
       client_id, c_summ, pers
FROM ({PORTFOLIO_SHARE}) QUALIFY rnk <= 10
"""

TOP_CLIENTS_STREAM = (
    f"SELECT * EXCLUDE (kpi) FROM ({TOP_N_BY_SHARE}) WHERE kpi = 'ACT_OST'"
)


def _top_clients(day: str, kpi: str) -> str:
    return f"""
    SELECT date_report, client_id, client_name, tb_id, tb_name, kpi, c_summ AS sum_rev, pers, rnk
    FROM ({TOP_N_BY_SHARE})
    JOIN emp_clients USING (client_id)
    JOIN emp_spr_tb ON id_tb = tb_id AND {_ACTIVE}
    WHERE date_report = DATE '{day}' AND kpi = '{kpi}'
    """


def _reload(call_no: int, day: str, kpi: str, table: str, accepted: bool) -> str:
    return f"""
    SELECT {call_no} AS call_no, DATE '{day}' AS date_report, '{kpi}' AS kpi, {accepted} AS accepted,
           count(*) FILTER ({accepted}) AS ins_row, count(*) AS table_rows,
           sum(sum_rev) AS table_sum
    FROM ({table})
    """


TOP_CLIENTS = _top_clients("2025-12-31", "ACT_OST")

TOP_CLIENTS_RELOAD = "UNION ALL".join(
    [
        _reload(
            1, "2025-11-30", "ACT_OST", _top_clients("2025-11-30", "ACT_OST"), True
        ),
        _reload(2, "2025-12-15", "OD_OST", _top_clients("2025-12-15", "OD_OST"), True),
        _reload(
            3, "2025-12-31", "PSV_OST", _top_clients("2025-12-31", "PSV_OST"), True
        ),
        _reload(
            4, "2025-12-31", "act_ost", _top_clients("2025-12-31", "PSV_OST"), False
        ),
    ]
)

TOP_CLIENTS_BANK_WIDE = f"""
WITH sums AS (
    SELECT date_report, kpi, client_id, count(DISTINCT tb_id) AS branches, sum(c_summ) AS sum_rev,
           sum(sum(c_summ)) OVER (PARTITION BY date_report, kpi) AS total
    FROM ({REPORTABLE_BALANCES}) GROUP BY 1, 2, 3
)
SELECT date_report, kpi,
       row_number() OVER (
           PARTITION BY date_report, kpi ORDER BY sum_rev DESC, client_id
       )::INT AS rnk,
       client_id, client_name, branches, sum_rev,
       {percent("sum_rev", "total")}::DECIMAL(38, 2) AS pers
FROM sums LEFT JOIN emp_clients USING (client_id)
WHERE client_id IS NOT NULL QUALIFY rnk <= 10
"""

TOP_CLIENTS_RANK_MOVES = f"""
WITH lists AS (SELECT * FROM ({_CLIENT_SUMS}) WHERE rnk <= 10 AND tb_id IS NOT NULL),
months AS (SELECT make_date(2025, n::INT, 1) AS first_day FROM range(1, 13) numbers(n)),
this_month AS (
    SELECT date_report, kpi, tb_id, client_id, rnk
    FROM lists JOIN months ON date_report = last_day(first_day)
),
last_month AS (
    SELECT last_day(first_day) AS date_report, kpi, tb_id, client_id, rnk AS rnk_last
    FROM lists JOIN months ON lists.date_report = first_day - 1
)
SELECT date_report, kpi, tb_id, client_id, rnk, rnk_last,
       CASE WHEN rnk_last IS NULL THEN 'entered' WHEN rnk IS NULL THEN 'left'
            WHEN rnk < rnk_last THEN 'up' WHEN rnk > rnk_last THEN 'down' ELSE 'same' END AS move
FROM this_month FULL JOIN last_month USING (date_report, kpi, tb_id, client_id)
"""

PORTFOLIO_CONCENTRATION = f"""
SELECT date_report, kpi, tb_id, count(*) AS n_clients, sum(amount) AS total,
       max(share) AS top1_share, sum(share) FILTER (rnk <= 10) AS top10_share,
       sum(share * share) AS hhi
FROM (
    SELECT *, amount::DOUBLE / sum(amount) OVER (PARTITION BY date_report, kpi, tb_id) AS share
    FROM ({_CLIENT_SUMS}) WHERE amount > 0
)
GROUP BY ALL
"""

PORTFOLIO_DYNAMICS = f"""
SELECT client_id, kpi,
       sum(c_summ) FILTER (date_report = '2025-12-31') AS c_sum,
       sum(c_summ) FILTER (date_report = '2025-11-30') AS c_sum_m,
       sum(c_summ) FILTER (date_report = '2025-09-30') AS c_sum_q,
       sum(c_summ) FILTER (date_report = '2024-12-31') AS c_sum_y,
       c_sum - c_sum_m AS change_m, c_sum - c_sum_q AS change_q, c_sum - c_sum_y AS change_y
FROM emp_data_client
WHERE {_KNOWN_KPI} AND client_id IS NOT NULL
  AND date_report IN ('2025-12-31', '2025-11-30', '2025-09-30', '2024-12-31')
GROUP BY client_id, kpi
"""


def _totals(level: str, branch_expr: str) -> str:
    return f"""
    SELECT date_report, '{level}' AS level, {branch_expr} AS tb_id,
           count(DISTINCT client_id) AS n_clients,
           sum(c_summ) FILTER (kpi = 'ACT_OST') AS act_ost,
           sum(c_summ) FILTER (kpi = 'PSV_OST') AS psv_ost,
           sum(c_summ) FILTER (kpi = 'OD_OST') AS od_ost,
           sum(c_summ) FILTER (kpi = 'ZAP_OST') AS zap_ost
    FROM ({REPORTABLE_BALANCES}) b
    WHERE b.tb_id IN (SELECT id_tb FROM emp_spr_tb WHERE {_ACTIVE})
    GROUP BY ALL
    """


PORTFOLIO_TOTALS = f"{_totals('branch', 'b.tb_id')} UNION ALL {_totals('bank', 'NULL')}"

PORTFOLIO_CUMULATIVE_SHARE = f"""
WITH sums AS (
    SELECT kpi, client_id, sum(c_summ) AS sum_rev FROM emp_data_client
    WHERE date_report = DATE '2025-12-31' AND {_KNOWN_KPI} AND client_id IS NOT NULL
    GROUP BY ALL HAVING sum(c_summ) > 0
),
running AS (
    SELECT *, row_number() OVER by_size AS rnk, sum(sum_rev) OVER by_size AS cum_sum,
           sum(sum_rev) OVER (PARTITION BY kpi) AS total
    FROM sums WINDOW by_size AS (PARTITION BY kpi ORDER BY sum_rev DESC, client_id)
)
SELECT * EXCLUDE (total), {percent("cum_sum", "total")}::DECIMAL(38, 2) AS cum_pers FROM running
"""

PORTFOLIO_UNMATCHED_BALANCES = f"""
SELECT date_report, reason, count(*) AS n_rows, sum(c_summ) AS total
FROM (
    SELECT date_report, c_summ,
           CASE WHEN kpi IS NULL OR NOT {_KNOWN_KPI} THEN 'bad_kpi'
                WHEN date_report IS NULL THEN 'no_date'
                WHEN coalesce(c_summ, 0) = 0 THEN 'no_amount'
                WHEN NOT EXISTS (FROM emp_spr_tb WHERE id_tb = tb_id) THEN 'unknown_branch'
                WHEN entries = 0 THEN 'closed_branch'
                WHEN NOT EXISTS (FROM emp_clients c WHERE c.client_id = b.client_id)
                    THEN 'unknown_client'
                WHEN entries > 1 THEN 'doubled_branch'
                ELSE 'ok' END AS reason
    FROM (
        SELECT *, (SELECT count(*) FROM emp_spr_tb WHERE id_tb = tb_id AND {_ACTIVE}) AS entries
        FROM emp_data_client
    ) b
)
GROUP BY ALL
"""
