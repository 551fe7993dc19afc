"""DuckDB reference SQL for the debt reports, favoring readability over performance."""

from ledgerflow.queries.common_sql import match_key, percent

_FRIDAYS = (
    "SELECT DATE '2025-01-03' + 7 * n::INT AS actual_date FROM range(52) weeks(n)"
)
_FRIDAY_DEBTS = """
SELECT namee AS company_name, balance_date AS actual_date, sum(deb_dolg) AS c_sum
FROM emp_debitor WHERE dayname(balance_date) = 'Friday' GROUP BY ALL
"""


def _day(day: str) -> str:
    return f"SELECT DATE '{day}' AS actual_date"


def _slices(dates_sql: str) -> str:
    return f"""
    SELECT actual_date, period_type,
           CASE period_type
               WHEN 'R' THEN actual_date
               WHEN 'W' THEN actual_date - 7
               WHEN 'M' THEN date_trunc('month', actual_date)::DATE - 1
               WHEN 'Q' THEN date_trunc('quarter', actual_date)::DATE - 1
               WHEN 'Y' THEN date_trunc('year', actual_date)::DATE - 1
           END AS date_srez
    FROM (SELECT actual_date, unnest(['R', 'W', 'M', 'Q', 'Y']) AS period_type FROM ({dates_sql}))
    """


def _report(dates_sql: str, current: str, earlier: str, seen: str = "true") -> str:
    """Build the debt report query.

    ``current`` and ``earlier`` are the conditions that join current and prior-period balances ``d``
    to a snapshot ``s``. ``seen`` is an additional balance filter applied to both joins.
    """
    return f"""
    SELECT company_name, actual_date, date_srez, period_type, sum(now) AS c_sum,
           sum(before) AS c_sum_last, sum(now) - sum(before) AS dynamicc
    FROM (
        SELECT s.*, namee AS company_name, deb_dolg AS now, NULL AS before
        FROM ({_slices(dates_sql)}) s JOIN emp_debitor d ON {current} AND {seen}
        UNION ALL
        SELECT s.*, namee, NULL, deb_dolg
        FROM ({_slices(dates_sql)}) s JOIN emp_debitor d ON {earlier} AND {seen}
        WHERE s.period_type <> 'R'
    )
    GROUP BY ALL
    """


def _dated_report(dates_sql: str, seen: str = "true") -> str:
    return _report(
        dates_sql, "balance_date = actual_date", "balance_date = date_srez", seen
    )


PERIOD_SLICES = _slices(
    "SELECT DISTINCT balance_date AS actual_date FROM emp_debitor WHERE balance_date IS NOT NULL"
)

DEBT_BY_PERIOD = """
SELECT namee, period_type, sum(deb_dolg) AS sum_dolg, count(*) AS n_rows
FROM emp_debitor GROUP BY ALL
"""

PERIOD_COMPARE = """
SELECT namee, sum(deb_dolg) FILTER (period_type = 'R') AS c_sum,
       sum(deb_dolg) FILTER (period_type = 'M') AS c_sum_last, c_sum - c_sum_last AS dynamicc
FROM emp_debitor WHERE period_type IN ('R', 'M') GROUP BY namee
"""

DEBT_DYNAMICS = _report(
    _day("2025-12-26"), "d.period_type = 'R'", "d.period_type = s.period_type"
)
DEBT_REPORT_LOAD = DEBT_DYNAMICS
DEBT_REPORT_STREAM = DEBT_DYNAMICS

DEBT_REPORT_REFRESH = f"""
{_dated_report(_day("2025-12-19"), "loaded_at < TIMESTAMP '2025-12-26 01:00:00'")}
UNION ALL
{_dated_report(_day("2025-12-26"))}
"""

DEBT_WEEKLY_BACKFILL = _dated_report(_FRIDAYS)

DEBT_WEEKLY_CATCH_UP = f"""
SELECT s.actual_date, s.period_type, s.date_srez, count(r.actual_date) AS ins_row,
       sum(c_sum) AS c_sum, sum(c_sum_last) AS c_sum_last, sum(dynamicc) AS dynamicc
FROM ({_slices(_FRIDAYS)}) s
LEFT JOIN ({_dated_report(_FRIDAYS, "loaded_at < actual_date + INTERVAL 1 HOUR")}) r
  ON r.actual_date = s.actual_date AND r.period_type = s.period_type
GROUP BY ALL
"""

DEBT_DYNAMICS_CARRY_FORWARD = f"""
WITH slices AS ({_slices(_day("2025-12-17"))}),
daily AS (
    SELECT namee, balance_date, sum(deb_dolg) AS debt
    FROM emp_debitor WHERE deb_dolg IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT * FROM slices JOIN daily ON balance_date <= date_srez
    QUALIFY row_number() OVER (PARTITION BY namee, period_type ORDER BY balance_date DESC) = 1
)
SELECT r.namee AS company_name, s.period_type, s.date_srez, e.balance_date AS last_balance_date,
       r.debt AS c_sum, e.debt AS c_sum_last, r.debt - e.debt AS dynamicc
FROM latest r
JOIN slices s ON s.actual_date = r.actual_date AND r.period_type = 'R'
LEFT JOIN latest e
  ON e.namee IS NOT DISTINCT FROM r.namee AND e.period_type = s.period_type AND e.period_type <> 'R'
"""

DEBT_MOVEMENT_SUMMARY = f"""
SELECT actual_date, period_type,
       CASE WHEN r.c_sum IS NULL THEN 'gone' WHEN r.c_sum_last IS NULL THEN 'new'
            WHEN dynamicc > 0 THEN 'growing' WHEN dynamicc < 0 THEN 'repaying'
            ELSE 'unchanged' END AS direction,
       count(*) AS debtors, sum(r.c_sum) AS c_sum, sum(r.c_sum_last) AS c_sum_last
FROM ({DEBT_WEEKLY_BACKFILL}) r
WHERE period_type <> 'R' AND coalesce(r.c_sum, r.c_sum_last) IS NOT NULL
GROUP BY 1, 2, 3
"""

DEBT_TOP_MOVERS = f"""
SELECT period_type, if(dynamicc > 0, 'growing', 'repaying') AS direction,
       row_number() OVER (
           PARTITION BY period_type, dynamicc > 0
           ORDER BY abs(dynamicc) DESC, company_name NULLS LAST
       )::INT AS rnk,
       company_name, c_sum, c_sum_last, dynamicc
FROM ({DEBT_DYNAMICS}) WHERE dynamicc <> 0 QUALIFY rnk <= 10
"""

DEBT_GROWTH_STREAKS = f"""
WITH RECURSIVE weekly AS ({_FRIDAY_DEBTS}),
rises AS (
    SELECT a.company_name, a.actual_date, a.c_sum, b.c_sum AS before
    FROM weekly a JOIN weekly b
      ON a.company_name IS NOT DISTINCT FROM b.company_name AND b.actual_date = a.actual_date - 7
    WHERE a.c_sum > b.c_sum
),
streaks AS (
    SELECT a.company_name, a.actual_date AS first_friday, a.actual_date, a.c_sum, a.before
    FROM rises a ANTI JOIN rises b
      ON a.company_name IS NOT DISTINCT FROM b.company_name AND b.actual_date = a.actual_date - 7
    UNION ALL
    SELECT s.company_name, s.first_friday, r.actual_date, r.c_sum, s.before
    FROM streaks s JOIN rises r
      ON s.company_name IS NOT DISTINCT FROM r.company_name AND r.actual_date = s.actual_date + 7
)
SELECT company_name, first_friday, max(actual_date) AS last_friday, count(*) AS n_weeks,
       max(c_sum - before) AS growth
FROM streaks GROUP BY ALL HAVING count(*) >= 4
"""

DEBT_RESTATEMENTS = """
SELECT balance_date AS actual_date, namee AS company_name, count(*) FILTER (late) AS late_rows,
       sum(deb_dolg) FILTER (NOT late) AS reported_sum, sum(deb_dolg) AS final_sum,
       max(loaded_at::DATE - balance_date)::INT AS days_late
FROM (SELECT *, loaded_at >= balance_date + INTERVAL 1 HOUR AS late FROM emp_debitor)
WHERE dayname(balance_date) = 'Friday'
GROUP BY ALL HAVING bool_or(late)
"""

DEBT_LABEL_CHECK = f"""
SELECT d.period_type, s.period_type AS expected,
       CASE WHEN d.period_type IS NOT DISTINCT FROM s.period_type THEN 'ok'
            WHEN d.period_type IS NULL THEN 'missing'
            WHEN d.period_type NOT IN ('R', 'W', 'M', 'Q', 'Y') THEN 'unknown'
            ELSE 'wrong_date' END AS verdict,
       count(*) AS n_rows, count(DISTINCT namee) AS debtors, sum(deb_dolg) AS sum_dolg
FROM emp_debitor d LEFT JOIN ({_slices(_day("2025-12-26"))}) s ON balance_date = date_srez
GROUP BY ALL
"""

TOP_DEBTORS_BY_SHARE = f"""
SELECT actual_date,
       row_number() OVER (
           PARTITION BY actual_date ORDER BY c_sum DESC, company_name NULLS LAST
       )::INT AS rnk,
       company_name, c_sum, {percent("c_sum", "total")}::DECIMAL(38, 2) AS pers
FROM (SELECT *, sum(c_sum) OVER (PARTITION BY actual_date) AS total FROM ({_FRIDAY_DEBTS}))
WHERE c_sum <> 0 QUALIFY rnk <= 10
"""

DEBTOR_NAME_VARIANTS = f"""
SELECT namee, match_key,
       first_value(namee) OVER (PARTITION BY match_key ORDER BY n DESC, namee) AS main_name,
       count(*) OVER (PARTITION BY match_key) AS spellings,
       sum(debt) OVER (PARTITION BY match_key) AS group_debt
FROM (
    SELECT namee, {match_key("namee")} AS match_key, count(*) AS n,
           sum(deb_dolg) FILTER (period_type = 'R') AS debt
    FROM emp_debitor GROUP BY ALL
)
WHERE match_key <> ''
"""

DEBTOR_CLIENT_EXPOSURE = f"""
WITH debtors AS (
    SELECT {match_key("namee")} AS match_key, sum(deb_dolg) AS debt
    FROM emp_debitor WHERE period_type = 'R' GROUP BY ALL
),
matched AS (
    SELECT match_key, debt, count(c.client_id) AS matches,
           if(count(c.client_id) = 1, max(c.client_id), NULL) AS client_id
    FROM debtors LEFT JOIN emp_clients c ON match_key = {match_key("client_name")}
    WHERE match_key <> '' GROUP BY 1, 2
)
SELECT m.*, sum(c_summ) FILTER (kpi = 'ACT_OST') AS act_ost,
       sum(c_summ) FILTER (kpi = 'PSV_OST') AS psv_ost
FROM matched m
LEFT JOIN emp_data_client b ON b.client_id = m.client_id AND date_report = DATE '2025-11-30'
GROUP BY ALL
"""

DEBT_TREND_FORECAST = f"""
WITH points AS (
    SELECT company_name, (actual_date - DATE '2026-01-02') // 7 AS x, c_sum AS y
    FROM ({_FRIDAY_DEBTS})
    WHERE company_name IS NOT NULL AND c_sum IS NOT NULL AND actual_date <= DATE '2025-12-26'
),
sums AS (
    SELECT company_name, count(*) AS n, sum(x)::INT AS sx, sum(x * x)::INT AS sxx, sum(y) AS sy,
           sum(x * y) AS sxy
    FROM points GROUP BY ALL HAVING count(*) >= 4
)
SELECT company_name, n AS n_weeks, (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx) AS slope,
       (sxx * sy - sx * sxy)::DOUBLE / (n * sxx - sx * sx) AS forecast
FROM sums
"""


def _unpaid_since(day: str) -> str:
    opening_balance = (
        f"last(debt ORDER BY balance_date) FILTER (balance_date <= DATE '{day}')"
    )
    repaid = (
        f"sum(before - debt) FILTER (balance_date > DATE '{day}' AND before > debt)"
    )
    return f"greatest(coalesce({opening_balance}, 0) - coalesce({repaid}, 0), 0)"


DEBT_AGING = f"""
WITH daily AS (
    SELECT namee, balance_date, greatest(sum(deb_dolg), 0) AS debt FROM emp_debitor
    WHERE deb_dolg IS NOT NULL AND balance_date <= DATE '2025-12-26'
      AND (dayname(balance_date) = 'Friday' OR balance_date = last_day(balance_date))
    GROUP BY namee, balance_date
)
SELECT namee AS company_name, sum(debt) FILTER (balance_date = DATE '2025-12-26') AS c_sum,
       {_unpaid_since("2025-12-19")} AS since_w, {_unpaid_since("2025-11-30")} AS since_m,
       {_unpaid_since("2025-09-30")} AS since_q, {_unpaid_since("2024-12-31")} AS since_y
FROM (SELECT *, lag(debt) OVER (PARTITION BY namee ORDER BY balance_date) AS before FROM daily)
GROUP BY namee HAVING c_sum > 0
"""
