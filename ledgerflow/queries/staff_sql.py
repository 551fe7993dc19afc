"""Reference DuckDB SQL for the staff reports, written for readability over performance."""


def _fraction_in_cents(amount: str, divisor: str) -> str:
    cents = f"(2 * abs({amount} * 100)::HUGEINT + {divisor}) // (2 * {divisor})"
    return f"((sign({amount}) * ({cents}))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)"


_RAISES = f"""
SELECT *, coalesce(date_end IS NULL AND job <> 'PRESIDENT' AND sal < floor_sal, false) AS raised,
       if(raised, floor_sal, sal) AS new_sal
FROM (
    SELECT *, (
        SELECT {_fraction_in_cents("p.sal::DECIMAL(38, 2)", "5")} FROM emp p
        WHERE p.job = 'PRESIDENT' AND p.date_end IS NULL
        ORDER BY p.empno, p.sal DESC NULLS LAST LIMIT 1
    ) AS floor_sal
    FROM emp
)
"""
_PROPER_VERSIONS = """
SELECT DISTINCT * FROM emp
WHERE date_start IS NOT NULL AND (date_end IS NULL OR date_end > date_start)
"""
_CHAINS = """
employees AS (SELECT empno, min(mgr) AS mgr FROM emp WHERE date_end IS NULL GROUP BY empno),
chains AS (
    SELECT empno, empno AS reached, mgr AS next, [empno] AS path FROM employees
    UNION ALL
    SELECT c.empno, e.empno, e.mgr, list_append(path, e.empno)
    FROM chains c JOIN employees e ON e.empno = c.next
    WHERE NOT list_contains(path, e.empno)
)
"""

BENCHMARK_SALARY = """
SELECT job, count(DISTINCT e.empno) AS holders, min(e.empno) AS empno,
       first(e.sal ORDER BY e.empno, e.sal DESC NULLS LAST) AS sal,
       min(e.sal) AS lowest_sal, max(e.sal) AS highest_sal
FROM emp e WHERE date_end IS NULL AND job IS NOT NULL GROUP BY job
"""

BELOW_SALARY_FLOOR = (
    f"SELECT empno, ename, job, deptno, sal, new_sal FROM ({_RAISES}) WHERE raised"
)

INDEX_SALARIES = f"""
SELECT empno, ename, job, mgr, hiredate, new_sal AS sal, comm, deptno, date_start, date_end
FROM ({_RAISES})
"""

SALARY_CHANGE_REPORT = (
    f"SELECT ename, sal AS old_sal, new_sal FROM ({_RAISES}) WHERE raised"
)

INDEXATION_ROW_ERRORS = f"""
SELECT empno, ename, sal AS old_sal, if(error IS NULL, new_sal, sal) AS new_sal,
       error[1] AS er_code, error[2] AS er_msg
FROM (
    SELECT *, CASE WHEN abs(new_sal) >= 1000000 THEN ['SAL_RANGE', 'sal does not fit decimal(8,2)']
                   WHEN length(job) > 50 THEN ['JOB_LENGTH', 'job is longer than 50 characters']
                   WHEN mgr IS NULL THEN ['NO_MGR', 'mgr is missing'] END AS error
    FROM ({_RAISES}) WHERE raised
)
"""

STAFF_BY_JOB = f"""
SELECT job, count(*) AS versions, count(*) FILTER (date_end IS NULL) AS open_rows,
       sum(sal) FILTER (date_end IS NULL) AS payroll, count(*) FILTER (raised) AS below_floor
FROM ({_RAISES}) GROUP BY job
"""

INDEXATION_COST_BY_DEPT = f"""
SELECT deptno, count(*) AS staff_rows, count(*) FILTER (raised) AS raised_rows,
       sum(sal) AS payroll_before, sum(new_sal) AS payroll_after,
       coalesce(sum(new_sal - sal), 0) AS cost
FROM ({_RAISES}) WHERE date_end IS NULL GROUP BY deptno
"""

INDEXATION_COST_BY_MANAGER = f"""
WITH RECURSIVE {_CHAINS},
costs AS (SELECT empno, sum(new_sal - sal) AS own FROM ({_RAISES}) GROUP BY empno)
SELECT reached AS empno, count(*) AS subordinates, coalesce(sum(own), 0) AS cost
FROM chains c JOIN costs USING (empno) WHERE reached <> c.empno GROUP BY reached
"""

INDEXATION_SCENARIOS = f"""
WITH scenarios AS (
    SELECT *, {_fraction_in_cents("benchmark::DECIMAL(38, 2)", "divisor")} AS floor_sal
    FROM (
        SELECT job, unnest([2, 3, 4, 5, 6]) AS divisor, sal AS benchmark FROM ({BENCHMARK_SALARY})
    )
)
SELECT s.*, count(e.empno) AS raised_rows, coalesce(sum(floor_sal - sal), 0) AS cost
FROM scenarios s
LEFT JOIN (FROM emp WHERE date_end IS NULL) e ON e.job <> s.job AND sal < floor_sal
GROUP BY ALL
"""

LOOKUP_VERSIONS = """
WITH counted AS (
    SELECT k.*, (SELECT count(*) FROM emp e WHERE e.empno = k.empno AND e.job = k.job) AS matches
    FROM (SELECT DISTINCT empno, job FROM job_changes) k
)
SELECT k.empno, k.job,
       CASE matches WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
       matches, e.* EXCLUDE (empno, job)
FROM counted k LEFT JOIN emp e ON e.empno = if(matches = 1, k.empno, NULL) AND e.job = k.job
"""

JOB_CHANGE_OUTCOMES = """
WITH staff AS (
    SELECT empno, count(*) FILTER (date_end IS NULL) AS open_rows,
           first(job) FILTER (date_end IS NULL) AS open_job,
           first(date_start) FILTER (date_end IS NULL) AS open_start
    FROM emp GROUP BY empno
),
checked AS (
    SELECT *, CASE WHEN open_rows IS NULL THEN 'unknown_employee'
                   WHEN open_rows = 0 THEN 'no_open_version'
                   WHEN open_rows > 1 THEN 'ambiguous'
                   WHEN effective_date IS NULL THEN 'no_date'
                   WHEN length(job) > 50 THEN 'job_too_long' END AS unusable
    FROM (SELECT DISTINCT seq, empno, job, effective_date FROM job_changes)
    LEFT JOIN staff USING (empno)
),
dated AS (
    SELECT *, coalesce(unusable, CASE WHEN effective_date < open_start OR EXISTS (
        FROM checked p
        WHERE p.empno = c.empno AND p.seq < c.seq AND p.unusable IS NULL
          AND p.effective_date > c.effective_date
    ) THEN 'backdated' END) AS rejection
    FROM checked c
),
accepted AS (
    SELECT *, lag(job, 1, open_job) OVER (PARTITION BY empno ORDER BY seq) AS old_job
    FROM dated WHERE rejection IS NULL
)
SELECT seq, empno, job, effective_date,
       if(job IS DISTINCT FROM old_job, 'applied', 'unchanged') AS outcome, old_job
FROM accepted
UNION ALL
SELECT seq, empno, job, effective_date, rejection, NULL FROM dated WHERE rejection IS NOT NULL
"""

JOB_HISTORY_SCD2 = f"""
WITH applied AS (SELECT * FROM ({JOB_CHANGE_OUTCOMES}) WHERE outcome = 'applied')
SELECT e.* REPLACE (
    coalesce(date_end, (SELECT min(effective_date) FROM applied a WHERE a.empno = e.empno))
    AS date_end
)
FROM emp e
UNION ALL
SELECT e.* REPLACE (
    a.job AS job, effective_date AS date_start,
    lead(effective_date) OVER (PARTITION BY a.empno ORDER BY seq) AS date_end
)
FROM applied a JOIN emp e ON e.empno = a.empno AND e.date_end IS NULL
"""
JOB_HISTORY_STREAM = JOB_HISTORY_SCD2

RENAME_JOB = """
WITH marked AS (
    SELECT *, date_end IS NULL AND job = 'CLERK'
              AND coalesce(date_start <= DATE '2026-01-01', true)
              AND count(*) FILTER (date_end IS NULL) OVER (PARTITION BY empno) = 1 AS holder
    FROM emp
)
SELECT * EXCLUDE (holder) REPLACE (if(holder, DATE '2026-01-01', date_end) AS date_end) FROM marked
UNION ALL
SELECT * EXCLUDE (holder) REPLACE ('ASSOCIATE' AS job, DATE '2026-01-01' AS date_start)
FROM marked WHERE holder
"""

SPLIT_REJECTS = """
WITH rejects AS (
    SELECT *, 'SAL_RANGE' AS er_code, 'sal does not fit decimal(8,2)' AS er_msg
    FROM emp WHERE abs(sal) >= 1000000
    UNION ALL
    SELECT *, 'JOB_LENGTH', 'job is longer than 50 characters' FROM emp WHERE length(job) > 50
    UNION ALL
    SELECT *, 'NO_MGR', 'mgr is missing' FROM emp WHERE mgr IS NULL
)
SELECT * FROM rejects
UNION ALL
SELECT *, NULL, NULL FROM emp
WHERE coalesce(abs(sal), 0) < 1000000 AND coalesce(length(job), 0) <= 50 AND mgr IS NOT NULL
"""

STAFF_AS_OF = """
WITH holding AS (
    SELECT DISTINCT * FROM emp
    WHERE date_start <= DATE '2023-12-31' AND coalesce(date_end > DATE '2023-12-31', true)
),
listed AS (
    SELECT c.empno, versions, ename, job, sal, deptno, mgr
    FROM (SELECT empno, count(*) AS versions FROM holding GROUP BY empno) c
    LEFT JOIN holding h ON h.empno = if(versions = 1, c.empno, NULL)
)
SELECT e.*, m.ename AS mgr_name, m.job AS mgr_job
FROM listed e LEFT JOIN listed m ON m.empno = e.mgr
"""

HEADCOUNT_PAYROLL_BY_MONTH = """
WITH months AS (
    SELECT last_day(DATE '2020-01-01' + to_months(n::INT)) AS month_end FROM range(60) numbers(n)
),
paid AS (
    SELECT month_end, deptno, empno, max(sal) AS sal
    FROM months JOIN emp ON date_start <= month_end AND coalesce(date_end > month_end, true)
    GROUP BY ALL
)
SELECT month_end, deptno, count(*) AS headcount, sum(sal) AS payroll FROM paid GROUP BY ALL
"""

JOB_TRANSITIONS = f"""
WITH versions AS ({_PROPER_VERSIONS})
SELECT a.job AS from_job, b.job AS to_job, count(*) AS moves, count(DISTINCT a.empno) AS employees,
       avg(a.date_end - a.date_start) AS avg_days
FROM versions a JOIN versions b ON a.empno = b.empno AND a.date_end = b.date_start
WHERE a.job IS DISTINCT FROM b.job GROUP BY ALL
"""

JOB_HISTORY_CHECK = f"""
WITH proper AS MATERIALIZED (
    SELECT row_number() OVER () AS id, empno, date_start AS opens,
           coalesce(date_end, DATE 'infinity') AS closes
    FROM ({_PROPER_VERSIONS})
),
gaps AS (
    SELECT a.empno, min(b.opens) - a.closes AS days
    FROM proper a JOIN proper b ON a.empno = b.empno AND b.closes > a.closes
    GROUP BY a.empno, a.closes HAVING min(b.opens) > a.closes
),
counts AS (
    SELECT empno, (SELECT count(*) FROM emp e WHERE e.empno = d.empno) - count(*) AS repeated_rows,
           count(*) FILTER (date_end IS NULL) AS open_rows,
           count(*) FILTER (date_start IS NULL) AS undated_rows,
           count(*) FILTER (date_end < date_start) AS reversed_rows,
           (SELECT count(*) FROM proper a JOIN proper b USING (empno)
            WHERE a.empno = d.empno AND a.id < b.id AND a.opens < b.closes AND b.opens < a.closes
           ) AS overlap_pairs,
           (SELECT coalesce(sum(days), 0) FROM gaps g WHERE g.empno = d.empno)::BIGINT AS gap_days
    FROM (SELECT DISTINCT * FROM emp) d GROUP BY empno
)
SELECT * FROM counts
WHERE open_rows > 1 OR repeated_rows + undated_rows + reversed_rows + overlap_pairs + gap_days > 0
"""

JOB_HISTORY_SPELLS = f"""
WITH versions AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({_PROPER_VERSIONS})),
openings AS (
    SELECT * FROM versions v WHERE NOT EXISTS (
        FROM versions p
        WHERE p.empno = v.empno AND p.job IS NOT DISTINCT FROM v.job
          AND p.date_start < v.date_start AND coalesce(p.date_end >= v.date_start, true)
    )
),
placed AS (
    SELECT v.id, v.empno, v.job, v.date_end AS closes, max(o.date_start) AS date_start
    FROM versions v JOIN openings o
      ON o.empno = v.empno AND o.job IS NOT DISTINCT FROM v.job AND o.date_start <= v.date_start
    GROUP BY ALL
)
SELECT empno, job, date_start, if(bool_or(closes IS NULL), NULL, max(closes)) AS date_end,
       count(*) AS versions
FROM placed GROUP BY ALL
"""

REPORTING_LINES = f"""
WITH RECURSIVE {_CHAINS},
ends AS (SELECT * FROM chains ANTI JOIN employees e ON e.empno = next)
SELECT empno, mgr,
       CASE WHEN reached IS NULL THEN 'loop' WHEN next IS NULL THEN 'complete'
            ELSE 'broken' END AS status,
       reached AS top_empno, (len(path) - 1)::INT AS depth
FROM employees LEFT JOIN ends USING (empno)
"""
