"""DuckDB reference SQL for the order reports, favoring readability over performance."""

_CHANGES = """
SELECT DISTINCT *, coalesce(op IN ('I', 'U', 'D') AND line_id IS NOT NULL, false) AS valid
FROM line_changes
"""
_VALID = f"SELECT * FROM ({_CHANGES}) WHERE valid"


def line_value(discount: str = "discount") -> str:
    return f"round(price::DECIMAL(28, 2) * qty * (100 - {discount}) * 0.01, 2)::DECIMAL(38, 2)"


def _latest_changes(predicate: str = "true") -> str:
    return (
        f"{_VALID} AND {predicate} QUALIFY seq = max(seq) OVER (PARTITION BY line_id)"
    )


def final_lines(predicate: str = "true") -> str:
    return f"""
    SELECT line_id, id_order, price, qty, true AS changed FROM ({_latest_changes(predicate)}) WHERE op <> 'D'
    UNION ALL
    SELECT *, false FROM emp_orders_detail ANTI JOIN ({_latest_changes(predicate)}) USING (line_id)
    """


def _amounts(lines: str) -> str:
    return f"""
    SELECT id, discount, count(line_id) AS n_lines, sum({line_value()}) AS amount
    FROM emp_orders LEFT JOIN ({lines}) ON id_order = id GROUP BY id, discount
    """


def order_metrics(since: str, until: str) -> str:
    """Build the query for table metrics after applying the changes loaded before ``until``.

    ``changed_lines`` counts the lines whose latest change was first loaded at or after ``since``.
    """
    predicate = f"loaded_at < TIMESTAMP '{until}'"
    processed_seqs = (
        f"SELECT seq FROM line_changes WHERE loaded_at < TIMESTAMP '{since}'"
    )
    return f"""
    SELECT (SELECT count(*) FROM ({_latest_changes(predicate)}) WHERE seq NOT IN ({processed_seqs}))
           AS changed_lines,
           (SELECT count(*) FROM ({_CHANGES}) WHERE {predicate} AND NOT valid) AS rejects,
           (SELECT count(*) FROM ({final_lines(predicate)})) AS n_lines,
           (SELECT sum(amount) FROM ({_amounts(final_lines(predicate))})) AS total_amount
    """


PRICE_ORDER_LINES = f"""
SELECT l.*, discount, {line_value()} AS sum_order
FROM emp_orders_detail l LEFT JOIN emp_orders ON id_order = id
"""

ORDER_TOTALS = _amounts("FROM emp_orders_detail")

APPLY_LINE_CHANGES = f"""
SELECT line_id, id_order, price, qty, {line_value()} AS sum_order
FROM ({final_lines()}) LEFT JOIN emp_orders ON id_order = id
"""

ORDER_TOTALS_STREAM = f"SELECT id, discount, amount FROM ({_amounts(final_lines())})"

REFRESH_ORDER_TOTALS = f"""
SELECT id, b.discount, b.amount AS amount_before, a.amount,
       EXISTS (FROM ({_VALID}) WHERE op <> 'D' AND id_order = id)
       OR EXISTS (FROM emp_orders_detail l JOIN ({_VALID}) USING (line_id) WHERE l.id_order = id)
       AS touched
FROM ({ORDER_TOTALS}) b JOIN ({ORDER_TOTALS_STREAM}) a USING (id)
"""

CHANGE_AUDIT = f"""
SELECT user_namee, changed_at::DATE AS act_date, NULL::BIGINT AS seq, NULL::TEXT AS er_code,
       NULL::TEXT AS er_msg, 'line change audit' AS oper_msg, count(*) FILTER (op = 'U') AS upd_row,
       count(*) FILTER (op = 'I') AS ins_row, count(*) FILTER (op = 'D') AS del_row
FROM ({_VALID}) GROUP BY 1, 2
UNION ALL
SELECT user_namee, changed_at::DATE, seq, if(op IN ('I', 'U', 'D'), 'NO_LINE_ID', 'BAD_OP'),
       if(op IN ('I', 'U', 'D'), 'the change names no line', 'op is not one of I, U, D'),
       'line change audit', 0, 0, 0
FROM ({_CHANGES}) WHERE NOT valid
"""

CHANGE_AUDIT_STREAM = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, user_namee,
       count(*) FILTER (valid AND op = 'I') AS ins_row,
       count(*) FILTER (valid AND op = 'U') AS upd_row,
       count(*) FILTER (valid AND op = 'D') AS del_row,
       count(*) FILTER (NOT valid) AS bad_row,
       count(*) FILTER (loaded_at > changed_at + INTERVAL 24 HOUR) AS late_row
FROM ({_CHANGES}) GROUP BY ALL
"""

PRICE_LINES_STREAM = f"""
SELECT seq, line_id, id_order, price, qty, discount, {line_value()} AS sum_order
FROM ({_VALID}) LEFT JOIN emp_orders ON id_order = id WHERE op <> 'D'
"""

# The version history of each line. Each version is valid over the range [seq, next_seq).
_STATES = f"""
SELECT *, lead(seq) OVER (PARTITION BY line_id ORDER BY seq NULLS FIRST) AS next_seq
FROM (
    SELECT NULL AS seq, NULL AS op, *, true AS present FROM emp_orders_detail
    UNION ALL
    SELECT seq, op, line_id, id_order, price, qty, true FROM ({_VALID}) WHERE op <> 'D'
    UNION ALL
    SELECT seq, op, line_id, NULL, NULL, NULL, false FROM ({_VALID}) WHERE op = 'D'
)
"""

LINE_CHANGE_IMAGES = f"""
WITH states AS ({_STATES})
SELECT n.seq, n.line_id, n.op, o.id_order AS old_order, o.price AS old_price, o.qty AS old_qty,
       n.id_order AS new_order, n.price AS new_price, n.qty AS new_qty,
       CASE WHEN n.present AND o.present IS NOT TRUE THEN 'inserted'
            WHEN o.present AND NOT n.present THEN 'deleted'
            WHEN o.id_order IS DISTINCT FROM n.id_order THEN 'moved'
            WHEN o.price IS DISTINCT FROM n.price OR o.qty IS DISTINCT FROM n.qty THEN 'updated'
            ELSE 'none' END AS effect
FROM states n LEFT JOIN states o ON o.next_seq = n.seq WHERE n.seq IS NOT NULL
"""

ORDER_AMOUNT_HISTORY = f"""
WITH touches AS (
    SELECT DISTINCT seq, unnest([old_order, new_order]) AS id FROM ({LINE_CHANGE_IMAGES})
)
SELECT id, t.seq,
       sum({line_value()})
       FILTER (coalesce(s.seq <= t.seq, true) AND coalesce(next_seq > t.seq, true)) AS amount
FROM touches t JOIN emp_orders USING (id) JOIN ({_STATES}) s ON id_order = id
GROUP BY ALL
"""

ORDER_LINES_NET_CHANGES = f"""
SELECT c.line_id, if(l.line_id IS NULL, 'I', 'U') AS op, seq, c.id_order, c.price, c.qty
FROM ({_latest_changes()}) c LEFT JOIN emp_orders_detail l ON l.line_id = c.line_id
WHERE c.op <> 'D' AND (l.line_id IS NULL OR c.id_order IS DISTINCT FROM l.id_order
                       OR c.price IS DISTINCT FROM l.price OR c.qty IS DISTINCT FROM l.qty)
UNION ALL
SELECT line_id, op, seq, NULL, NULL, NULL
FROM ({_latest_changes()}) SEMI JOIN emp_orders_detail USING (line_id) WHERE op = 'D'
"""


def _amounts_as_of(day: str) -> str:
    lines = final_lines(f"changed_at::DATE <= DATE '{day}'")
    return f"SELECT DATE '{day}' AS as_of, id, amount FROM ({_amounts(lines)})"


ORDER_TOTALS_AS_OF = " UNION ALL ".join(
    _amounts_as_of(day) for day in ("2025-10-31", "2025-11-30", "2025-12-31")
)

DISCOUNT_COST = f"""
SELECT discount, count(DISTINCT id) AS n_orders, count(price::DECIMAL(28, 2) * qty) AS n_lines,
       sum(price::DECIMAL(28, 2) * qty) AS gross, sum({line_value()}) AS net,
       gross - net AS given_away
FROM emp_orders LEFT JOIN emp_orders_detail ON id_order = id
WHERE discount IS NOT NULL GROUP BY discount
"""

ORDER_INTEGRITY_CHECK = f"""
SELECT id_order, 'no_header' AS fault, count(*) AS n_lines
FROM emp_orders_detail ANTI JOIN emp_orders ON id = id_order GROUP BY id_order
UNION ALL
SELECT id, 'no_lines', n_lines FROM ({ORDER_TOTALS}) WHERE n_lines = 0
UNION ALL
SELECT id, 'no_discount', n_lines FROM ({ORDER_TOTALS}) WHERE discount IS NULL
UNION ALL
SELECT id, 'discount_range', n_lines FROM ({ORDER_TOTALS}) WHERE discount < 0 OR discount > 100
UNION ALL
SELECT id_order, 'incomplete_lines', count(*)
FROM emp_orders_detail WHERE price IS NULL OR qty IS NULL GROUP BY id_order
"""
