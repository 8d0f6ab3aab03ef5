"""DuckDB statements that state the results of the record-table jobs independently.

They read the views ``members``, ``ledger`` and ``ledger_deltas``.
"""

MEMBER_TABLE_LOAD_SQL = """
SELECT member_id, name, age, phone, address FROM members
WHERE member_id IN (SELECT member_id FROM members GROUP BY member_id HAVING count(*) = 1)
"""

UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT member_id, count(*)::BIGINT AS n FROM members GROUP BY member_id HAVING count(*) > 1
"""

MEMBER_AGE_LOOKUP_SQL = "SELECT member_id, name, age, phone, address FROM members WHERE age = 30"

PARTITIONED_AGE_LOOKUP_SQL = MEMBER_AGE_LOOKUP_SQL

LEDGER_INCREMENTS_SQL = """
SELECT l.order_id, (l.total + coalesce(s.delta, 0))::DECIMAL(18,2) AS total
FROM ledger l
LEFT JOIN (SELECT order_id, sum(delta) AS delta FROM ledger_deltas WHERE delta IS NOT NULL GROUP BY order_id) s
  ON l.order_id = s.order_id
"""

LEDGER_STATEMENT_SQL = """
WITH changes AS (
  SELECT order_id, created_at, sum(delta) AS change FROM ledger_deltas WHERE delta IS NOT NULL GROUP BY 1, 2
)
SELECT c.order_id, c.created_at, c.change::DECIMAL(18,2) AS change,
       (l.total + sum(c.change) OVER (PARTITION BY c.order_id ORDER BY c.created_at))::DECIMAL(18,2) AS balance
FROM changes c JOIN ledger l USING (order_id)
"""

LEDGER_GUARDED_INCREMENTS_SQL = """
WITH bookings AS (
  SELECT order_id, list({'b': delta::DECIMAL(38,2), 'n': 0::BIGINT, 's': 0::DECIMAL(38,2)} ORDER BY created_at, delta DESC) AS steps
  FROM ledger_deltas WHERE delta IS NOT NULL GROUP BY order_id
),
folded AS (
  SELECT l.order_id, list_reduce(
    list_prepend({'b': l.total::DECIMAL(38,2), 'n': 0::BIGINT, 's': 0::DECIMAL(38,2)}, coalesce(steps, [])),
    lambda x, y: CASE WHEN y.b < 0 AND x.b + y.b < 0 THEN {'b': x.b, 'n': x.n + 1, 's': (x.s + y.b)::DECIMAL(38,2)}
                      ELSE {'b': (x.b + y.b)::DECIMAL(38,2), 'n': x.n, 's': x.s} END) AS r
  FROM ledger l LEFT JOIN bookings USING (order_id)
)
SELECT order_id, r.b::DECIMAL(18,2) AS total, r.n AS refused, r.s::DECIMAL(18,2) AS refused_sum FROM folded
"""

MEMBER_ID_LOOKUP_SQL = "SELECT member_id, name, age, phone, address FROM members WHERE member_id = 1"

UNKNOWN_KEY_DELTAS_SQL = """
SELECT order_id, delta, created_at FROM ledger_deltas
WHERE order_id NOT IN (SELECT order_id FROM ledger)
"""

LEDGER_AUDIT_SQL = f"""
SELECT 'before' AS measure, sum(total)::DECIMAL(38,2) AS amount FROM ledger
UNION ALL SELECT 'after', sum(total)::DECIMAL(38,2) FROM ({LEDGER_INCREMENTS_SQL})
UNION ALL SELECT 'applied', coalesce(sum(delta), 0)::DECIMAL(38,2) FROM ledger_deltas
  WHERE order_id IN (SELECT order_id FROM ledger)
UNION ALL SELECT 'unapplied', coalesce(sum(delta), 0)::DECIMAL(38,2) FROM ledger_deltas
  WHERE order_id NOT IN (SELECT order_id FROM ledger)
"""
