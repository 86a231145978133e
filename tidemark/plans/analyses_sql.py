"""Reference SQL (DuckDB dialect) for the analyses; the tests compare each job with its statement."""

from __future__ import annotations

from tidemark.plans.reference_sql import _REPORT_PREFIX, CUTOFF

MONTH = "CAST(last_day(dates) AS TIMESTAMP)"

SHORTFALL_EPISODES_SQL = _REPORT_PREFIX + f"""
, short AS (
  SELECT inn, date_trunc('month', dates) AS m, max(-abs_ch) AS gap FROM report
  WHERE trg_name = 'РСС ниже норматива' AND inn IS NOT NULL AND trig = 1 GROUP BY ALL
),
starts AS (SELECT s.* FROM short s WHERE NOT EXISTS (SELECT 1 FROM short p WHERE p.inn = s.inn AND p.m = s.m - INTERVAL 1 MONTH)),
spans AS (
  SELECT s.inn, s.m AS first, (
    SELECT min(e.m) FROM short e WHERE e.inn = s.inn AND e.m >= s.m
      AND NOT EXISTS (SELECT 1 FROM short n WHERE n.inn = e.inn AND n.m = e.m + INTERVAL 1 MONTH)) AS last
  FROM starts s
)
SELECT p.inn, CAST(last_day(first) AS TIMESTAMP) AS first_month, CAST(last_day(last) AS TIMESTAMP) AS last_month,
       count(*) AS n_months, max(gap) AS largest_gap, last = (SELECT max(date_trunc('month', dates)) FROM report) AS is_open
FROM spans p JOIN short s ON s.inn = p.inn AND s.m BETWEEN first AND last GROUP BY p.inn, first, last"""

WORKLOAD_TREND_SQL = _REPORT_PREFIX + f"""
, months AS (SELECT DISTINCT {MONTH} AS month_end FROM report),
counts AS (
  SELECT d.department, m.month_end,
         (SELECT coalesce(sum(trig), 0) FROM report r WHERE r.department = d.department AND last_day(r.dates) = m.month_end) AS n_fired
  FROM (SELECT DISTINCT department FROM report) d CROSS JOIN months m
)
SELECT department, month_end, CAST(n_fired AS BIGINT) AS n_fired,
       CAST(n_fired - lag(n_fired) OVER (PARTITION BY department ORDER BY month_end) AS BIGINT) AS change FROM counts"""


def _capital_outcomes(table: str, any_line: str) -> str:
    return f"""
SELECT '{table}' AS source, dates, CASE
    WHEN NOT EXISTS (SELECT 1 FROM ch c WHERE c.id = s.id AND c.is_deleted = 0 AND s.dates BETWEEN c.effective_from AND c.effective_to) THEN 'no_firm'
    WHEN NOT EXISTS (SELECT 1 FROM lh l WHERE l.id = s.id AND l.is_deleted = 0 AND l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC', 'PT_DL')
                     AND s.dates BETWEEN l.effective_from AND l.effective_to) THEN 'no_licence'
    WHEN s.form_id NOT IN (SELECT form_id FROM report_forms WHERE version = 0) THEN 'not_original'
    WHEN {any_line} AND NOT EXISTS (SELECT 1 FROM flh f WHERE f.line_id = s.line_id AND f.is_deleted = 0
                     AND f.line_name = 'Размер собственных средств' AND s.dates BETWEEN f.effective_from AND f.effective_to) THEN 'other_line'
    WHEN NOT EXISTS (SELECT 1 FROM ch c WHERE c.id = s.id AND c.is_deleted = 0 AND s.dates BETWEEN c.effective_from AND c.effective_to
                     AND c.inn NOT IN (SELECT inn FROM excl)) THEN 'excluded'
    WHEN dates > {CUTOFF} THEN 'reported' ELSE 'before_cutoff' END AS outcome
FROM {table} s"""


RECONCILIATION_SQL = _REPORT_PREFIX + f"""
, outcomes AS (
{_capital_outcomes('own_funds', 'TRUE')}
UNION ALL
{_capital_outcomes('min_funds', 'FALSE')}
UNION ALL
SELECT 'client_counts', dates, CASE
    WHEN NOT EXISTS (SELECT 1 FROM ch c WHERE c.inn = s.inn AND c.is_deleted = 0 AND s.dates BETWEEN c.effective_from AND c.effective_to) THEN 'no_firm'
    WHEN NOT EXISTS (SELECT 1 FROM ch c JOIN lh l ON l.id = c.id AND l.is_deleted = 0 AND l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC')
                     WHERE c.inn = s.inn AND c.is_deleted = 0 AND s.dates BETWEEN c.effective_from AND c.effective_to
                     AND s.dates BETWEEN l.effective_from AND l.effective_to) THEN 'no_licence'
    WHEN coalesce(bo_du_dep, '') NOT IN ('Брокерская деятельность', 'Доверительное управление', 'Депозитарная деятельность') THEN 'other_activity'
    WHEN dates > {CUTOFF} THEN 'reported' ELSE 'before_cutoff' END
FROM client_counts s
)
SELECT source, dates, outcome, count(*) AS n_rows FROM outcomes GROUP BY ALL"""

UNLICENSED_ACTIVITY_SQL = _REPORT_PREFIX + """
, needs AS (
  SELECT inn, bo_du_dep, dates, CAST(sum(DISTINCT clients) AS BIGINT) AS clients,
         CASE bo_du_dep WHEN 'Брокерская деятельность' THEN 'PT_BR' WHEN 'Доверительное управление' THEN 'PT_SC' ELSE 'PT_DP' END AS need
  FROM client_counts
  WHERE clients > 0 AND bo_du_dep IN ('Брокерская деятельность', 'Доверительное управление', 'Депозитарная деятельность') GROUP BY ALL
),
firms AS (
  SELECT n.*, c.id FROM needs n LEFT JOIN ch c ON c.inn = n.inn AND c.is_deleted = 0 AND n.dates BETWEEN c.effective_from AND c.effective_to
),
held AS (SELECT f.*, l.effective_from AS a, l.effective_to AS b FROM firms f LEFT JOIN lh l ON l.id = f.id AND l.lic_type = f.need AND l.is_deleted = 0)
SELECT inn, bo_du_dep, dates, CASE
    WHEN count(id) = 0 THEN 'unregistered' WHEN bool_or(b < dates) THEN 'ended' WHEN bool_or(a > dates) THEN 'not_yet' ELSE 'never' END AS reason, clients
FROM held GROUP BY inn, bo_du_dep, dates, clients HAVING NOT coalesce(bool_or(dates BETWEEN a AND b), FALSE)"""


def _quarantine(table: str, key: str, columns: str) -> str:
    names = ["id", "inn", "name", "address", "type", "lic_id", "lic_type", "curator", "department", "other_dep", "line_id", "line_name"]
    own = ", ".join(c if c in columns.split() else f"NULL AS {c}" for c in names)
    row = ", ".join(columns.split())
    return f"""SELECT '{table}' AS table_name, update_date, CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'conflicting_key' END AS reason, {own}
FROM {table} s WHERE {key} IS NULL OR (
  SELECT count(*) FROM (SELECT DISTINCT {row} FROM {table} o WHERE o.{key} = s.{key} AND o.update_date = s.update_date)) > 1"""


QUARANTINE_SQL = "\nUNION ALL\n".join([
    _quarantine("company", "id", "id inn name address type"),
    _quarantine("licenses", "lic_id", "lic_id id lic_type"),
    _quarantine("curators", "inn", "inn curator department other_dep"),
    _quarantine("form_lines", "line_id", "line_id line_name"),
])

QUERIES = {
    "shortfall_episodes": SHORTFALL_EPISODES_SQL,
    "department_workload_trend": WORKLOAD_TREND_SQL,
    "filing_reconciliation": RECONCILIATION_SQL,
    "unlicensed_activity": UNLICENSED_ACTIVITY_SQL,
    "dimension_history_with_quarantine": QUARANTINE_SQL,
}
