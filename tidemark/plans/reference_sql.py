"""Reference SQL (DuckDB dialect) stating what the history and report jobs return, over
the input tables registered as views under their own names.  The tests compare each job
with its statement.

The statements are written independently of the Spark jobs: histories come from a grid
of every key against every load rather than from gaps between appearances, and the
relative change uses exact integer arithmetic (DuckDB divides decimals as doubles).
"""

from __future__ import annotations

END = "TIMESTAMP '2999-12-31 00:00:00'"
CUTOFF = "TIMESTAMP '2021-12-31 00:00:00'"


def _history_cte(name: str, table: str, key: str, tracked: list[str]) -> str:
    """CTE ``<name>`` with the type-2 history of ``table``."""
    attrs = ", ".join(tracked)
    d_attrs = ", ".join(f"d.{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    carried = ", ".join(f"CASE WHEN kind = 'A' THEN lag({c}) OVER w ELSE {c} END AS {c}" for c in tracked)
    return f"""
{name}_loads AS (
  SELECT update_date AS l, row_number() OVER (ORDER BY update_date) - 1 AS li
  FROM (SELECT DISTINCT update_date FROM {table} WHERE update_date IS NOT NULL)
),
{name}_rows AS (SELECT DISTINCT {key}, {attrs}, update_date FROM {table} WHERE {key} IS NOT NULL),
{name}_cnt AS (SELECT {key}, update_date, count(*) AS n FROM {name}_rows GROUP BY {key}, update_date),
{name}_grid AS (
  SELECT k.{key}, g.l, g.li
  FROM (SELECT DISTINCT {key} FROM {name}_rows) k CROSS JOIN {name}_loads g
),
{name}_state AS (
  SELECT g.{key}, g.l, g.li,
         CASE WHEN c.n IS NULL THEN 'A' WHEN c.n > 1 THEN 'Q' ELSE 'P' END AS kind,
         {d_attrs}
  FROM {name}_grid g
  LEFT JOIN {name}_cnt c ON c.{key} = g.{key} AND c.update_date = g.l
  LEFT JOIN {name}_rows d ON d.{key} = g.{key} AND d.update_date = g.l AND c.n = 1
),
{name}_events AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN kind = 'P' THEN 1 ELSE 0 END)
                OVER (PARTITION BY {key} ORDER BY li ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
    FROM {name}_state WHERE kind <> 'Q'
  ) WHERE seen = 1
),
{name}_changes AS (
  SELECT * FROM (
    SELECT *, lag(kind) OVER w AS pk, {lags}
    FROM {name}_events WINDOW w AS (PARTITION BY {key} ORDER BY li)
  ) WHERE pk IS NULL OR pk <> kind OR (kind = 'P' AND ({differs}))
),
{name} AS (
  SELECT {key}, {carried},
         l AS effective_from,
         coalesce(lead(l) OVER w - INTERVAL 1 SECOND, {END}) AS effective_to,
         CASE WHEN kind = 'A' THEN 1 ELSE 0 END AS is_deleted,
         pk AS opened_after
  FROM {name}_changes WINDOW w AS (PARTITION BY {key} ORDER BY li)
)"""


HISTORIES = ",".join(
    [
        _history_cte("ch", "company", "id", ["inn", "name", "address", "type"]),
        _history_cte("lh", "licenses", "lic_id", ["id", "lic_type"]),
        _history_cte("cuh", "curators", "inn", ["curator", "department", "other_dep"]),
        _history_cte("flh", "form_lines", "line_id", ["line_name"]),
    ]
)

INTERVALS = f"""
ci AS (
  SELECT inn, category, dates AS effective_from,
         coalesce(lead(dates) OVER (PARTITION BY inn ORDER BY dates, category NULLS FIRST) - INTERVAL 1 SECOND, {END}) AS effective_to
  FROM categorization
)"""

SERIES = f"""
b_inns AS (
  SELECT DISTINCT c.inn FROM ch c JOIN lh l ON c.id = l.id WHERE l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC')
),
d_inns AS (
  SELECT DISTINCT c.inn FROM ch c JOIN lh l ON c.id = l.id WHERE l.lic_type = 'PT_DL'
),
excl AS (
  SELECT DISTINCT inn FROM credit_org
  WHERE inn IS NOT NULL AND inn IN (SELECT inn FROM d_inns) AND inn NOT IN (SELECT inn FROM b_inns)
),
own AS (
  SELECT DISTINCT s.dates, c.inn, c.name, s.value
  FROM own_funds s
  JOIN ch c ON c.id = s.id AND s.dates BETWEEN c.effective_from AND c.effective_to AND c.is_deleted = 0
  WHERE EXISTS (SELECT 1 FROM lh l WHERE l.id = c.id AND l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC', 'PT_DL')
                AND s.dates BETWEEN l.effective_from AND l.effective_to AND l.is_deleted = 0)
    AND EXISTS (SELECT 1 FROM report_forms r WHERE r.form_id = s.form_id AND r.version = 0)
    AND EXISTS (SELECT 1 FROM flh f WHERE f.line_id = s.line_id AND f.line_name = 'Размер собственных средств'
                AND s.dates BETWEEN f.effective_from AND f.effective_to AND f.is_deleted = 0)
    AND c.inn NOT IN (SELECT inn FROM excl)
),
minimum AS (
  SELECT DISTINCT s.dates, c.inn, c.name, s.value
  FROM min_funds s
  JOIN ch c ON c.id = s.id AND s.dates BETWEEN c.effective_from AND c.effective_to AND c.is_deleted = 0
  WHERE EXISTS (SELECT 1 FROM lh l WHERE l.id = c.id AND l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC', 'PT_DL')
                AND s.dates BETWEEN l.effective_from AND l.effective_to AND l.is_deleted = 0)
    AND EXISTS (SELECT 1 FROM report_forms r WHERE r.form_id = s.form_id AND r.version = 0)
    AND c.inn NOT IN (SELECT inn FROM excl)
),
client_tuples AS (
  SELECT DISTINCT r.dates, r.inn, c.name,
         CASE r.bo_du_dep WHEN 'Брокерская деятельность' THEN 'Клиенты на БО'
                          WHEN 'Доверительное управление' THEN 'Клиенты ДУ'
                          ELSE 'Количество депонентов' END AS trg_name,
         coalesce(r.clients, 0) AS v
  FROM client_counts r
  JOIN ch c ON c.inn = r.inn AND r.dates BETWEEN c.effective_from AND c.effective_to AND c.is_deleted = 0
  WHERE r.bo_du_dep IN ('Брокерская деятельность', 'Доверительное управление', 'Депозитарная деятельность')
    AND EXISTS (SELECT 1 FROM lh l WHERE l.id = c.id AND l.lic_type IN ('PT_BR', 'PT_DP', 'PT_SC')
                AND r.dates BETWEEN l.effective_from AND l.effective_to AND l.is_deleted = 0)
),
clients AS (
  SELECT dates, trg_name, inn, name, CAST(sum(v) AS BIGINT) AS value FROM client_tuples GROUP BY dates, trg_name, inn, name
)"""

PAIRS = f"""
own_pairs AS (
  SELECT n.dates, n.inn, n.name, 'Собственные средства' AS trg_name,
         CAST(coalesce(p.value, 0) AS DECIMAL(22,4)) AS trg_wasvalue, CAST(coalesce(n.value, 0) AS DECIMAL(22,4)) AS trg_nowvalue
  FROM own n LEFT JOIN own p
    ON n.inn = p.inn AND n.dates > p.dates + INTERVAL 27 DAY AND n.dates < p.dates + INTERVAL 32 DAY
  WHERE n.dates > {CUTOFF}
),
shortfall_pairs AS (
  SELECT DISTINCT m.dates, m.inn, m.name, 'РСС ниже норматива' AS trg_name,
         CAST(coalesce(m.value, 0) AS DECIMAL(22,4)) AS trg_wasvalue, CAST(coalesce(r.value, 0) AS DECIMAL(22,4)) AS trg_nowvalue
  FROM minimum m LEFT JOIN own r ON r.inn = m.inn AND r.dates = m.dates
  WHERE m.dates > {CUTOFF}
),
client_pairs AS (
  SELECT n.dates, n.inn, n.name, n.trg_name, coalesce(p.value, 0) AS trg_wasvalue, n.value AS trg_nowvalue
  FROM clients n LEFT JOIN clients p
    ON n.inn = p.inn AND n.trg_name = p.trg_name AND n.dates > p.dates + INTERVAL 27 DAY AND n.dates < p.dates + INTERVAL 32 DAY
  WHERE n.dates > {CUTOFF}
),
pairs AS (
  SELECT * FROM own_pairs
  UNION ALL SELECT * FROM shortfall_pairs
  UNION ALL SELECT dates, inn, name, trg_name, CAST(trg_wasvalue AS DECIMAL(22,4)), CAST(trg_nowvalue AS DECIMAL(22,4)) FROM client_pairs
),
enriched AS (
  SELECT DISTINCT a.dates, a.inn, a.name, a.trg_name, a.trg_wasvalue, a.trg_nowvalue,
         'месяц' AS period, 'ПУРЦБ' AS views,
         coalesce(v.curator, '-') AS curator,
         coalesce(v.department, v.other_dep, 'ДИФР') AS department,
         coalesce(g.category, 'Малые') AS category,
         CASE WHEN a.inn IN (SELECT inn FROM credit_org WHERE inn IS NOT NULL) THEN 'КО' ELSE 'НФО' END AS sign
  FROM pairs a
  LEFT JOIN cuh v ON v.inn = a.inn AND v.is_deleted = 0 AND a.dates BETWEEN v.effective_from AND v.effective_to
  LEFT JOIN ci g ON g.inn = a.inn AND a.dates BETWEEN g.effective_from AND g.effective_to
)"""


def _tolerance(alt: bool = False) -> str:
    band_350 = "0.28" if alt else "0.4"
    return f"""CAST(CASE
      WHEN trg_name = 'РСС ниже норматива' THEN 0
      WHEN trg_name = 'Собственные средства' THEN CASE
        WHEN maximum > 7000000000 THEN 0.2 WHEN maximum > 1000000000 THEN 0.25 WHEN maximum > 350000000 THEN {band_350}
        WHEN maximum > 100000000 THEN 0.3 WHEN maximum > 50000000 THEN 0.35 ELSE 0.4 END
      WHEN trg_name = 'Клиенты на БО' THEN CASE
        WHEN maximum > 100000 THEN 0.05 WHEN maximum > 30000 THEN 0.07 WHEN maximum > 10000 THEN 0.1
        WHEN maximum > 3000 THEN 0.15 WHEN maximum > 1000 THEN 0.2 WHEN maximum > 400 THEN 0.25
        WHEN maximum > 100 THEN 0.3 WHEN maximum > 10 THEN 0.7 WHEN otn_ch < 0 THEN 1 ELSE 3 END
      WHEN trg_name = 'Клиенты ДУ' THEN CASE
        WHEN maximum > 5000 THEN 0.1 WHEN maximum > 1000 THEN 0.15 WHEN maximum > 500 THEN 0.2
        WHEN maximum > 100 THEN 0.25 WHEN maximum > 30 THEN 0.3 WHEN maximum > 10 THEN 0.35
        WHEN otn_ch < 0 THEN 1 ELSE 3 END
      ELSE CASE
        WHEN maximum > 100000 THEN 0.05 WHEN maximum > 30000 THEN 0.1 WHEN maximum > 10000 THEN 0.15
        WHEN maximum > 5000 THEN 0.2 WHEN maximum > 1000 THEN 0.25 WHEN maximum > 500 THEN 0.3
        WHEN maximum > 100 THEN 0.35 WHEN maximum > 50 THEN 0.4 WHEN maximum > 10 THEN 0.45
        WHEN otn_ch < 0 THEN 1 ELSE 3 END
    END AS DECIMAL(3,2))"""


def _label(p: str) -> str:
    txt = f"regexp_replace(regexp_replace(regexp_replace(CAST({p} AS VARCHAR), '0+$', ''), '\\.$', ''), '^0\\.', '.')"
    return f"""CASE
      WHEN trg_name = 'РСС ниже норматива' THEN '-'
      WHEN trg_wasvalue = 0 AND trg_name = 'Собственные средства' THEN '0'
      WHEN trg_wasvalue = 0 THEN '(-10;10)'
      ELSE '(-' || {txt} || ';' || {txt} || ')' END"""


def _flag(p: str) -> str:
    return f"""CAST(CASE
      WHEN trg_name = 'РСС ниже норматива' THEN CASE WHEN trg_nowvalue < trg_wasvalue THEN 1 ELSE 0 END
      WHEN trg_name = 'Собственные средства' THEN CASE WHEN trg_wasvalue = 0 OR abs(otn_ch) >= {p} THEN 1 ELSE 0 END
      WHEN trg_wasvalue = 0 THEN CASE WHEN abs(abs_ch) >= {p} THEN 1 ELSE 0 END
      ELSE CASE WHEN abs(otn_ch) >= {p} THEN 1 ELSE 0 END END AS INTEGER)"""


MEASURES = f"""
measured AS (
  SELECT *,
    CAST(round(w, 2) AS DECIMAL(22,2)) AS r_was,
    CAST(round(n, 2) AS DECIMAL(22,2)) AS r_now,
    CAST(round(n - w, 2) AS DECIMAL(22,2)) AS abs_ch,
    CAST(CASE WHEN w = 0 THEN 0 ELSE
      sign(CAST(n * 10000 AS HUGEINT) - CAST(w * 10000 AS HUGEINT)) * sign(CAST(w * 10000 AS HUGEINT))
      * ((2 * abs(CAST(n * 10000 AS HUGEINT) - CAST(w * 10000 AS HUGEINT)) * 10000 + abs(CAST(w * 10000 AS HUGEINT)))
         // (2 * abs(CAST(w * 10000 AS HUGEINT))))
    END * 0.0001 AS DECIMAL(28,4)) AS otn_ch,
    CAST(greatest(w, n) AS DECIMAL(22,4)) AS maximum
  FROM (SELECT *, trg_wasvalue AS w, trg_nowvalue AS n FROM enriched)
),
judged AS (
  SELECT * EXCLUDE (trg_wasvalue, trg_nowvalue), r_was AS trg_wasvalue, r_now AS trg_nowvalue FROM measured
),
tol AS (SELECT *, {_tolerance()} AS p, {_tolerance(True)} AS p_new FROM judged),
report AS (
  SELECT
    concat('ТР_', CAST(inn AS VARCHAR), '_', CAST(year(dates) AS VARCHAR), '_', CAST(month(dates) AS VARCHAR), '_',
           CASE trg_name WHEN 'Собственные средства' THEN 'РСС' WHEN 'РСС ниже норматива' THEN 'МРСС'
                         WHEN 'Клиенты на БО' THEN 'КБО' WHEN 'Клиенты ДУ' THEN 'КДУ' ELSE 'КД' END) AS trg_num,
    dates, period,
    CASE WHEN category <> 'Крупные' AND department <> 'ДИФР'
              AND trg_name IN ('РСС ниже норматива', 'Собственные средства') THEN 'ВВГУ' ELSE '-' END AS trg_dep,
    department, curator, views, inn, name, sign, category, trg_name,
    CASE trg_name WHEN 'Собственные средства' THEN 'Руб.' WHEN 'РСС ниже норматива' THEN '-' ELSE 'ед.' END AS ed_izm,
    trg_wasvalue, trg_nowvalue, abs_ch, otn_ch,
    {_label('p')} AS diapazon,
    {_flag('p')} AS trig,
    TIMESTAMP '2025-01-01 00:00:00' AS update_date,
    p, p_new, maximum,
    {_label('p_new')} AS new_diapazon,
    {_flag('p_new')} AS new_trig
  FROM tol
)"""

_PREFIX = "WITH " + HISTORIES + ","
_REPORT_PREFIX = _PREFIX + INTERVALS + "," + SERIES + "," + PAIRS + "," + MEASURES + "\n"
_HIST_COLS = {
    "ch": "id, inn, name, address, type, effective_from, effective_to, is_deleted",
    "lh": "lic_id, id, lic_type, effective_from, effective_to, is_deleted",
    "cuh": "inn, curator, department, other_dep, effective_from, effective_to, is_deleted",
    "flh": "line_id, line_name, effective_from, effective_to, is_deleted",
}
REPORT_COLS = (
    "trg_num, dates, period, trg_dep, department, curator, views, inn, name, sign, category, trg_name, ed_izm, "
    "trg_wasvalue, trg_nowvalue, abs_ch, otn_ch, diapazon, trig, update_date"
)

COMPANY_HISTORY_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['ch']} FROM ch"
LICENSE_HISTORY_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['lh']} FROM lh"
CURATOR_HISTORY_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['cuh']} FROM cuh"
FORM_LINE_HISTORY_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['flh']} FROM flh"
CURRENT_COMPANY_SQL = COMPANY_HISTORY_SQL + f" WHERE effective_to = {END} AND is_deleted = 0"
COMPANY_AS_OF_SQL = _PREFIX[:-1] + (
    "\nSELECT id, inn, name, address, type FROM ch WHERE is_deleted = 0 "
    "AND TIMESTAMP '2024-06-15 00:00:00' BETWEEN effective_from AND effective_to"
)
NEW_KEYS_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['ch']} FROM ch WHERE opened_after IS NULL AND effective_from > TIMESTAMP '1900-12-31 00:00:00'"
CHANGED_VERSIONS_SQL = _PREFIX[:-1] + f"\nSELECT {_HIST_COLS['ch']} FROM ch WHERE is_deleted = 0 AND opened_after IS NOT NULL"
INITIAL_COMPANY_SQL = _PREFIX[:-1] + (
    f"\nSELECT id, inn, name, address, type, effective_from, {END} AS effective_to, 0 AS is_deleted FROM ch "
    "WHERE effective_from = TIMESTAMP '1900-12-31 00:00:00'"
)
CATEGORY_INTERVALS_SQL = "WITH " + INTERVALS + "\nSELECT inn, category, effective_from, effective_to FROM ci"
DEALER_ONLY_EXCLUSION_SQL = _REPORT_PREFIX + "SELECT inn FROM excl"
OWN_FUNDS_SERIES_SQL = _REPORT_PREFIX + "SELECT dates, inn, name, value FROM own"
MINIMUM_FUNDS_SERIES_SQL = _REPORT_PREFIX + "SELECT dates, inn, name, value FROM minimum"
CLIENT_COUNT_SERIES_SQL = _REPORT_PREFIX + "SELECT dates, trg_name, inn, name, value FROM clients"
OWN_FUNDS_VS_PRIOR_SQL = _REPORT_PREFIX + "SELECT * FROM own_pairs"
OWN_FUNDS_VS_MINIMUM_SQL = _REPORT_PREFIX + "SELECT * FROM shortfall_pairs"
CLIENTS_VS_PRIOR_SQL = _REPORT_PREFIX + "SELECT * FROM client_pairs"
METRIC_PAIRS_SQL = _REPORT_PREFIX + "SELECT * FROM pairs"
ENRICH_ATTRIBUTES_SQL = _REPORT_PREFIX + "SELECT * FROM enriched"
TRIGGER_REPORT_SQL = _REPORT_PREFIX + f"SELECT {REPORT_COLS} FROM report"
THRESHOLD_WHAT_IF_SQL = _REPORT_PREFIX + (
    "SELECT trg_num, dates, inn, otn_ch, diapazon, trig, new_diapazon, new_trig FROM report "
    "WHERE trg_name = 'Собственные средства' AND (diapazon <> new_diapazon OR trig <> new_trig)"
)
TRIGGER_COUNTS_BY_DEPARTMENT_SQL = _REPORT_PREFIX + (
    "SELECT department, trg_dep, trg_name, dates, count(*) AS n_rows, CAST(sum(trig) AS BIGINT) AS n_fired "
    "FROM report GROUP BY department, trg_dep, trg_name, dates"
)
TIERED_THRESHOLD_SQL = _REPORT_PREFIX + "SELECT DISTINCT trg_name, maximum, otn_ch, p FROM report"
RANGE_LABEL_SQL = _REPORT_PREFIX + "SELECT DISTINCT trg_name, trg_wasvalue, p, diapazon FROM report"
TRIGGER_FLAG_SQL = _REPORT_PREFIX + "SELECT DISTINCT trg_name, trg_wasvalue, trg_nowvalue, abs_ch, otn_ch, p, trig FROM report"
JOIN_POINT_IN_TIME_SQL = _PREFIX[:-1] + (
    "\nSELECT s.id, s.form_id, s.line_id, s.value, s.dates, s.received_at, c.inn, c.name FROM own_funds s "
    "JOIN ch c ON c.id = s.id AND c.is_deleted = 0 AND s.dates BETWEEN c.effective_from AND c.effective_to"
)
JOIN_POINT_IN_TIME_LEFT_SQL = _PREFIX[:-1] + (
    "\nSELECT r.inn, r.bo_du_dep, r.clients, r.dates, r.received_at, v.curator, v.department, v.other_dep "
    "FROM client_counts r LEFT JOIN cuh v ON v.inn = r.inn AND v.is_deleted = 0 "
    "AND r.dates BETWEEN v.effective_from AND v.effective_to"
)
VANISHED_KEYS_SQL = (
    "SELECT id, max(update_date) AS last_seen FROM company WHERE id IS NOT NULL GROUP BY id "
    "HAVING max(update_date) < (SELECT max(update_date) FROM company)"
)
CREDIT_ORG_SIGN_SQL = _PREFIX[:-1] + (
    f"\nSELECT id, inn, CASE WHEN inn IN (SELECT inn FROM credit_org WHERE inn IS NOT NULL) THEN 'КО' ELSE 'НФО' END AS sign "
    f"FROM ch WHERE effective_to = {END} AND is_deleted = 0"
)
SNAPSHOT_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, update_date, CAST(NULL AS BIGINT) AS key_value, 'null_key' AS rule, count(*) AS n_rows
      FROM {t} WHERE {k} IS NULL GROUP BY update_date
      UNION ALL
      SELECT '{t}', update_date, CAST({k} AS BIGINT), 'conflicting_key', count(*)
      FROM (SELECT DISTINCT * FROM {t} WHERE {k} IS NOT NULL) GROUP BY update_date, {k} HAVING count(*) > 1"""
    for t, k in (("company", "id"), ("licenses", "lic_id"), ("curators", "inn"), ("form_lines", "line_id"))
)

QUERIES = {
    "company_history": COMPANY_HISTORY_SQL,
    "license_history": LICENSE_HISTORY_SQL,
    "curator_history": CURATOR_HISTORY_SQL,
    "form_line_history": FORM_LINE_HISTORY_SQL,
    "current_versions": CURRENT_COMPANY_SQL,
    "dimension_as_of": COMPANY_AS_OF_SQL,
    "scd2_new_keys": NEW_KEYS_SQL,
    "scd2_changed_versions": CHANGED_VERSIONS_SQL,
    "scd2_initial_load": INITIAL_COMPANY_SQL,
    "category_intervals": CATEGORY_INTERVALS_SQL,
    "dealer_only_exclusion": DEALER_ONLY_EXCLUSION_SQL,
    "own_funds_series": OWN_FUNDS_SERIES_SQL,
    "minimum_funds_series": MINIMUM_FUNDS_SERIES_SQL,
    "client_count_series": CLIENT_COUNT_SERIES_SQL,
    "own_funds_vs_prior": OWN_FUNDS_VS_PRIOR_SQL,
    "own_funds_vs_minimum": OWN_FUNDS_VS_MINIMUM_SQL,
    "clients_vs_prior": CLIENTS_VS_PRIOR_SQL,
    "metric_pairs": METRIC_PAIRS_SQL,
    "enrich_attributes": ENRICH_ATTRIBUTES_SQL,
    "trigger_report": TRIGGER_REPORT_SQL,
    "sorted_report": TRIGGER_REPORT_SQL,
    "threshold_what_if": THRESHOLD_WHAT_IF_SQL,
    "trigger_counts_by_department": TRIGGER_COUNTS_BY_DEPARTMENT_SQL,
    "tiered_threshold": TIERED_THRESHOLD_SQL,
    "range_label": RANGE_LABEL_SQL,
    "trigger_flag": TRIGGER_FLAG_SQL,
    "join_point_in_time": JOIN_POINT_IN_TIME_SQL,
    "join_point_in_time_left": JOIN_POINT_IN_TIME_LEFT_SQL,
    "vanished_keys": VANISHED_KEYS_SQL,
    "credit_org_sign": CREDIT_ORG_SIGN_SQL,
    "snapshot_validation": SNAPSHOT_VALIDATION_SQL,
}
