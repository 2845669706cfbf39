"""SQL statements of what some queries return, for checking them independently.

Each statement reads the raw tables as views named ``revenue_upload``,
``revenue_actuals``, ``revenue_budget`` and ``forecast_submissions`` and
states the same rules as the DataFrame code (DuckDB dialect).  Money is
summed in whole cents, as the reports do, so both sides are exact.
"""

from __future__ import annotations

# A valid period: four digits, a hyphen and a month 1-12 with one or two digits.
_VALID_PERIOD = r"regexp_full_match({c}, '[0-9]{{4}}-(0?[1-9]|1[0-2])')"
# A plain decimal number, as the revenue file's money cells must be.
_PLAIN_NUMBER = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _period_date(c: str) -> str:
    return f"make_date(CAST(split_part({c}, '-', 1) AS INTEGER), CAST(split_part({c}, '-', 2) AS INTEGER), 1)"


def _money_text(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_PLAIN_NUMBER}) THEN TRY_CAST({c} AS DOUBLE) END"


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _cents(c: str) -> str:
    return f"CAST(round({c} * 100) AS BIGINT)"


_VARIANCE_FROM_CELLS = """
SELECT period, department,
       a / 100.0 AS actual_revenue,
       b / 100.0 AS budget_revenue,
       (a - b) / 100.0 AS variance_amt,
       CASE WHEN b = 0 THEN 0.0 ELSE round_even(((a - b) / 100.0) / (b / 100.0) * 100.0, 2) END AS variance_pct,
       CASE WHEN b <> 0 AND round_even(((a - b) / 100.0) / (b / 100.0) * 100.0, 2) > 10 THEN 'OVER'
            WHEN b <> 0 AND round_even(((a - b) / 100.0) / (b / 100.0) * 100.0, 2) < -10 THEN 'UNDER'
            ELSE 'OK' END AS flag
FROM cells
"""

# Monthly department revenue against budget from the revenue file.
UPLOAD_BUDGET_VARIANCE_SQL = f"""
WITH typed AS (
  SELECT {_period_date('period')} AS period, department,
         {_money_text('actual_revenue')} AS actual, {_money_text('budget_revenue')} AS budget
  FROM revenue_upload
  WHERE {_VALID_PERIOD.format(c='period')}
), filled AS (
  SELECT period, department, COALESCE(actual, 0.0) AS actual, COALESCE(budget, actual, 0.0) AS budget FROM typed
), cells AS (
  SELECT period, department, CAST(COALESCE(SUM({_cents('actual')}), 0) AS DOUBLE) AS a,
         CAST(COALESCE(SUM({_cents('budget')}), 0) AS DOUBLE) AS b
  FROM filled WHERE department IS NOT NULL GROUP BY period, department
)
{_VARIANCE_FROM_CELLS}
"""

# Monthly department cells of the revenue file outside the budget band.
UPLOAD_BUDGET_EXCEPTIONS_SQL = f"""
SELECT * FROM ({UPLOAD_BUDGET_VARIANCE_SQL}) WHERE flag <> 'OK'
"""

# Monthly department revenue against the supplied prior-year revenue.
UPLOAD_YOY_VARIANCE_SQL = f"""
WITH typed AS (
  SELECT {_period_date('period')} AS period, department,
         COALESCE({_money_text('actual_revenue')}, 0.0) AS actual, {_money_text('prior_year_revenue')} AS prior
  FROM revenue_upload
  WHERE {_VALID_PERIOD.format(c='period')} AND department IS NOT NULL
), cells AS (
  SELECT period, department, CAST(COALESCE(SUM({_cents('actual')}), 0) AS DOUBLE) AS a,
         CAST(COALESCE(SUM({_cents('prior')}), 0) AS DOUBLE) AS p
  FROM typed GROUP BY period, department
)
SELECT period, department, a / 100.0 AS actual_revenue, p / 100.0 AS prior_year_revenue,
       (a - p) / 100.0 AS yoy_variance_amt,
       CASE WHEN p = 0 THEN 0.0 ELSE round_even(((a - p) / 100.0) / (p / 100.0) * 100.0, 2) END AS yoy_growth_pct
FROM cells
"""

# Per department totals, mean margin, budget variance and growth of the revenue file.
UPLOAD_EXECUTIVE_SUMMARY_SQL = f"""
WITH typed AS (
  SELECT department,
         {_money_text('actual_revenue')} AS actual, {_money_text('budget_revenue')} AS budget,
         {_money_text('prior_year_revenue')} AS prior, {_money_text('cost')} AS cost
  FROM revenue_upload
  WHERE {_VALID_PERIOD.format(c='period')} AND department IS NOT NULL
), filled AS (
  SELECT department, COALESCE(actual, 0.0) AS actual, COALESCE(budget, actual, 0.0) AS budget, prior,
         COALESCE(cost, COALESCE(actual, 0.0) * 0.65) AS cost
  FROM typed
), margins AS (
  SELECT *, CASE WHEN actual = 0 THEN 0.0 ELSE round_even((actual - cost) / actual * 100.0, 2) END AS margin_pct
  FROM filled
), totals AS (
  SELECT department,
         CAST(COALESCE(SUM({_cents('actual')}), 0) AS DOUBLE) AS a,
         CAST(COALESCE(SUM({_cents('budget')}), 0) AS DOUBLE) AS b,
         CAST(COALESCE(SUM({_cents('prior')}), 0) AS DOUBLE) AS p,
         CAST(SUM({_cents('margin_pct')}) AS DOUBLE) / (COUNT(margin_pct) * 100.0) AS avg_margin_pct
  FROM margins GROUP BY department
)
SELECT department, a / 100.0 AS total_actual, b / 100.0 AS total_budget, p / 100.0 AS total_prior_year,
       avg_margin_pct, (a - b) / 100.0 AS budget_variance_amt,
       CASE WHEN b = 0 THEN NULL ELSE round_even(((a - b) / 100.0) / (b / 100.0) * 100.0, 2) END
         AS budget_variance_pct,
       CASE WHEN p = 0 THEN NULL ELSE round_even((a - p) / p * 100.0, 2) END AS yoy_growth_pct
FROM totals
"""

# Revenue-file rows typed and imputed, with their gross margin percentage.
_UPLOAD_FILLED = f"""
  SELECT {_period_date('period')} AS period, department, region, actual, COALESCE(budget, actual) AS budget, prior,
         CASE WHEN actual = 0 THEN 0.0
              ELSE round_even((actual - COALESCE(cost, actual * 0.65)) / actual * 100.0, 2) END AS margin_pct
  FROM (SELECT period, department, region, COALESCE({_money_text('actual_revenue')}, 0.0) AS actual,
               {_money_text('budget_revenue')} AS budget, {_money_text('prior_year_revenue')} AS prior,
               {_money_text('cost')} AS cost
        FROM revenue_upload WHERE {_VALID_PERIOD.format(c='period')})
"""


def _pct_or_null(num: str, den: str) -> str:
    """round(100 * num / den, 2) half away from zero; null when den is 0 or null."""
    return f"CASE WHEN {den} = 0 OR {den} IS NULL THEN NULL ELSE round(({num} * 100.0) / {den} * 100.0, 0) / 100.0 + 0.0 END"


# KPI: monthly department totals; a null department is its own group.
KPI_MONTHLY_SUMMARY_SQL = f"""
WITH sums AS (
  SELECT period, department,
         CAST(SUM({_cents('actual')}) AS DOUBLE) AS a, CAST(SUM({_cents('budget')}) AS DOUBLE) AS b,
         CAST(SUM({_cents('prior')}) AS DOUBLE) AS p,
         CAST(SUM({_cents('actual')} - {_cents('budget')}) AS DOUBLE) AS v
  FROM ({_UPLOAD_FILLED}) GROUP BY period, department
)
SELECT period, department, a / 100.0 AS total_actual, b / 100.0 AS total_budget, p / 100.0 AS total_prior_year,
       v / 100.0 AS budget_variance, {_pct_or_null('v', 'b')} AS budget_variance_pct,
       {_pct_or_null('(a - p)', 'p')} AS yoy_growth_pct
FROM sums
"""

# KPI: per department rounded totals, mean margin and variance share of budget.
KPI_DEPARTMENT_SUMMARY_SQL = f"""
WITH sums AS (
  SELECT department,
         CAST(SUM({_cents('actual')}) AS DOUBLE) AS a, CAST(SUM({_cents('budget')}) AS DOUBLE) AS b,
         CAST(SUM({_cents('actual')} - {_cents('budget')}) AS DOUBLE) AS v,
         CAST(SUM({_cents('margin_pct')}) AS DOUBLE) AS m, COUNT(margin_pct) AS mn
  FROM ({_UPLOAD_FILLED}) GROUP BY department
)
SELECT department,
       round(a / 100.0 * 100.0, 0) / 100.0 + 0.0 AS total_actual,
       round(b / 100.0 * 100.0, 0) / 100.0 + 0.0 AS total_budget,
       round(v / 100.0 * 100.0, 0) / 100.0 + 0.0 AS total_variance,
       CASE WHEN mn = 0 THEN NULL ELSE round(m / CAST(mn * 10 AS DOUBLE), 0) / 10.0 + 0.0 END AS avg_margin_pct,
       {_pct_or_null('v', 'b')} AS budget_attainment_pct
FROM sums
"""

# KPI: regions ranked by total revenue with their share of all revenue.
KPI_REGION_RANKING_SQL = f"""
WITH sums AS (
  SELECT region,
         CAST(SUM({_cents('actual')}) AS DOUBLE) AS a, CAST(SUM({_cents('budget')}) AS DOUBLE) AS b,
         CAST(SUM({_cents('actual')} - {_cents('budget')}) AS DOUBLE) AS v
  FROM ({_UPLOAD_FILLED}) GROUP BY region
), grand AS (SELECT SUM(a) AS g FROM sums)
SELECT region, a / 100.0 AS total_actual, b / 100.0 AS total_budget,
       CASE WHEN g = 0 OR g IS NULL THEN NULL ELSE round((a * 100.0) / g * 10.0, 0) / 10.0 + 0.0 END
         AS pct_of_total_revenue,
       {_pct_or_null('v', 'b')} AS budget_variance_pct,
       CAST(RANK() OVER (ORDER BY a DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM sums CROSS JOIN grand
"""

# KPI: department months of 2025 labelled by a five percent band around budget.
KPI_BUDGET_STATUS_SQL = f"""
WITH sums AS (
  SELECT department, period, CAST(SUM({_cents('actual')}) AS DOUBLE) / 100.0 AS actual,
         CAST(SUM({_cents('budget')}) AS DOUBLE) / 100.0 AS budget,
         CAST(SUM({_cents('actual')} - {_cents('budget')}) AS DOUBLE) / 100.0 AS variance
  FROM ({_UPLOAD_FILLED}) WHERE year(period) = 2025 GROUP BY department, period
)
SELECT *, CASE WHEN actual > budget * 1.05 THEN 'OVER BUDGET' WHEN actual < budget * 0.95 THEN 'UNDER BUDGET'
               ELSE 'ON TRACK' END AS budget_status
FROM sums
"""

# KPI: monthly department revenue with means over its last twelve and three months that have rows.
KPI_ROLLING_TREND_SQL = f"""
WITH sums AS (
  SELECT period, department, SUM({_cents('actual')}) AS a FROM ({_UPLOAD_FILLED}) GROUP BY period, department
)
SELECT period, department, CAST(a AS DOUBLE) / 100.0 AS monthly_revenue,
       round(CAST(SUM(a) OVER year AS DOUBLE) / COUNT(a) OVER year, 0) / 100.0 AS rolling_12m_avg,
       round(CAST(SUM(a) OVER quarter AS DOUBLE) / COUNT(a) OVER quarter, 0) / 100.0 AS rolling_3m_avg
FROM sums
WINDOW year AS (PARTITION BY department ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       quarter AS (PARTITION BY department ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

# KPI: revenue per month and series against the mean of all stored forecasts.
KPI_FORECAST_VS_ACTUAL_SQL = f"""
WITH actuals AS (
  SELECT strftime(period, '%Y-%m') AS period, department, region, CAST(SUM({_cents('actual')}) AS DOUBLE) AS a
  FROM ({_UPLOAD_FILLED}) GROUP BY ALL
), expected AS (
  SELECT forecast_period AS period, department, region, CAST(SUM({_cents('forecast')}) AS DOUBLE) AS f, COUNT(forecast) AS n
  FROM forecast_submissions GROUP BY ALL
)
SELECT period, department, region, a / 100.0 AS actual,
       CASE WHEN n > 0 THEN round(f / n, 0) / 100.0 END AS forecast,
       CASE WHEN n > 0 THEN round((a * n - f) / n, 0) / 100.0 + 0.0 END AS forecast_error,
       CASE WHEN n > 0 THEN {_pct_or_null('(a - f / n)', '(f / n)')} END AS forecast_error_pct
FROM actuals JOIN expected USING (period, department, region)
"""

# Revenue-file rows with their distance from the department's mean in sample deviations.
_DEPARTMENT_Z = f"""
  SELECT period, department, region, actual,
         (actual - AVG(actual) OVER d) / NULLIF(STDDEV_SAMP(actual) OVER d, 0) AS z
  FROM ({_UPLOAD_FILLED}) WHERE department IS NOT NULL WINDOW d AS (PARTITION BY department)
"""

# Rows more than two and a half deviations from their department's mean.
ZSCORE_ANOMALIES_SQL = f"""
SELECT period, department, region, actual AS actual_revenue, round_even(z, 3) AS z_score, true AS is_anomaly
FROM ({_DEPARTMENT_Z}) WHERE abs(round_even(z, 3)) > 2.5
"""

# KPI: the twenty rows farthest from their department's mean.
KPI_TOP_ANOMALIES_SQL = f"""
SELECT period, department, region, round(actual * 100, 0) / 100.0 AS actual_revenue, round(z * 1000, 0) / 1000.0 AS z_score,
       CASE WHEN abs(z) > 2.5 THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM ({_DEPARTMENT_Z}) ORDER BY abs(z) DESC NULLS LAST, period, department, region, actual LIMIT 20
"""

# Summed approved budget per exact (period, department, region, product line).
_BUDGET_BY_KEY = f"""
  SELECT period, department, region, product_line,
         CAST(SUM({_cents(_no_nan('budget_revenue'))}) AS DOUBLE) / 100.0 AS budget_revenue
  FROM revenue_budget
  WHERE period IS NOT NULL AND department IS NOT NULL AND region IS NOT NULL AND product_line IS NOT NULL
  GROUP BY period, department, region, product_line
"""

# Warehouse actuals rows with their summed approved budget attached.
ASSEMBLED_FACT_SQL = f"""
WITH b AS ({_BUDGET_BY_KEY})
SELECT a.entry_id, a.period, a.year, a.month, a.department, a.region, a.product_line,
       a.actual_revenue, a.cost, a.transactions, a.loaded_at, b.budget_revenue
FROM revenue_actuals a
LEFT JOIN b ON a.period = b.period AND a.department = b.department
           AND a.region = b.region AND a.product_line = b.product_line
"""

# Monthly department actuals against budget from the warehouse fact.
WAREHOUSE_BUDGET_VARIANCE_SQL = f"""
WITH fact AS ({ASSEMBLED_FACT_SQL}), filled AS (
  SELECT {_period_date('period')} AS period, department,
         COALESCE({_no_nan('actual_revenue')}, 0.0) AS actual,
         COALESCE({_no_nan('budget_revenue')}, {_no_nan('actual_revenue')}, 0.0) AS budget
  FROM fact WHERE {_VALID_PERIOD.format(c='period')}
), cells AS (
  SELECT period, department, CAST(COALESCE(SUM({_cents('actual')}), 0) AS DOUBLE) AS a,
         CAST(COALESCE(SUM({_cents('budget')}), 0) AS DOUBLE) AS b
  FROM filled WHERE department IS NOT NULL GROUP BY period, department
)
{_VARIANCE_FROM_CELLS}
"""

# Warehouse actuals rows cleaned for the actuals table.
CLEANED_ACTUALS_SQL = f"""
SELECT entry_id, {_period_date('period')} AS period,
       CAST(split_part(period, '-', 1) AS INTEGER) AS year, CAST(split_part(period, '-', 2) AS INTEGER) AS month,
       department, region, product_line,
       COALESCE({_no_nan('actual_revenue')}, 0.0) AS actual_revenue,
       COALESCE({_no_nan('cost')}, COALESCE({_no_nan('actual_revenue')}, 0.0) * 0.65) AS cost,
       transactions, loaded_at
FROM revenue_actuals
WHERE {_VALID_PERIOD.format(c='period')}
"""

# Stored forecasts against the revenue file's monthly series actuals.
FORECAST_VARIANCE_SQL = f"""
WITH typed AS (
  SELECT strftime({_period_date('period')}, '%Y-%m') AS period, department, region,
         COALESCE({_money_text('actual_revenue')}, 0.0) AS actual
  FROM revenue_upload
  WHERE {_VALID_PERIOD.format(c='period')} AND department IS NOT NULL AND region IS NOT NULL
), actuals AS (
  SELECT period, department, region, CAST(SUM({_cents('actual')}) AS DOUBLE) / 100.0 AS actual_revenue
  FROM typed GROUP BY period, department, region
), scored AS (
  SELECT a.period, a.department, a.region, a.actual_revenue, f.run_id, f.model, f.forecast,
         f.lower_bound, f.upper_bound, round_even(a.actual_revenue - f.forecast, 2) AS forecast_error
  FROM actuals a JOIN forecast_submissions f
    ON f.forecast_period = a.period AND f.department = a.department AND f.region = a.region
), pct AS (
  SELECT *, CASE WHEN forecast = 0 THEN 0.0 ELSE round_even(forecast_error / forecast * 100.0, 2) END
            AS forecast_error_pct
  FROM scored
)
SELECT *, CASE WHEN abs(forecast_error_pct) <= 5 THEN 'ACCURATE'
               WHEN abs(forecast_error_pct) <= 15 THEN 'ACCEPTABLE'
               ELSE 'INACCURATE' END AS accuracy_flag
FROM pct
"""


# KPI: warehouse totals per month and department, with the same month a year earlier.
WAREHOUSE_KPI_MONTHLY_SUMMARY_SQL = f"""
WITH fact AS ({ASSEMBLED_FACT_SQL}), filled AS (
  SELECT {_period_date('period')} AS period, department,
         COALESCE({_no_nan('actual_revenue')}, 0.0) AS actual,
         COALESCE({_no_nan('budget_revenue')}, {_no_nan('actual_revenue')}, 0.0) AS budget
  FROM fact WHERE {_VALID_PERIOD.format(c='period')}
), sums AS (
  SELECT period, department, CAST(SUM({_cents('actual')}) AS DOUBLE) AS a, CAST(SUM({_cents('budget')}) AS DOUBLE) AS b,
         CAST(SUM({_cents('actual')} - {_cents('budget')}) AS DOUBLE) AS v
  FROM filled GROUP BY period, department
), paired AS (
  SELECT now.*, earlier.a AS p FROM sums now LEFT JOIN sums earlier
  ON earlier.period + INTERVAL 12 MONTH = now.period AND earlier.department IS NOT DISTINCT FROM now.department
)
SELECT period, department, a / 100.0 AS total_actual, b / 100.0 AS total_budget, p / 100.0 AS total_prior_year,
       v / 100.0 AS budget_variance, {_pct_or_null('v', 'b')} AS budget_variance_pct,
       {_pct_or_null('(a - p)', 'p')} AS yoy_growth_pct
FROM paired
"""


def check_sql() -> dict[str, str]:
    """Check SQL by query name."""
    return {
        "budget_variance": UPLOAD_BUDGET_VARIANCE_SQL,
        "budget_exceptions": UPLOAD_BUDGET_EXCEPTIONS_SQL,
        "yoy_variance": UPLOAD_YOY_VARIANCE_SQL,
        "executive_summary": UPLOAD_EXECUTIVE_SUMMARY_SQL,
        "zscore_anomalies": ZSCORE_ANOMALIES_SQL,
        "forecast_variance": FORECAST_VARIANCE_SQL,
    }
