"""Shared fragments of the reference SQL (DuckDB dialect) that the tests run
beside the Spark jobs over the same tables, with the jobs' default
parameters: period 2025-07-01 to 2026-01-01."""

# Current version of every line (latest billed_at), then the lines of the
# default period with their UTC usage month.
CURRENT_PERIOD_LINES_SQL = """
current_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn FROM cost_lines)
    WHERE rn = 1
),
period_lines AS (
    SELECT *, CAST(timezone('UTC', usage_start) AS DATE) AS usage_date,
           strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month
    FROM current_lines
    WHERE CAST(timezone('UTC', usage_start) AS DATE) >= DATE '2025-07-01'
      AND CAST(timezone('UTC', usage_start) AS DATE) < DATE '2026-01-01'
)"""

# Month-service cells of the period summed on amortized cost.
AMORTIZED_CELLS_SQL = CURRENT_PERIOD_LINES_SQL + """,
cells AS (
    SELECT month, service, COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS cost
    FROM period_lines GROUP BY month, service
)"""

# Organization cells with all three measures and the refund per cell.
ORG_CELLS_SQL = CURRENT_PERIOD_LINES_SQL + """,
org_cells AS (
    SELECT month, service,
           COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS amortized_cost,
           COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS unblended_cost,
           COALESCE(SUM(usage_quantity), 0)::DECIMAL(38,10) AS usage_quantity
    FROM period_lines GROUP BY month, service
)"""

# The top-9 fold of the charge cells and its categories.
TOP_NINE_SQL = AMORTIZED_CELLS_SQL + """,
charges AS (SELECT * FROM cells WHERE cost >= 0),
service_rank AS (
    SELECT service, row_number() OVER (ORDER BY SUM(cost) DESC, service ASC NULLS FIRST) AS r
    FROM charges GROUP BY service
),
series AS (
    SELECT c.month, CASE WHEN s.r <= 9 THEN c.service ELSE 'Others' END AS category, s.r > 9 OR coalesce(c.service = 'Others', false) AS is_other,
           SUM(c.cost)::DECIMAL(38,10) AS cost
    FROM charges c JOIN service_rank s ON c.service IS NOT DISTINCT FROM s.service
    GROUP BY 1, 2, 3
),
categories AS (
    SELECT category, SUM(cost)::DECIMAL(38,10) AS total,
           CAST(row_number() OVER (ORDER BY is_other, SUM(cost) DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
    FROM series GROUP BY category, is_other
)"""

# Cross-account cells on unblended cost and the top-8 fold with refund
# names kept apart.
FOLDED_SQL = CURRENT_PERIOD_LINES_SQL + """,
by_account AS (
    SELECT month, service, account_id, currency AS unit, COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS cost
    FROM period_lines GROUP BY 1, 2, 3, 4
),
fold_rank AS (
    SELECT service, row_number() OVER (ORDER BY SUM(cost) DESC, service ASC NULLS FIRST) AS r
    FROM by_account GROUP BY service
),
folded AS (
    SELECT b.month,
           CASE WHEN f.r <= 8 OR COALESCE(starts_with(lower(b.service), 'refund'), false) THEN b.service
                ELSE 'Other' END AS service,
           b.account_id, b.unit, SUM(b.cost)::DECIMAL(38,10) AS cost
    FROM by_account b JOIN fold_rank f ON b.service IS NOT DISTINCT FROM f.service
    GROUP BY 1, 2, 3, 4
),
directory AS (SELECT DISTINCT account_id, account_name FROM accounts)"""
