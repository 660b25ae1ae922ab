"""Reusable pieces of the DuckDB reference SQL.

The reference SQL restates, in plain SQL over the landed tables, what each
job returns. These helpers expand the text-cleaning rules inline so every
statement stays a single self-contained query.
"""

from __future__ import annotations

ZERO_PLACEHOLDERS_SQL = "('R$ -', 'R$  -', 'R$-', '-')"


def money_sql(x: str) -> str:
    """DuckDB expression of the free-form money rule applied to column ``x``."""
    body = (
        f"regexp_replace(regexp_replace(trim({x}), 'R\\$\\s*', '', 'g'), '[^0-9,.\\-]', '', 'g')"
    )
    both = f"(contains({body}, ',') AND contains({body}, '.'))"
    rightmost = f"regexp_extract({body}, '([.,])[^.,]*$', 1)"
    normalised = (
        f"CASE WHEN {both} AND {rightmost} = ',' THEN replace(replace({body}, '.', ''), ',', '.') "
        f"WHEN {both} THEN replace({body}, ',', '') "
        f"ELSE replace({body}, ',', '.') END"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN trim({x}) IN {ZERO_PLACEHOLDERS_SQL} THEN 0.0 "
        f"ELSE coalesce(TRY_CAST({normalised} AS DOUBLE), 0.0) END)"
    )


def day_first_sql(x: str) -> str:
    return f"CAST(try_strptime({x}, '%d/%m/%Y') AS DATE)"


# Clean trades of the trade sheet: one per (portfolio_id, sheet_row), seq = sheet_row;
# rows with no readable date, no quantity or a key holding differing rows are left out.
TRADES_CTE = f"""
sheet_variants AS (
    SELECT portfolio_id, sheet_row, count(*) AS n_variants
    FROM (SELECT DISTINCT portfolio_id, sheet_row, date, ticker, quantity, price, taxes FROM trade_sheet)
    GROUP BY portfolio_id, sheet_row
),
trades AS (
    SELECT DISTINCT
        s.portfolio_id,
        s.ticker,
        {day_first_sql('s.date')} AS date,
        s.sheet_row AS seq,
        s.quantity,
        {money_sql('s.price')} AS price,
        {money_sql('s.taxes')} AS taxes
    FROM trade_sheet s JOIN sheet_variants v USING (portfolio_id, sheet_row)
    WHERE {day_first_sql('s.date')} IS NOT NULL
      AND s.quantity IS NOT NULL AND NOT isnan(s.quantity)
      AND s.ticker IS NOT NULL AND trim(s.ticker) <> '' AND s.price IS NOT NULL AND s.taxes IS NOT NULL
      AND v.n_variants = 1
)"""

# The cost-basis recurrence as a recursive CTE, seeded from position_seeds.
COST_BASIS_CTES = f"""
{TRADES_CTE},
seeds AS (
    SELECT DISTINCT portfolio_id, ticker, avg_price AS sa, current_quantity AS sn FROM position_seeds
),
ordered AS (
    SELECT t.*,
           row_number() OVER (PARTITION BY t.portfolio_id, t.ticker ORDER BY t.date, t.seq) AS rn,
           coalesce(s.sa, 0.0) AS sa,
           coalesce(s.sn, 0.0) AS sn
    FROM trades t LEFT JOIN seeds s USING (portfolio_id, ticker)
),
scan(portfolio_id, ticker, rn, a, n) AS (
    SELECT portfolio_id, ticker, CAST(0 AS BIGINT), any_value(sa), any_value(sn)
    FROM ordered GROUP BY portfolio_id, ticker
    UNION ALL
    SELECT o.portfolio_id, o.ticker, o.rn,
           CASE WHEN o.quantity > 0 THEN
                CASE WHEN s.n + o.quantity > 0
                     THEN (s.a * s.n + o.price * o.quantity + o.taxes) / (s.n + o.quantity)
                     ELSE 0.0 END
                ELSE s.a END,
           s.n + o.quantity
    FROM scan s JOIN ordered o
      ON o.portfolio_id = s.portfolio_id AND o.ticker = s.ticker AND o.rn = s.rn + 1
),
cb AS (
    SELECT o.portfolio_id, o.ticker, o.date, o.seq, o.quantity, o.price, o.taxes,
           s.a AS avg_price, s.n AS current_quantity
    FROM ordered o JOIN scan s
      ON s.portfolio_id = o.portfolio_id AND s.ticker = o.ticker AND s.rn = o.rn
)"""

# The same scan from an empty position.
COST_BASIS_UNSEEDED_CTES = COST_BASIS_CTES.replace(
    "SELECT DISTINCT portfolio_id, ticker, avg_price AS sa, current_quantity AS sn FROM position_seeds",
    "SELECT DISTINCT portfolio_id, ticker, CAST(0 AS DOUBLE) AS sa, CAST(0 AS DOUBLE) AS sn FROM position_seeds WHERE false",
)
