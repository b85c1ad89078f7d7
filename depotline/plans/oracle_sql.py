"""Shared pieces of the DuckDB statements that state what some queries return.

Each query module keeps its own statement next to its code; these helpers build
the clean-lines CTE they share and an exact rounding expression. DuckDB divides
decimals in double precision, so a quotient is printed back to its shortest
decimal text and rounded as a decimal, which rounds exact ties away from zero.
"""

from __future__ import annotations

from depotline import schema

_SHAPE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}'"


def parse_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_SHAPE}) "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y %H:%M') AS DATE) END")


def round_sql(expr: str, places: int) -> str:
    """Half-away-from-zero rounding of a DuckDB numeric expression, as a double."""
    return f"CAST(ROUND(CAST(CAST(CAST(({expr}) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def pct_sql(num: str, den: str, places: int = 2) -> str:
    return round_sql(f"CAST({num} AS DOUBLE) * 100 / NULLIF(CAST({den} AS DOUBLE), 0)", places)


def money_sql(expr: str) -> str:
    """Exact decimal sum rounded to cents."""
    return f"CAST(ROUND(SUM(CAST({expr} AS DECIMAL(30,10))), 2) AS DOUBLE)"


_SILVER_BODY = [c for c in schema.bronze_columns() if c not in schema.SENSITIVE_COLUMNS] + ["shipping_date"]
_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in _SILVER_BODY
    if c not in schema.LINE_KEY and c not in ("landed_at", "ingestion_timestamp")
)

# Order of a line's landed versions, latest first.
LATEST_FIRST = f"landed_at DESC NULLS LAST, {_TIE_BREAK}"

BRONZE_CTE = f"""bronze AS (
  SELECT *, landing_file AS source_file_name, {parse_date_sql('order_date_raw')} AS order_date
  FROM order_lines_raw
)"""

# Clean lines: bronze less personal columns, with the shipping date, keyed rows only, latest copy of each line.
CLEAN_LINES_CTE = f"""{BRONZE_CTE},
clean_lines AS (
  SELECT * EXCLUDE ({', '.join(schema.SENSITIVE_COLUMNS)}),
         {parse_date_sql('shipping_date_raw')} AS shipping_date
  FROM bronze
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY {LATEST_FIRST}) = 1
)"""
