"""Text fragments for the DuckDB reference SQL that tests compare queries with.

They spell out, in SQL, the exact half-up rounding of ``functions.rounding``.
"""

from __future__ import annotations


def hu(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half up at ``places``; NULL unless den > 0."""
    scale = 10**places
    n = f"CAST({num} AS BIGINT)"
    d = f"CAST({den} AS BIGINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) * {scale} + {d}) "
        f"// (2 * {d})) AS DOUBLE) / {scale} END)"
    )


def rate(flag_sum: str = "sum(churn_flag)", rows: str = "count(*)") -> str:
    """100 x mean flag, half up to 2 places."""
    return hu(f"CAST({flag_sum} AS BIGINT) * 100", rows, 2)


def mean_money(col: str = "monthly_charges", places: int = 2) -> str:
    """Mean of a decimal money column ignoring NULLs, half up."""
    return hu(f"CAST(sum({col}) * 100 AS BIGINT)", f"count({col}) * 100", places)


def mrr(flag: str = "churn_flag", col: str = "monthly_charges") -> str:
    """Sum of money over churned rows, 0 if none."""
    return f"CAST(coalesce(sum(CASE WHEN {flag} = 1 THEN {col} END), 0) AS DOUBLE)"
