"""Small SQL text builders shared by the SQL statements of the jobs' results."""

from __future__ import annotations

# Host tier as consumers use it: deverified wins; NULL flags give no tier.
TIER_SQL = ("CASE WHEN deverified = 1 THEN 'deverified' "
            "WHEN verified = 1 AND deverified = 0 THEN 'verified' "
            "WHEN verified = 0 AND deverified = 0 THEN 'unverified' END")


def half_up_sql(expr: str, digits: int) -> str:
    """SQL for rounding ``expr`` half away from zero to ``digits`` decimals."""
    scale = 10 ** digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale})"


def mean_sql(expr: str) -> str:
    """SQL mean summed as a decimal, as the jobs compute it."""
    return f"(CAST(sum(CAST({expr} AS DECIMAL(30,10))) AS DOUBLE) / count({expr}))"


def pct_sql(part: str, whole: str, digits: int) -> str:
    """SQL for 100 x part / whole rounded half up; NULL when whole is 0."""
    return half_up_sql(f"(100.0 * ({part}) / nullif({whole}, 0))", digits)
