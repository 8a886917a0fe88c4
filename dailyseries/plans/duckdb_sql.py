"""DuckDB expressions used to state the reports' results in plain SQL.

The reports' reference SQL (the ``*_SQL`` constants beside each job) runs in
DuckDB over the same tables, registered as views under their names. These
builders spell out the shared parsing rules once: a finite decimal numeral,
an integer numeral, a real day-first date, a bare ISO day, and Python-style
rounding through ``printf``, which rounds the exact binary value.
"""

from __future__ import annotations

DECIMAL_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
INTEGER_RE = r"\s*[+-]?\d+\s*"


def num(x: str) -> str:
    """A finite decimal numeral as DOUBLE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') "
        f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"
    )


def integer(x: str) -> str:
    """An integer numeral as BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{INTEGER_RE}') THEN TRY_CAST({x} AS BIGINT) END)"


def day_first(x: str) -> str:
    """The DATE named by day/month/year text, else NULL."""
    parsed = f"try_strptime({x}, '%d/%m/%Y')"
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') "
        f"AND year({parsed}) >= 1 THEN CAST({parsed} AS DATE) END)"
    )


def iso_day(x: str, midnight: bool = False) -> str:
    """The DATE named by ``yyyy-MM-dd`` text (optionally `` 00:00:00`` after it)."""
    tail = "( 00:00:00)?" if midnight else ""
    parsed = f"try_strptime(substr({x}, 1, 10), '%Y-%m-%d')"
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}{tail}') "
        f"AND year({parsed}) >= 1 THEN CAST({parsed} AS DATE) END)"
    )


def pyround(x: str, places: int) -> str:
    """``round(x, places)`` as Python rounds a double."""
    return f"(CAST(printf('%.{places}f', {x}) AS DOUBLE) + 0.0)"


def nan_null(x: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def as_decimal(x: str) -> str:
    """A double as the DECIMAL its shortest text names (a direct cast is inexact)."""
    return f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def exact_sum(x: str) -> str:
    """The double nearest to the exact sum."""
    return f"CAST(CAST(sum({as_decimal(x)}) AS VARCHAR) AS DOUBLE)"


def exact_mean(x: str) -> str:
    """The double nearest to the exact mean.

    The exact sum scaled by 10^18 is an integer; dividing it by the count in
    integers gives the mean to 38 digits as text, which reads as the nearest
    double. DECIMAL division in DuckDB would return a rounded DOUBLE instead.
    """
    scaled = f"CAST(replace(CAST(sum({as_decimal(x)}) AS VARCHAR), '.', '') AS HUGEINT)"
    n = f"count({x})"
    a = f"abs({scaled})"
    digits = (
        f"CAST({a} // {n} AS VARCHAR) || "
        f"lpad(CAST((({a} % {n}) * CAST('100000000000000000000' AS HUGEINT)) // {n} AS VARCHAR), 20, '0')"
    )
    text = f"(CASE WHEN {scaled} < 0 THEN '-' ELSE '' END || {digits} || 'e-38')"
    return f"(CASE WHEN {n} > 0 THEN CAST({text} AS DOUBLE) END)"
