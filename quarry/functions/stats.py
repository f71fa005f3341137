"""Statistical column functions that Spark SQL lacks.

Each function is written once as SQL text over plain arithmetic, so that the
same formula runs inside Spark (``F.expr``, code-generated on the JVM) and in
any SQL engine used to cross-check a job.

* ``normal_cdf``  the standard normal distribution function, by Hart's
  double-precision rational approximation (Hart 1968, algorithm 5666, in the
  form given by West 2005); absolute error below 1e-14.
* ``normal_ppf``  its inverse, by Acklam's rational approximation (relative
  error below 1.2e-9).
* ``ln_factorial``  ln(m!), exact summation for m < 20 and Stirling's series
  with three correction terms above (error below 1e-12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart (1968) algorithm 5666 coefficients for the normal tail, as published by West (2005).
HART_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
            112.079291497871, 221.213596169931, 220.206867912376]
HART_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
            296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]

# Acklam's coefficients for the inverse normal distribution function.
ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
            1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
            6.680131188771972e+01, -1.328068155288572e+01]
ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
            -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137401426e+00,
            3.754408661907416e+00]
ACKLAM_LOW = 0.02425

# One-sided critical values used by the experiment jobs.
Z_95 = 1.6448536269514722   # upper 5% point of the standard normal
Z_80 = 0.8416212335729143   # upper 20% point


def _horner(coeffs: list[float], x: str) -> str:
    expr = f"({coeffs[0]!r})"
    for c in coeffs[1:]:
        expr = f"({expr} * ({x}) + ({c!r}))"
    return expr


def normal_cdf_sql(x: str) -> str:
    """SQL text of Phi(x) for a column or expression ``x`` (NULL stays NULL)."""
    a = f"abs({x})"
    e = f"exp(-({a}) * ({a}) / 2.0)"
    small = f"({e} * {_horner(HART_NUM, a)} / {_horner(HART_DEN, a)})"
    frac = f"(({a}) + 1.0 / (({a}) + 2.0 / (({a}) + 3.0 / (({a}) + 4.0 / (({a}) + 0.65)))))"
    large = f"({e} / {frac} / 2.506628274631)"
    tail = (f"(CASE WHEN {a} > 37.0 THEN 0.0 WHEN {a} < 7.07106781186547 THEN {small} "
            f"ELSE {large} END)")
    return f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) > 0 THEN 1.0 - {tail} ELSE {tail} END)"


def normal_ppf_sql(p: str) -> str:
    """SQL text of Phi^-1(p) for 0 < p < 1 (NULL outside)."""
    q_low = f"sqrt(-2.0 * ln({p}))"
    q_high = f"sqrt(-2.0 * ln(1.0 - ({p})))"

    def tail(q: str) -> str:
        return f"({_horner(ACKLAM_C, q)} / ({_horner(ACKLAM_D + [1.0], q)}))"

    q = f"(({p}) - 0.5)"
    r = f"({q} * {q})"
    central = f"({_horner(ACKLAM_A, r)} * {q} / {_horner(ACKLAM_B + [1.0], r)})"
    return (f"(CASE WHEN ({p}) IS NULL OR ({p}) <= 0 OR ({p}) >= 1 THEN NULL "
            f"WHEN ({p}) < {ACKLAM_LOW} THEN {tail(q_low)} "
            f"WHEN ({p}) <= {1 - ACKLAM_LOW} THEN {central} "
            f"ELSE -{tail(q_high)} END)")


def normal_cdf(x: Column | str) -> Column:
    """Phi(x) as a JVM-side column expression."""
    name = x if isinstance(x, str) else None
    if name is None:
        raise TypeError("pass a column name; compute the argument in an earlier projection")
    return F.expr(normal_cdf_sql(f"`{name}`"))


def normal_ppf(p: str) -> Column:
    """Phi^-1(p) as a JVM-side column expression of column ``p``."""
    return F.expr(normal_ppf_sql(f"`{p}`"))


def ln_factorial_sql(m: str) -> str:
    """SQL text of ln(m!) for a non-negative integer expression ``m``."""
    stirling = (f"(({m}) * ln({m}) - ({m}) + 0.5 * ln(2.0 * pi() * ({m})) + 1.0 / (12.0 * ({m})) "
                f"- 1.0 / (360.0 * power({m}, 3)) + 1.0 / (1260.0 * power({m}, 5)))")
    exact = f"aggregate(sequence(1, greatest(CAST({m} AS INT), 1)), CAST(0.0 AS DOUBLE), (acc, j) -> acc + ln(j))"
    return f"(CASE WHEN ({m}) IS NULL THEN NULL WHEN ({m}) < 20 THEN {exact} ELSE {stirling} END)"


def ln_choose_sql(n: str, k: str) -> str:
    """SQL text of ln C(n, k)."""
    return f"({ln_factorial_sql(n)} - {ln_factorial_sql(k)} - {ln_factorial_sql(f'({n}) - ({k})')})"


def binomial_pmf(n: str, k: str, p: str) -> Column:
    """P(X = k) for X ~ Binomial(n, p), computed in log space so large n does not overflow."""
    expr = (f"CASE WHEN `{p}` <= 0 THEN (CASE WHEN `{k}` = 0 THEN 1.0 ELSE 0.0 END) "
            f"WHEN `{p}` >= 1 THEN (CASE WHEN `{k}` = `{n}` THEN 1.0 ELSE 0.0 END) "
            f"ELSE exp({ln_choose_sql(f'`{n}`', f'`{k}`')} + `{k}` * ln(`{p}`) + (`{n}` - `{k}`) * ln(1.0 - `{p}`)) END")
    return F.expr(expr)


def binomial_upper_tail_half(n: str, k: str) -> Column:
    """P(X >= k) for X ~ Binomial(n, 1/2), exact, summed in log space over k..n."""
    term = f"exp({ln_choose_sql(f'`{n}`', 'i')} - `{n}` * ln(2.0))"
    expr = (f"CASE WHEN `{n}` IS NULL OR `{k}` IS NULL THEN NULL WHEN `{k}` <= 0 THEN 1.0 "
            f"WHEN `{k}` > `{n}` THEN 0.0 ELSE least(1.0, aggregate(sequence(CAST(`{k}` AS INT), CAST(`{n}` AS INT)), "
            f"CAST(0.0 AS DOUBLE), (acc, i) -> acc + {term})) END")
    return F.expr(expr)
