"""Tail probabilities of the chi-square and Student t distributions.

Spark SQL has no distribution functions, and these are evaluated on a few
result rows only (one per tested pair), so plain Python on the driver or in
a vectorised UDF over those rows is enough. The regularised incomplete gamma
and beta functions use their power series and continued fractions, run until
they converge.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

_EPS = 1e-15


def _most_terms(size: float) -> int:
    """Terms that the series below may need; it grows with the root of their largest argument."""
    return 1000 + int(50 * math.sqrt(size))


def _gamma_front(a: float, x: float) -> float:
    """x**a * exp(-x) / gamma(a), without cancellation between large terms."""
    if a < 1000:
        return math.exp(a * math.log(x) - x - math.lgamma(a))
    off = (x - a) / a
    return math.exp(a * (math.log1p(off) - off) + 0.5 * math.log(a / (2 * math.pi)) - 1 / (12 * a))


def _gamma_series(a: float, x: float) -> float:
    """Lower regularised gamma P(a, x) = front * sum of x**n / (a (a+1) ... (a+n)), for x < a + 1."""
    term = total = 1.0 / a
    for n in range(1, _most_terms(a)):
        term *= x / (a + n)
        total += term
        if term < total * _EPS:
            return total * _gamma_front(a, x)
    raise ArithmeticError(f"the gamma series did not converge for {a}, {x}")


def continued_fraction(terms: Iterator[tuple[float, float]], most: int) -> float:
    """Value of a1 / (b1 + a2 / (b2 + ...)) from its pairs (a, b).

    Successive convergents A/B follow the two-term recurrence A' = b A + a A_before,
    the same for B; both are scaled by B, which keeps them in range.
    """
    before, now, value = (1.0, 0.0), (0.0, 1.0), 0.0
    for a, b in itertools.islice(terms, most):
        top, bottom = b * now[0] + a * before[0], b * now[1] + a * before[1]
        if bottom:
            before, now = (now[0] / bottom, now[1] / bottom), (top / bottom, 1.0)
            if abs(now[0] - value) <= _EPS * abs(now[0]):
                return now[0]
            value = now[0]
        else:
            before, now = now, (top, bottom)
    raise ArithmeticError("the continued fraction did not converge")


def _gamma_fraction(a: float, x: float) -> float:
    """Upper regularised gamma Q(a, x) = front / (x+1-a - 1(1-a) / (x+3-a - 2(2-a) / ...)), for x >= a + 1."""
    terms = ((1.0 if n == 0 else -n * (n - a), x + 2 * n + 1 - a) for n in itertools.count())
    return _gamma_front(a, x) * continued_fraction(terms, _most_terms(x))


def gamma_q(a: float, x: float) -> float:
    """Upper regularised incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_fraction(a, x)


def chi2_sf(x: float, dof: float) -> float:
    """P(X >= x) for X chi-square with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return float("nan")
    return gamma_q(dof / 2.0, x / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))) of the incomplete beta function.

    d(2m) = m (b-m) x / ((a+2m-1) (a+2m)), d(2m+1) = -(a+m) (a+b+m) x / ((a+2m) (a+2m+1)).
    """

    def terms() -> Iterator[tuple[float, float]]:
        yield 1.0, 1.0
        for m in itertools.count():
            if m:
                yield m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), 1.0
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0

    return continued_fraction(terms(), _most_terms(max(a, b)))


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))
