"""Sample moments from power sums.

Power sums (n, s1, s2, s3) merge by addition across partitions, days and neighbours, so
every moment below is computed from partial aggregates instead of a second pass. Sums are
kept as DECIMAL(38,0) so that cubes of large counts neither overflow nor lose digits.

With A = n*s2 - s1^2 and B = n^2*s3 - 3n*s1*s2 + 2*s1^3:
  population m2 = A / n^2, m3 = B / n^3
  skew (bias-corrected) = sqrt(n(n-1))/(n-2) * m3 / m2^1.5 = sqrt(n(n-1))/(n-2) * B / A^1.5
  sample std = sqrt(A / (n(n-1)))
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,0)"
LONG = "bigint"


def dec(c: Column, sum_type: str = DEC) -> Column:
    return c.cast(sum_type)


def exact_sum_type(max_value: int | None, max_terms: int) -> str:
    """The cheapest type whose sums of cubes stay exact: BIGINT when max^3 * terms < 2^62.

    Callers pass a proven bound (the largest count and the most values any group can pool);
    beyond it the sums use DECIMAL(38,0), which is exact but slower.
    """
    if max_value is None:
        return LONG
    return LONG if (abs(int(max_value)) ** 3) * max(int(max_terms), 1) < 2 ** 62 else DEC


def power_sums(x: Column, prefix: str, agg=F.sum) -> list[Column]:
    """Aggregates n, s1, s2, s3 of ``x`` (NULLs ignored) named ``<prefix>_n`` ..."""
    xd = dec(x)
    return [
        F.count(x).alias(f"{prefix}_n"),
        agg(xd).alias(f"{prefix}_s1"),
        agg(xd * xd).alias(f"{prefix}_s2"),
        agg(xd * xd * xd).alias(f"{prefix}_s3"),
    ]


def _a(n: Column, s1: Column, s2: Column) -> Column:
    return dec(n) * dec(s2) - dec(s1) * dec(s1)


def _b(n: Column, s1: Column, s2: Column, s3: Column) -> Column:
    n, s1, s2, s3 = dec(n), dec(s1), dec(s2), dec(s3)
    return n * n * s3 - F.lit(3).cast(DEC) * n * s1 * s2 + F.lit(2).cast(DEC) * s1 * s1 * s1


def skew(n: Column, s1: Column, s2: Column, s3: Column, small_n_value=None) -> Column:
    """Bias-corrected sample skewness; 0 when all values are equal.

    ``small_n_value`` is returned when n < 3 (NULL by default; the panel uses 0).
    """
    a = _a(n, s1, s2).cast("double")
    b = _b(n, s1, s2, s3).cast("double")
    nd = n.cast("double")
    small = F.lit(small_n_value).cast("double")
    # Rounded to 9 decimals: far below any tolerance, and it makes exact binary fractions
    # (e.g. 2.6953125) round the same way whichever engine computed them.
    return (
        F.when(n.isNull() | (n < 3), small)
        .when(a <= 0, F.lit(0.0))
        .otherwise(F.round(F.sqrt(nd * (nd - 1)) / (nd - 2) * b / F.pow(a, F.lit(1.5)), 9))
    )


def sample_std(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation (n - 1 divisor); NULL when n < 2."""
    a = _a(n, s1, s2).cast("double")
    nd = n.cast("double")
    return F.when(n.isNull() | (n < 2), F.lit(None).cast("double")).otherwise(
        F.round(F.sqrt(F.greatest(a, F.lit(0.0)) / (nd * (nd - 1))), 9)
    )


def mean(n: Column, s1: Column) -> Column:
    return F.when(n > 0, s1.cast("double") / n.cast("double"))


SKEW_SQL = (
    "CASE WHEN {n} < 3 THEN {small} "
    "WHEN ({n}::HUGEINT*{s2} - {s1}::HUGEINT*{s1}) <= 0 THEN 0.0 "
    "ELSE sqrt({n}::DOUBLE*({n}-1))/({n}-2) * "
    "(({n}::HUGEINT*{n}*{s3} - 3::HUGEINT*{n}*{s1}*{s2} + 2::HUGEINT*{s1}*{s1}*{s1})::DOUBLE) / "
    "pow(({n}::HUGEINT*{s2} - {s1}::HUGEINT*{s1})::DOUBLE, 1.5) END"
)


def skew_sql(n: str, s1: str, s2: str, s3: str, small: str = "NULL") -> str:
    """The same skew as a DuckDB expression over integer power sums."""
    return SKEW_SQL.format(n=n, s1=s1, s2=s2, s3=s3, small=small)
