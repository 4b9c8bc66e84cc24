"""Dense-vector arithmetic on `array<double>` columns with higher-order functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column, length: int | None = None) -> Column:
    """Sum of element-wise products, summed from the first element on.
    The caller guarantees equal lengths.

    With a known `length` the sum is unrolled into plain arithmetic, which
    whole-stage code generation compiles; higher-order functions such as
    `zip_with` are evaluated interpreted, row by row.
    """
    ca, cb = _col(a), _col(b)
    if length is not None:
        total = ca[0] * cb[0]
        for i in range(1, length):
            total = total + ca[i] * cb[i]
        return total
    return F.aggregate(F.zip_with(ca, cb, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(a: str | Column, length: int | None = None) -> Column:
    if length is not None:
        return dot(a, a, length)
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, v: acc + v * v)


def usable_vector(v: str | Column, length: int) -> Column:
    """Non-null, exactly `length` elements, no null element, not all zeros."""
    c = _col(v)
    return (
        c.isNotNull()
        & (F.size(c) == F.lit(length))
        & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x))
        & F.exists(c, lambda x: x != F.lit(0.0))
    )


def cosine_from_parts(dot_ab: Column, norm2_a: Column, norm2_b: Column) -> Column:
    """cos = a.b / sqrt(|a|^2 |b|^2), clamped into [-1, 1] against rounding.

    A zero norm gives NULL rather than NaN.
    """
    raw = F.try_divide(dot_ab, F.sqrt(norm2_a * norm2_b))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def cosine(a: str | Column, b: str | Column) -> Column:
    """Cosine similarity of two vectors; raises on unequal lengths, since
    `zip_with` would otherwise pad the shorter one with NULLs."""
    ca, cb = _col(a), _col(b)
    checked = F.when(
        F.size(ca) != F.size(cb), F.raise_error(F.lit("cosine: vectors differ in length"))
    ).otherwise(ca)
    return cosine_from_parts(dot(checked, cb), squared_norm(ca), squared_norm(cb))
