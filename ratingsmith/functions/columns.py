"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical interaction schema: every reader maps its source names onto these.
INTERACTION_COLUMNS = ("user_id", "item_id", "rating", "ts")

# Default valid rating scale, inclusive on both ends.
RATING_MIN = 1.0
RATING_MAX = 5.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_null(cols: Sequence[str | Column]) -> Column:
    """True when any of ``cols`` is null (NaN is not null)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _col(c).isNull()
    return cond


def is_complete(cols: Sequence[str] = INTERACTION_COLUMNS, rating: str = "rating") -> Column:
    """True when every column is present and the rating is a number (not NaN)."""
    return ~any_null(cols) & ~F.isnan(F.col(rating))


def out_of_range(rating: str | Column = "rating", lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """True for a non-null rating below ``lo``, above ``hi`` or NaN.

    Half stars inside the range pass. A null rating is not out of range; it is
    caught by the null rule instead.
    """
    r = _col(rating)
    return r.isNotNull() & (F.isnan(r) | (r < F.lit(lo)) | (r > F.lit(hi)))


def md5_prefix_value(seed: int | str, *cols: str | Column) -> Column:
    """First 8 hex digits of md5('seed|c1|c2...') read as an unsigned integer.

    The text hashed is the seed and the column values joined by '|'. The value
    depends only on the row's content, never on partitioning or row order, so a
    split built from it is reproducible on any layout and in any engine that
    has MD5.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[_col(c) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_bucket(seed: int | str, modulo: int, *cols: str | Column) -> Column:
    """Stable bucket in 0 .. modulo-1 from :func:`md5_prefix_value`."""
    return md5_prefix_value(seed, *cols) % F.lit(modulo)


def dot(a: str | Column, b: str | Column, length: int | None = None) -> Column:
    """Dot product of two float arrays, multiplied and summed in double.

    With ``length`` only the first ``length`` components take part, which
    scores a truncated factor model without materialising new arrays.
    """
    x, y = _col(a), _col(b)
    if length is not None:
        x, y = F.slice(x, 1, length), F.slice(y, 1, length)
    products = F.zip_with(x, y, lambda u, v: u.cast("double") * v.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
