"""Column helpers: missing tests, category levels, rates, smoothing, clipping, ordering, hashing.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c) -> Column:
    """A text value is missing when it is NULL or the literal text ``NaN``."""
    c = col(c)
    return c.isNull() | (c == F.lit("NaN"))


def present_text(c) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit("NaN"))


def clean_number(c) -> Column:
    """The value, or NULL when it is NaN, so that averages skip both."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def main_category(code) -> Column:
    """The part of a dotted code before the first dot, or the whole code."""
    return F.substring_index(col(code), ".", 1)


def code_level(code, i: int) -> Column:
    """The i-th (0-based) piece of a dotted code; NULL when absent, '' when empty."""
    return F.get(F.split(col(code), r"\.", -1), i)


def dots(code) -> Column:
    """How many dots a code has."""
    c = col(code)
    return F.length(c) - F.length(F.regexp_replace(c, r"\.", ""))


def ratio_or_null(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_numerator(num, den) -> Column:
    """num / den as double, or num itself when den is 0."""
    n, d = col(num).cast("double"), col(den)
    return F.when(d == 0, n).otherwise(F.try_divide(n, d.cast("double")))


def smooth(rate, support, prior, min_support, compat: bool = False) -> Column:
    """Shrink a rate towards a prior when its support is below ``min_support``.

    ``(rate*n + prior*(m-n)) / m`` for n < m, a NULL rate counting as 0 (so zero support
    gives the prior); unchanged otherwise and when the prior is NULL.  ``compat=True`` keeps
    a NULL rate NULL.
    """
    r, n, p, m = col(rate), col(support).cast("double"), col(prior), F.lit(float(min_support))
    blended = ((r if compat else F.coalesce(r, F.lit(0.0))) * n + p * (m - n)) / m
    return F.when(p.isNotNull() & (n < m), blended).otherwise(r)


def clip(c, low: float, high: float) -> Column:
    """Clip to [low, high]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = col(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as a long that is 0 (not NULL) for an empty group."""
    return F.count(F.when(cond, F.lit(1)))


def unit_hash(seed, *keys) -> Column:
    """A uniform number in [0, 1) from md5 of ``seed:key1:key2...``.

    The first 8 hex digits are read as an unsigned 32-bit number and divided by 2^32.  The
    value depends only on the keys, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def day_of(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_number(ts) -> Column:
    """Hours since 1970 in UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_HOUR))


def days_between(later, earlier) -> Column:
    """Fractional days from earlier to later, keeping microseconds."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_DAY))


def nulls_last_key(cols) -> Column:
    """A struct that sorts rows by ``cols`` ascending with NULLs last.

    Each column becomes a (is-null, value) pair; NaN sorts above every number and text
    compares by bytes, which is Spark's own ordering.  ``min`` of this struct picks the first
    row in that order and, unlike a window, is partially aggregated before the shuffle.
    """
    fields = []
    for c in cols:
        fields.append(col(c).isNull().alias(f"_n_{c}"))
        fields.append(col(c).alias(c))
    return F.struct(*fields)


def first_row(cols, order_cols=None) -> Column:
    """``min`` of :func:`nulls_last_key`: the first row by ``order_cols`` (default: all cols)."""
    order_cols = list(order_cols or cols)
    rest = [c for c in cols if c not in order_cols]
    return F.min(nulls_last_key(order_cols + rest))


def ordered(cols_desc_asc) -> list[Column]:
    """Sort expressions from (column, 'asc'|'desc') pairs, NULLs always last."""
    out = []
    for c, how in cols_desc_asc:
        out.append(col(c).desc_nulls_last() if how == "desc" else col(c).asc_nulls_last())
    return out


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank.

    The limit runs first (a per-partition top-k and a k-row merge), so the window that
    numbers the rows only ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group, k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, numbered from 1.

    Spark pushes the ``rank <= k`` limit below the shuffle (a per-group limit on each map
    side), so a large group sends at most k rows per map task.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def dot(a, b) -> Column:
    """Dot product of two numeric arrays in double precision, summed left to right."""
    prods = F.zip_with(col(a), col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a) -> Column:
    squares = F.transform(col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def euclidean(a, b) -> Column:
    """Euclidean distance between two arrays, in double precision."""
    diffs = F.zip_with(col(a), col(b), lambda x, y: (x.cast("double") - y.cast("double"))
                       * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))
