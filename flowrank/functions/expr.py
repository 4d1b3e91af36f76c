"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"
FLOAT_CLIP = 3e38
LOG_EPS = 2.220446049250313e-16


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def label_flag(label) -> Column:
    """Binary target from label text: 1 when the text reads as a nonzero number.

    Null, empty, unparseable or NaN text gives 0; '1.0' counts as 1.
    """
    v = F.expr(f"try_cast({_sql(label)} as double)")
    return F.when(v.isNotNull() & ~F.isnan(v) & (v != 0), 1).otherwise(0).cast("int")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's strip)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def clean_class(c) -> Column:
    """Class-name clean used on flow tables: U+FFFD becomes '-', then trimmed; case kept."""
    return strip_ws(F.replace(col(c), F.lit(REPLACEMENT_CHAR), F.lit("-")))


def normalise_label(c) -> Column:
    """Raw capture label clean: U+FFFD → '-', white-space runs → one space, trimmed.

    A null label becomes the text 'None', as the capture builder writes it.
    """
    squashed = F.regexp_replace(F.replace(col(c), F.lit(REPLACEMENT_CHAR), F.lit("-")), r"(?U)\s+", " ")
    return F.coalesce(strip_ws(squashed), F.lit("None"))


def is_benign(c) -> Column:
    return F.upper(col(c)) == F.lit("BENIGN")


def attack_flag_from_class(c) -> Column:
    """1 unless the class reads BENIGN (case-insensitive); a null class counts as attack."""
    return F.when(is_benign(c), 0).otherwise(1).cast("int")


def coerce_float(c) -> Column:
    """Model-ready value: null/NaN → 0, clipped to ±3e38 (so ±inf → ±3e38), then FLOAT.

    NaN is tested first because ``least(NaN, x)`` is not NaN in Spark.
    """
    v = col(c).cast("double")
    clipped = F.greatest(F.least(v, F.lit(FLOAT_CLIP)), F.lit(-FLOAT_CLIP))
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(clipped).cast("float")


def volume(c) -> Column:
    """Traffic-volume term: ln(1 + bytes), a null byte count counting as 0."""
    return F.log1p(F.coalesce(col(c).cast("double"), F.lit(0.0)))


def hash_unit(seed: int, key) -> Column:
    """A repeatable uniform number in [0, 1) from (seed, key)."""
    h = F.xxhash64(F.lit(int(seed)), col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def hash_order(seed: int, key) -> Column:
    """A repeatable 64-bit sort key for seeded sampling and splitting."""
    return F.xxhash64(F.lit(int(seed)), F.lit(":"), col(key))


def computed_once(x, use: Callable[[Column], Column]) -> Column:
    """``use(x)``, where x is computed once per row, however often ``use`` or a function inside it takes it."""
    return F.get(F.transform(F.array(col(x)), use), F.lit(0))


def count_le(arr, x) -> Column:
    """Number of array elements ≤ x (numpy ``searchsorted(arr, x, 'right')``)."""
    return computed_once(x, lambda v: F.size(F.filter(col(arr), lambda g: g <= v)))


def grid_position(x, grid) -> Column:
    """Position of x on an ascending grid as a fraction in [0, 1].

    Piecewise linear through (grid[i], i/(n-1)); 0 below grid[0], 1 at or above the last
    point; on a run of equal grid values the rightmost point wins.  Null/empty grid → 0.
    """
    grid = col(grid)
    n = F.size(grid)

    def position(x: Column, i: Column) -> Column:
        lo = F.element_at(grid, F.greatest(i, F.lit(1)))
        hi = F.element_at(grid, F.least(i + 1, n))
        frac = F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))
        inner = ((i - 1).cast("double") + frac) / (n - 1).cast("double")
        return (F.when(grid.isNull() | (n < 1), F.lit(0.0))
                .when(i == 0, F.lit(0.0))
                .when(i >= n, F.lit(1.0))
                .otherwise(inner))
    return computed_once(x, lambda v: computed_once(count_le(grid, v), lambda i: position(v, i)))


def decile_from_edges(priority, edges) -> Column:
    """1 + number of inner decile edges (edges[1..n-2]) ≤ priority, clipped to 1..n-1."""
    edges = col(edges)
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    k = F.greatest(F.size(edges) - 1, F.lit(1))
    return F.least(F.greatest(F.lit(1) + count_le(inner, priority), F.lit(1)), k).cast("int")


def bin_index(x, edges) -> Column:
    """Histogram bin (1-based) of x: number of edges ≤ x, clamped to 1..len(edges)-1."""
    edges = col(edges)
    k = F.size(edges) - 1
    return F.least(F.greatest(count_le(edges, x), F.lit(1)), k)


def double_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("expected a column name")
