"""General-purpose SQL and column expression helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointframe.cloud import XY, XYZ

INFINITY = "double('inf')"
NAN = "double('nan')"
# Widens a search radius enough to cover floating-point rounding error in distances.
TOLERANCE_FACTOR = 1 + 1e-9
BOUNDS_COLUMNS = tuple(f"{agg}_{axis}" for agg in ("min", "max") for axis in XYZ)


def double_sql(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text_sql(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def path_sql(folder: str, pattern: str, *exprs: str) -> str:
    """Build SQL for a path in ``folder``, substituting ``exprs`` for the %s placeholders in ``pattern``."""
    return f"concat({text_sql(folder + '/')}, format_string({text_sql(pattern)}, {', '.join(exprs)}))"


def finite_sql(*exprs: str) -> str:
    """Build a null-safe SQL predicate that is true if none of ``exprs`` is null, NaN or infinite."""
    return f"coalesce({' AND '.join(f'abs({expr}) < {INFINITY}' for expr in exprs)}, false)"


def is_finite(*column_names: str) -> Column:
    """Return the ``finite_sql`` predicate as a Column."""
    return F.expr(finite_sql(*column_names))


def squared_length_sql(components: Iterable[str]) -> str:
    """Build SQL for the sum of squares, adding in the given order so that rounding is deterministic."""
    return (
        f"({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def epoch_micros_sql(timestamp: str) -> str:
    """Build SQL that converts a ``timestamp_ntz`` to Unix epoch microseconds, regardless of the session time zone."""
    return f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)) * 1000000)"


def grid_cell_columns(
    cell_size: float, prefix: str = "cell", axes: Sequence[str] = XY
) -> list[Column]:
    """Return a point's grid cell indices as columns named ``<prefix>_x``, ``<prefix>_y`` and so on."""
    return [
        F.expr(f"floor({axis} / {double_sql(cell_size)}) AS {prefix}_{axis}")
        for axis in axes
    ]


def cells_within_sql(value: str, radius: float, cell_size: float | str) -> str:
    """Build SQL for the array of grid cell indices within ``radius`` of ``value`` along one axis."""
    size_sql = cell_size if isinstance(cell_size, str) else double_sql(cell_size)
    first, last = (
        f"floor(({value} {sign} {double_sql(radius)}) / {size_sql})" for sign in "-+"
    )
    return f"sequence({first}, {last})"


def to_agg_columns(**columns: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in columns.items()]


def bounds(axes: Sequence[str] = XYZ) -> list[Column]:
    """Return the bounding box aggregates: all minimums, then all maximums."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in axes
    ]


def normalise_text(column_name: str) -> Column:
    """Trim and lowercase a column of manually entered text."""
    return F.expr(f"lower(trim({column_name}))")


def one_of_sql(value: str, allowed_values: Iterable[str]) -> str:
    """Build a null-safe SQL predicate that is true if ``value`` is in ``allowed_values``."""
    literals = ", ".join(map(text_sql, sorted(allowed_values)))
    return f"({value} IS NOT NULL AND {value} IN ({literals}))" if literals else "false"


def is_one_of(column_name: str, allowed_values: Iterable[str]) -> Column:
    """Return the ``one_of_sql`` predicate as a Column."""
    return F.expr(one_of_sql(column_name, allowed_values))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, str], split_code: bool = True
) -> DataFrame:
    """Like ``withColumns`` with SQL expressions, but adds two optimizer barriers. Use at the end of a long formula.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so chained
    formulas would grow exponentially. A generator blocks this pushdown, hence the single-row ``inline``.

    The JVM doesn't JIT-compile methods over 8,000 bytes, so fusing several formulas into one method would
    run ten times slower. Whole-stage codegen never spans a lambda, hence the always-true filter.
    ``split_code`` can be disabled if the formula already has a lambda near its end.

    Partitioning is preserved, and filters on other columns are still pushed down.
    """
    fields = ", ".join(f"({sql}) AS _once_{name}" for name, sql in columns.items())
    output_cols = dict.fromkeys([*df.columns, *columns])
    computed_df = df.selectExpr("*", f"inline(array(struct({fields})))")
    if split_code:
        computed_df = computed_df.filter(
            f"forall(array(_once_{next(iter(columns))}), _ -> true)"
        )
    return computed_df.selectExpr(
        *[
            f"_once_{name} AS {name}" if name in columns else f"`{name}`"
            for name in output_cols
        ]
    )


# Shifts and masks that spread the low 32 bits of an integer over the even bit positions.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def with_morton_code(df: DataFrame, even_expr: str, odd_expr: str) -> DataFrame:
    """Add ``morton_code`` (Z-order) by interleaving the bits of two SQL expressions, each in [0, 2^31)."""
    spread_df = df.withColumns(
        {"_even": F.expr(f"bigint({even_expr})"), "_odd": F.expr(f"bigint({odd_expr})")}
    )
    for shift, mask in _BIT_SPREAD:
        spread_df = spread_df.withColumns(
            {
                name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in ("_even", "_odd")
            }
        )
    return spread_df.withColumn(
        "morton_code", F.expr("_even | shiftleft(_odd, 1)")
    ).drop("_even", "_odd")
