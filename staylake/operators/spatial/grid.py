"""A global grid index with approximately square cells.

All rows have the same height. Rows nearer the poles have fewer columns, and columns wrap around at
the antimeridian, so joins need no special handling for either case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import KM_PER_DEGREE

# Upper bound on the distance between two points in a cell at any latitude, in cell sizes.
MAX_DIAGONAL = 2.0

# Pads every radius so that rounding error cannot drop a cell that the circle barely intersects.
MARGIN_DEGREES = 1e-9


def with_cell(points: DataFrame, cell_km: Column | float) -> DataFrame:
    """Add ``cell``, the id of the grid cell that contains each point."""
    cell_height = F.lit(cell_km / KM_PER_DEGREE)
    row = _row(F.col("latitude"), cell_height)
    column_count = _grid_column_count(row, cell_height)
    return points.withColumn(
        "cell", _cell_id(row, _column(F.col("longitude"), column_count), column_count)
    )


def with_covering_cells(
    centres: DataFrame, radius_km: Column | float, cell_km: Column | float
) -> DataFrame:
    """Explode each centre into one row per ``cell`` that its search circle may intersect."""
    cell_height = F.lit(cell_km / KM_PER_DEGREE)
    radius_deg = F.lit(radius_km / KM_PER_DEGREE + MARGIN_DEGREES)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    half_width_expr = F.when(
        F.abs(latitude) + radius_deg < 90,
        F.degrees(F.asin(F.sin(F.radians(radius_deg)) / F.cos(F.radians(latitude)))),
    ).otherwise(180.0)
    row_indices = F.sequence(
        _row(F.greatest(latitude - radius_deg, F.lit(-90.0)), cell_height),
        _row(F.least(latitude + radius_deg, F.lit(90.0)), cell_height),
    )
    row = F.col("_row")
    column_count = F.col("_columns")
    half_width = F.col("_half_width")
    west = _column(longitude - half_width, column_count)
    east = F.least(
        _column(longitude + half_width, column_count), west + column_count - 1
    )
    return (
        centres.withColumn("_half_width", half_width_expr)
        .withColumn("_row", F.explode(row_indices))
        .withColumn("_columns", _grid_column_count(row, cell_height))
        .withColumn("_column", F.explode(F.sequence(west, east)))
        .select(
            *centres.columns,
            _cell_id(row, F.col("_column"), column_count).alias("cell")
        )
    )


def z_order() -> Column:
    """Return a point's Z-order (Morton) code; points close on the curve are close in space."""

    def spread_bits(degrees: Column) -> Column:
        quantized = F.floor(degrees / 360 * (2**31 - 1))
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return 2 * spread_bits(F.col("latitude") + 90) + spread_bits(
        F.col("longitude") + 180
    )


def _row(latitude: Column, cell_height: Column) -> Column:
    return F.floor((latitude + 90) / cell_height)


def _grid_column_count(row: Column, cell_height: Column) -> Column:
    mid_latitude = F.least((row + 0.5) * cell_height - 90, F.lit(90.0))
    return F.greatest(
        F.floor(360 * F.cos(F.radians(mid_latitude)) / cell_height), F.lit(1)
    )


def _column(longitude: Column, column_count: Column) -> Column:
    return F.floor((longitude + 180) / 360 * column_count)


def _cell_id(row: Column, column: Column, column_count: Column) -> Column:
    """Pack the row and column into one bigint; supports cell sizes down to a centimetre."""
    return F.shiftleft(row, 32) + F.pmod(column, column_count)
