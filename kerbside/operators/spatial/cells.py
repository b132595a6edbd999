"""Grid keys that turn spatial joins into equi-joins on ``cell_row`` and ``cell_column``."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.functions.geodesy import with_utm
from kerbside.functions.geometry import segments
from kerbside.settings import BoundingBox

CELL = ["cell_row", "cell_column"]
SEGMENT = ["x1", "y1", "x2", "y2"]

# Covers all plausible coordinates of a northern UTM zone, with a margin for the neighbouring zones.
UTM_EXTENT = BoundingBox(south=-1e6, north=1e7, west=-1e6, east=2e6)


@dataclass(frozen=True)
class Grid:
    """A planar grid of ``width`` by ``height`` cells. Cell coverage of geometries is clipped to ``extent``."""

    width: float
    height: float
    extent: BoundingBox = UTM_EXTENT

    def locate(
        self, points: DataFrame, x: ColumnLike = "x", y: ColumnLike = "y"
    ) -> DataFrame:
        """Assign each point to the cell that contains it."""
        return points.withColumns(
            {
                "cell_row": F.floor(as_column(y) / self.height),
                "cell_column": F.floor(as_column(x) / self.width),
            }
        )

    def cover_circles(
        self, centers: DataFrame, x: ColumnLike, y: ColumnLike, radius: float
    ) -> DataFrame:
        """Explode each centre into one record per cell of its circle's bounding box."""
        x, y = as_column(x), as_column(y)
        return self.spread_columns(
            self.spread_rows(centers, y - radius, y + radius), x - radius, x + radius
        )

    def cover_segments(self, segments_df: DataFrame, margin: float = 0.0) -> DataFrame:
        """Explode each segment ``x1, y1, x2, y2`` into one record per cell within ``margin`` of it.

        Cells are enumerated per grid row, so cost scales with segment length rather than bounding box area.
        """
        row_spans = self.cut_into_rows(segments_df, margin)
        return self.spread_columns(row_spans, F.col("west"), F.col("east")).drop(
            "west", "east"
        )

    def cut_into_rows(self, segments_df: DataFrame, margin: float = 0.0) -> DataFrame:
        """Explode each segment by grid row within ``margin``, adding its ``west`` and ``east`` bounds in that row."""
        margin += 1e-9 * max(self.width, self.height)
        x1, y1, x2, y2 = map(F.col, SEGMENT)

        def interpolate_x(y: Column, fraction_if_horizontal: float) -> Column:
            fraction = F.coalesce(
                F.try_divide(y - y1, y2 - y1), F.lit(fraction_if_horizontal)
            )
            return x1 + (x2 - x1) * F.least(
                F.greatest(fraction, F.lit(0.0)), F.lit(1.0)
            )

        bottom_x = interpolate_x(F.col("cell_row") * self.height - margin, 0.0)
        top_x = interpolate_x((F.col("cell_row") + 1) * self.height + margin, 1.0)
        segment_rows = self.spread_rows(
            segments_df, F.least(y1, y2) - margin, F.greatest(y1, y2) + margin
        )
        return segment_rows.withColumns(
            {
                "west": F.least(bottom_x, top_x) - margin,
                "east": F.greatest(bottom_x, top_x) + margin,
            }
        )

    def spread_rows(self, df: DataFrame, south: Column, north: Column) -> DataFrame:
        """Explode each record into one per ``cell_row`` from ``south`` to ``north``."""
        row_indices = _cell_index_range(
            south, north, self.height, self.extent.south, self.extent.north
        )
        return df.withColumn("cell_row", F.explode(row_indices))

    def spread_columns(self, df: DataFrame, west: Column, east: Column) -> DataFrame:
        """Explode each record into one per ``cell_column`` from ``west`` to ``east``."""
        column_indices = _cell_index_range(
            west, east, self.width, self.extent.west, self.extent.east
        )
        return df.withColumn("cell_column", F.explode(column_indices))


def explode_segments(df: DataFrame, line_col: str) -> DataFrame:
    """Explode a column of lat/lon lines into one row per segment, with ``segment_no`` and endpoints in UTM metres."""
    segments_df = df.select(
        "*", F.posexplode(segments(line_col)).alias("segment_no", "_ends")
    )
    segments_df = with_utm(
        segments_df, "_ends.a.lat", "_ends.a.lon", names=("x1", "y1")
    )
    return with_utm(segments_df, "_ends.b.lat", "_ends.b.lon", names=("x2", "y2")).drop(
        line_col, "_ends"
    )


def quantize_degrees(degrees: ColumnLike) -> Column:
    """Quantize degrees to integers at roughly one-metre resolution, for :func:`z_order`."""
    return F.floor(as_column(degrees) * 1e5)


def z_order(column: Column, row: Column, bits: int = 24) -> Column:
    """Interleave the low bits of two indices into a Morton code, a sort key that preserves spatial locality."""

    def spread_bits(index: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between consecutive bits.
        return F.conv(F.bin(F.pmod(index, F.lit(2**bits))), 4, 10).cast("bigint")

    return spread_bits(row) * 2 + spread_bits(column)


def neighbour_offsets(
    row_radius: int, column_radius: int, forward_only: bool = False
) -> Column:
    """Return a generator column of ``row_step`` and ``column_step`` offsets covering a cell's neighbourhood.

    ``forward_only`` excludes the zero offset and one of every two opposite offsets, so that each
    pair of neighbours is generated once.
    """
    offsets = [
        (row, column)
        for row in range(-row_radius, row_radius + 1)
        for column in range(-column_radius, column_radius + 1)
    ]
    structs_sql = ", ".join(
        f"named_struct('row_step', {row}, 'column_step', {column})"
        for row, column in offsets
        if not forward_only or (row, column) > (0, 0)
    )
    return F.inline(F.expr(f"array({structs_sql})"))


def _cell_index_range(
    low: Column, high: Column, cell_size: float, extent_min: float, extent_max: float
) -> Column:
    first = F.greatest(
        F.floor(low / cell_size), F.lit(math.floor(extent_min / cell_size))
    )
    last = F.least(F.floor(high / cell_size), F.lit(math.floor(extent_max / cell_size)))
    return F.when(
        (low <= high) & ~F.isnan(high) & (first <= last), F.sequence(first, last)
    )
