"""Hexagonal binning using the two-lattice method of Carr et al., JASA 82 (1987)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from gazelake.functions.numbers import integer_divide
from gazelake.settings import Region


@dataclass(frozen=True)
class HexGrid:
    """A hexagonal grid ``bins`` cells wide, numbered in row-major order from 1. Cells are regular in the unit square."""

    region: Region
    bins: int = 30

    def cell(self, x: Column, y: Column) -> Column:
        """Return the cell ID of a point in the region: the nearer of two candidate centres, with ties to the even row."""
        region = self.region
        grid_x = self.bins * (x - region.x_min) / (region.x_max - region.x_min)
        grid_y = (
            self.bins
            * (y - region.y_min)
            / ((region.y_max - region.y_min) * math.sqrt(3))
        )

        def find_nearest_cell(parity: int) -> tuple[Column, Column]:
            column = floor(grid_x + (1 - parity) / 2)
            row_pair = floor(grid_y + (1 - parity) / 2)
            dx = grid_x - (column + parity / 2)
            dy = grid_y - (row_pair + parity / 2)
            return (2 * row_pair + parity) * (
                self.bins + 1
            ) + column + 1, dx * dx + 3 * (dy * dy)

        (even_cell, even_distance), (odd_cell, odd_distance) = find_nearest_cell(
            0
        ), find_nearest_cell(1)
        return (
            when(even_distance <= odd_distance, even_cell)
            .otherwise(odd_cell)
            .cast("int")
        )

    def center(self, cell_id: Column) -> list[Column]:
        """Return the centre of a cell in pixels, as ``hex_x`` and ``hex_y`` columns."""
        region = self.region
        row = integer_divide(cell_id - 1, self.bins + 1)
        column = (cell_id - 1) % (self.bins + 1)
        x = (
            region.x_min
            + (column + row % 2 / 2) * (region.x_max - region.x_min) / self.bins
        )
        y = (
            region.y_min
            + row / 2 * (region.y_max - region.y_min) * math.sqrt(3) / self.bins
        )
        return [x.alias("hex_x"), y.alias("hex_y")]
