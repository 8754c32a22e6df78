"""Column expressions for gaze position."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hypot

from gazelake.settings import Region


def gaze(eye: str) -> tuple[Column, Column]:
    return col(f"{eye}_gaze_x"), col(f"{eye}_gaze_y")


def is_tracked(eye: str = "comb") -> Column:
    """Return true if both gaze coordinates of the eye are non-null, whether on or off screen."""
    x, y = gaze(eye)
    return x.isNotNull() & y.isNotNull()


def is_in_region(region: Region, x: Column, y: Column) -> Column:
    return x.between(region.x_min, region.x_max) & y.between(region.y_min, region.y_max)


def is_gaze_in_region(region: Region, eye: str = "comb") -> Column:
    """Return true if the eye's gaze is within the region's inclusive bounds; never true if a coordinate is null."""
    return is_in_region(region, *gaze(eye))


def distance_from_center(region: Region, eye: str) -> Column:
    (x, y), (center_x, center_y) = gaze(eye), region.center
    return hypot(x - center_x, y - center_y)
