"""Hexagonal origin cells from latitude/longitude, as pure Column arithmetic.

The point is projected onto a cylindrical equal-area plane
(x = R * lon_rad, y = R * sin(lat_rad)) and binned into pointy-top hexagons of
edge 26.1 km (about 1,770 km² per cell) with axial coordinates (q, r) and cube
rounding. Only distinct counts of cells are used downstream, so the cell is
carried as its two integer coordinates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
HEX_EDGE_KM = 26.1


def hex_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Return the (q, r) axial coordinates of the hexagon holding each point."""
    x = F.lit(EARTH_RADIUS_KM) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_KM) * F.sin(F.radians(lat))
    q = (F.lit(math.sqrt(3.0) / 3.0) * x - y / F.lit(3.0)) / F.lit(HEX_EDGE_KM)
    r = (F.lit(2.0 / 3.0) * y) / F.lit(HEX_EDGE_KM)
    s = -q - r
    rq = F.floor(q + F.lit(0.5))
    rr = F.floor(r + F.lit(0.5))
    rs = F.floor(s + F.lit(0.5))
    dq = F.abs(rq - q)
    dr = F.abs(rr - r)
    ds = F.abs(rs - s)
    # cube rounding: the component with the largest rounding error is
    # replaced by minus the sum of the other two
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    cell_q = F.when(fix_q, -rr - rs).otherwise(rq)
    cell_r = F.when(fix_r, -rq - rs).otherwise(rr)
    return cell_q, cell_r
