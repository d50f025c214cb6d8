"""Map wind directions to compass sectors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.schemas import WIND_DIRECTION


class Sector(NamedTuple):
    """A range of directions from ``min_degree`` (inclusive) to ``max_degree`` (exclusive)."""

    sector_id: int
    sector_code: str
    sector_name: str
    min_degree: float
    max_degree: float
    wraps_around: bool

    def condition(self, column: str) -> str:
        operator = "OR" if self.wraps_around else "AND"
        return (
            f"{column} >= {self.min_degree}D {operator} {column} < {self.max_degree}D"
        )

    def holds(self, column: str) -> Column:
        return F.expr(self.condition(column))


# The eight compass points, clockwise from north.
_COMPASS_POINTS = {
    "N": "North",
    "NE": "Northeast",
    "E": "East",
    "SE": "Southeast",
    "S": "South",
    "SW": "Southwest",
    "W": "West",
    "NW": "Northwest",
}
COMPASS_SECTORS = tuple(
    Sector(
        index + 1, code, name, (45 * index - 22.5) % 360, 45 * index + 22.5, index == 0
    )
    for index, (code, name) in enumerate(_COMPASS_POINTS.items())
)


def wind_sector_fields(
    sectors: Sequence[Sector] = COMPASS_SECTORS,
) -> dict[str, Column]:
    """Return the ``wind_sector`` and ``wind_sector_name`` columns for wide-format rows.

    Conditional expressions avoid a range join. Directions are not normalized modulo 360, so
    out-of-range values fall into the wraparound sector.
    """
    conditions = [(sector.holds(WIND_DIRECTION), sector) for sector in sectors]
    return {
        "wind_sector": F.coalesce(
            *[F.when(condition, s.sector_code) for condition, s in conditions]
        ),
        "wind_sector_name": F.coalesce(
            *[F.when(condition, s.sector_name) for condition, s in conditions]
        ),
    }
