"""Coordinates and planar distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude used by the planar approximation.
KM_PER_DEGREE = 110.25


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def off_null_island(lat: Column | str, lon: Column | str) -> Column:
    """Predicate that drops the feed's unknown-location mark (0, 0).

    It is ``NOT (lat = 0 AND lon = 0)`` under SQL null logic, used as a filter:
    (0, 0), (null, 0), (0, null) and (null, null) are dropped, while (null, 5)
    and (0, 5) stay.
    """
    return ~((_c(lat) == 0) & (_c(lon) == 0))


def located(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present and not the (0, 0) mark."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def planar_km(
    lat: Column | str,
    lon: Column | str,
    lat0: Column | str,
    lon0: Column | str,
    cos_of_degrees: bool = False,
) -> Column:
    """Planar distance in km between (lat, lon) and a fixed point (lat0, lon0).

    ``110.25 * sqrt((lat - lat0)^2 + ((lon - lon0) * cos(lat0))^2)``.  The
    cosine is of ``lat0`` converted to radians.  ``cos_of_degrees=True`` passes
    the degree number to the cosine as if it were radians, the formula of the
    weapon-mentions report.
    """
    lat, lon, lat0, lon0 = _c(lat), _c(lon), _c(lat0), _c(lon0)
    scale = F.cos(lat0) if cos_of_degrees else F.cos(F.radians(lat0))
    return F.lit(KM_PER_DEGREE) * F.sqrt(
        F.pow(lat - lat0, 2) + F.pow((lon - lon0) * scale, 2)
    )
