"""Nested values: violation elements, sorted sets of them, GeoJSON points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velocam.schemas import ELEMENT_FIELDS, VIOLATION_TYPES


def violation_element(prefix: str | None = None) -> Column:
    """Pack the six stored fields of a flat violation row into one struct."""
    def ref(name: str) -> Column:
        return F.col(f"{prefix}.{name}") if prefix else F.col(name)

    return F.struct(*[ref(n).alias(n) for n in ELEMENT_FIELDS])


def _nulls_last_key(e: Column) -> list[Column]:
    parts = []
    for name in ELEMENT_FIELDS:
        parts += [e[name].isNull().alias(f"{name}_missing"), e[name].alias(name)]
    return parts


def sorted_elements(arr: Column) -> Column:
    """Elements sorted ascending by their fields in order, a missing field after
    any value (only stored, invalid elements have one)."""
    # The fields lie beside the element, not in a struct of their own: Spark sets up
    # the order of a nested struct anew for every two elements that it compares.
    keyed = F.transform(arr, lambda e: F.struct(*_nulls_last_key(e), e.alias("v")))
    return F.transform(F.sort_array(keyed), lambda x: x["v"])


def element_is_valid(e: Column) -> Column:
    """An element is storable when all six fields are set and the type known."""
    ok = e["violation_type"].isin(*VIOLATION_TYPES)
    for name in ELEMENT_FIELDS:
        ok = ok & e[name].isNotNull()
    return F.coalesce(ok, F.lit(False))


def geojson_point(longitude, latitude) -> Column:
    """GeoJSON Point; coordinates are [longitude, latitude]."""
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return F.struct(
        F.lit("Point").alias("type"),
        F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"),
    )
