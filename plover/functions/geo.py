"""Geohash cells from latitude and longitude with built-in arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard geohash alphabet (base 32 without a, i, l and o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(x: Column, low: float, span: float, nbits: int) -> Column:
    """Index of the 2**nbits equal cells of [low, low + span] holding x; a point on a
    boundary goes to the upper cell.  Boundaries are exact dyadic numbers, so the
    floor estimate is corrected by comparing against them exactly."""
    n = 1 << nbits
    width = span / n
    est = F.least(F.greatest(F.floor((x - F.lit(low)) / F.lit(width)), F.lit(0)), F.lit(n - 1)).cast("bigint")
    lower = F.lit(low) + est * F.lit(width)
    upper = F.lit(low) + (est + 1) * F.lit(width)
    return (
        F.when((x < lower) & (est > 0), est - 1)
        .when((x >= upper) & (est < n - 1), est + 1)
        .otherwise(est)
    )


def with_geohash(df: DataFrame, lat: str, lon: str, precision: int, out_col: str) -> DataFrame:
    """Add ``out_col``: the geohash of (lat, lon) with ``precision`` characters.

    Cell indexes, their bits and the interleaved bits are separate projected
    columns, so no step copies the expression of the one before it.
    """
    total = 5 * precision
    lon_n = (total + 1) // 2
    lat_n = total // 2
    t_lon, t_lat, t_bits = f"{out_col}__lon", f"{out_col}__lat", f"{out_col}__bits"
    out = df.withColumn(t_lon, F.lpad(F.conv(_cell_index(F.col(lon), -180.0, 360.0, lon_n).cast("string"), 10, 2), lon_n, "0"))
    out = out.withColumn(t_lat, F.lpad(F.conv(_cell_index(F.col(lat), -90.0, 180.0, lat_n).cast("string"), 10, 2), lat_n, "0"))
    # Bits alternate between longitude and latitude, longitude first.
    pieces = [F.substring(F.col(t_lon if k % 2 == 0 else t_lat), k // 2 + 1, 1) for k in range(total)]
    out = out.withColumn(t_bits, F.concat(*pieces))
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET), F.conv(F.substring(F.col(t_bits), 5 * i + 1, 5), 2, 10).cast("int") + 1, 1)
        for i in range(precision)
    ]
    cell = F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.concat(*chars))
    return out.withColumn(out_col, cell).drop(t_lon, t_lat, t_bits)
