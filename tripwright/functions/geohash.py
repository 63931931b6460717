"""Geohash tiles, represented as integer (row, column) pairs for cheap grouping and coarsening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
BITS_PER_CHARACTER = 5


def _axis_bits(precision: int) -> tuple[int, int]:
    bits = precision * BITS_PER_CHARACTER
    return bits // 2, bits - bits // 2


def _strip(degrees: Column, span: float, bits: int) -> Column:
    step = span / 2**bits
    estimate = F.floor(degrees / step)
    # Division can round a value just below a tile boundary up to it. Multiplication is exact here.
    index = estimate - (estimate * step > degrees).cast("long")
    return F.least(index + 2 ** (bits - 1), F.lit(2**bits - 1))


def tile_position(lat: Column, lon: Column, precision: int) -> tuple[Column, Column]:
    """Return the row and column of a valid point's tile; south and west edges are inclusive."""
    lat_bits, lon_bits = _axis_bits(precision)
    return _strip(lat, 180.0, lat_bits), _strip(lon, 360.0, lon_bits)


def encode_geohash(row: str, column: str, precision: int) -> Column:
    """Encode the tile position in the columns ``row`` and ``column`` as a geohash string."""
    lat_bits, lon_bits = _axis_bits(precision)
    bit_layout = [(column, bit, 2 * (lon_bits - 1 - bit)) for bit in range(lon_bits)]
    bit_layout += [(row, bit, 2 * (lat_bits - 1 - bit) + 1) for bit in range(lat_bits)]
    msb = lat_bits + lon_bits - 1
    interleave_sql = " + ".join(
        f"shiftleft(shiftright({axis}, {bit}) & 1, {msb - pos})"
        for axis, bit, pos in bit_layout
    )
    base32 = F.lpad(F.conv(F.expr(interleave_sql), 10, 32), precision, "0")
    return F.translate(base32, "0123456789ABCDEFGHIJKLMNOPQRSTUV", ALPHABET)
