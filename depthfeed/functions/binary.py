"""Column expressions that read little-endian fields out of binary columns.

Spark cannot cast BINARY to an integer, so integers go through their hex
digits: those of the whole field are reversed at once, converted with ``conv``,
and the two digits of each byte swapped back. A target base of -10 gives the
signed two's-complement value, exact at both ends of the 64-bit range.
Everything stays a JVM expression inside whole-stage codegen.

``*_at`` functions read a field out of a binary column at a fixed or computed
offset. ``*_hex`` functions compare single bytes by their digits in the hex
string of the whole column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depthfeed.functions.layouts import ENUMS

# Trailing Unicode white space, the way text fields are trimmed.
_TRAILING_WHITE_SPACE = r"\p{IsWhite_Space}+\z"

_INT_MAX = 2**31 - 1


def _offset(offset: int | Column, k: int) -> Column:
    """1-based Spark position of byte k of a field at a 0-based offset."""
    if isinstance(offset, Column):
        return offset + F.lit(k + 1)
    return F.lit(offset + k + 1)


def _little_endian(b: Column) -> Column:
    """The bytes, at most 8, as a BIGINT; 8 bytes are signed.

    The reversed digits have the bytes in the right order, but the two digits of each byte swapped.
    """
    swapped = F.conv(F.reverse(F.hex(b)), 16, -10).cast("bigint")
    digits = F.lit(0x0F0F0F0F0F0F0F0F)
    return F.shiftleft(swapped.bitwiseAND(digits), 4).bitwiseOR(F.shiftrightunsigned(swapped, 4).bitwiseAND(digits))


def uint_at(b: Column, offset: int | Column, width: int) -> Column:
    """Unsigned little-endian integer of `width` bytes, fewer than 8, as BIGINT."""
    return _little_endian(b.substr(_offset(offset, 0), F.lit(width)))


def u16_at(b: Column, offset: int | Column) -> Column:
    return uint_at(b, offset, 2).cast("int")


def u32_at(b: Column, offset: int | Column) -> Column:
    return uint_at(b, offset, 4)


def i64_at(b: Column, offset: int | Column) -> Column:
    """Signed little-endian 64-bit integer as BIGINT."""
    return _little_endian(b.substr(_offset(offset, 0), F.lit(8)))


def u8_at(b: Column, offset: int | Column) -> Column:
    return F.conv(F.hex(b.substr(_offset(offset, 0), F.lit(1))), 16, 10).cast("smallint")


def safe_int(c: Column) -> Column:
    """Clamp a BIGINT into INT range before a cast that must not raise."""
    return F.least(F.greatest(c, F.lit(0)), F.lit(_INT_MAX)).cast("int")


def price_at(b: Column, offset: int) -> Column:
    """Fixed-point price: a signed 64-bit integer divided by 10,000."""
    return i64_at(b, offset).cast("double") / F.lit(10000.0)


def byte_hex(h: Column, offset: int) -> Column:
    """The two upper-case hex digits of one byte."""
    return F.substring(h, 2 * offset + 1, 2)


def enum_hex(h: Column, offset: int, enum: str) -> Column:
    """Label of the byte at `offset` in the named enumeration, or its default."""
    labels, default = ENUMS[enum]
    digits = byte_hex(h, offset)
    expr = None
    for value, label in labels.items():
        cond = digits == F.lit(f"{value:02X}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def text_at(b: Column, offset: int, width: int) -> Column:
    """Text field: '' when not valid UTF-8, trailing Unicode white space trimmed.

    Leading spaces and NUL bytes are kept.
    """
    return trimmed_text(F.substring(b, offset + 1, width))


def trimmed_text(b: Column) -> Column:
    """Bytes read as ``text_at`` reads a text field."""
    return F.coalesce(F.regexp_replace(F.try_validate_utf8(b.cast("string")), _TRAILING_WHITE_SPACE, ""), F.lit(""))
