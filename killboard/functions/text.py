"""Text forms of values used in reports, exports and synthetic ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(column: str | Column) -> Column:
    """A double as the shortest decimal that reads back to it, never with an exponent.

    Spark's string cast already prints the shortest round-trip digits and a
    fractional part (``2.0``) but switches to E-notation below 1e-3 and from
    1e7.  Those values keep the same digits with the decimal point moved by
    the exponent, so the text stays exact however small or large the value.
    """
    col = F.col(column) if isinstance(column, str) else column
    plain = col.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(plain, pattern, 1)
    digits = F.concat(F.regexp_extract(plain, pattern, 2), F.regexp_extract(plain, pattern, 3))
    digits = F.regexp_replace(digits, "(?<=.)0+$", "")
    exp = F.regexp_extract(plain, pattern, 4).try_cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp - n + 1), F.lit(".0"))
    split = F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."),
                     F.substr(digits, exp + 2))
    shifted = F.when(exp < 0, small).when(n - 1 <= exp, whole).otherwise(split)
    return F.when(plain.contains("E"), shifted).otherwise(plain)


def uuid_v4_from_hex(hex32: Column) -> Column:
    """Shape 32 hex digits as a lower-case UUID v4.

    The version digit is forced to 4 and the variant digit is mapped into
    8, 9, a or b, keeping 122 of the 128 bits.
    """
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(hex32, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.concat(F.lit("4"), F.substring(hex32, 14, 3)),
        F.concat(variant, F.substring(hex32, 18, 3)),
        F.substring(hex32, 21, 12),
    )


def keyed_uuid_v4(key: Column, *parts: Column) -> Column:
    """A UUID v4 derived from SHA-256 of a secret key and the given parts.

    The same key and parts always give the same id; different keys give
    unrelated ids.  Distinct inputs collide with probability about
    n^2 / 2^123 for n distinct inputs.
    """
    material = F.concat_ws("\u0001", key, *[p.cast("string") for p in parts])
    return uuid_v4_from_hex(F.substring(F.sha2(material, 256), 1, 32))
