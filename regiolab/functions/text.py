"""Text helpers: white-space trimming, integer checks and cp1251 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def unicode_trim(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def _strict_cast(text: Column, type_name: str) -> Column:
    return F.when(
        text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name)
    )


def strict_integer(text: Column) -> Column:
    """``INT`` of sign-and-digits text, else ``NULL``."""
    return _strict_cast(text, "int")


def strict_bigint(text: Column) -> Column:
    """``BIGINT`` of sign-and-digits text, else ``NULL``."""
    return _strict_cast(text, "bigint")


def decimal_number(text: Column) -> Column:
    """Double of a plain decimal number (``1944``, ``-2301.691``), else ``NULL``.

    Placeholders such as ``-`` or ``н.д.`` are not numbers.
    """
    return F.when(
        text.rlike(r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"),
        F.trim(text).try_cast("double"),
    )


def _cp1251_upper_half() -> tuple[str, str]:
    """Characters of bytes 0x80..0xFF as Latin-1 and as Windows-1251.

    Byte 0x98 is unassigned in Windows-1251 and is left as is.
    """
    raw = bytes(b for b in range(0x80, 0x100) if b != 0x98)
    return raw.decode("latin-1"), raw.decode("cp1251")


def decode_cp1251(binary: Column) -> Column:
    """Decode Windows-1251 bytes without a session-wide charset flag.

    The bytes are read as Latin-1, which maps each byte to one character,
    and the upper half is then translated to the Windows-1251 letters.
    """
    latin, cyrillic = _cp1251_upper_half()
    return F.translate(F.decode(binary, "ISO-8859-1"), latin, cyrillic)


def last_url_segment(url: Column) -> Column:
    """The part of a URL after its last ``/``."""
    return F.substring_index(url, "/", -1)
