"""Scalar column expressions.

All are built from Spark's native functions so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link formats of the video platform.
WATCH_URL_PREFIX = "https://www.youtube.com/watch?v="
THUMBNAIL_PREFIX = "https://img.youtube.com/vi/"
THUMBNAIL_SUFFIX = "/hqdefault.jpg"

# The business day is the date in Japan Standard Time, a fixed UTC+9 offset.
JST_OFFSET_SECONDS = 9 * 3600

# Unicode white space as Python's str.split sees it: Java's \s with the
# UNICODE_CHARACTER_CLASS flag plus the information separators U+001C..U+001F.
UNICODE_SPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def watch_url(video_id: str | Column) -> Column:
    """Watch page of a video."""
    return F.concat(F.lit(WATCH_URL_PREFIX), col_(video_id))


def thumbnail_url(video_id: str | Column) -> Column:
    """High-quality thumbnail of a video; NULL for a NULL or empty id."""
    vid = col_(video_id)
    return F.when(vid.isNull() | (vid == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(THUMBNAIL_PREFIX), vid, F.lit(THUMBNAIL_SUFFIX)))


def parse_yyyymmdd(text: str | Column) -> Column:
    """``YYYYMMDD`` text to a date; NULL unless exactly 8 digits of a real day.

    A plain string-to-date cast of ``YYYY-MM-DD`` is far cheaper per row than
    a pattern formatter, and ``try_cast`` rejects impossible days.
    """
    t = col_(text)
    iso = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2))
    return F.when(t.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))


def jst_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant in Japan (UTC+9).

    Uses epoch arithmetic, so the result does not depend on the session zone.
    """
    days = F.floor((F.unix_seconds(col_(ts)) + F.lit(JST_OFFSET_SECONDS)) / F.lit(86400))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def decimal_to_long(text: str | Column) -> Column:
    """Trimmed text read as a decimal number, truncated toward zero; else NULL.

    ``'123.0'`` gives 123, ``'-5.9'`` gives -5, ``'abc'``, ``'1,234'`` and ``''`` give NULL.
    """
    t = F.trim(col_(text))
    number = t.try_cast("decimal(38,6)")
    # Casts round, so the fraction is cut from the text; an exponent leaves none to cut.
    whole = F.regexp_replace(t, r"\.[0-9]*$", "")
    cut = F.when(whole.rlike("[eE]"), number).when(whole.rlike("[0-9]"), whole.try_cast("decimal(38,0)")).otherwise(F.lit(0))
    return F.when(number.isNotNull(), cut.try_cast("bigint"))


def whole_number(text: str | Column) -> Column:
    """Text of decimal digits only (a whole, non-negative number) as a long; else NULL."""
    t = col_(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def is_json_object(text: str | Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it."""
    # A parser stops at the end of a value.  So a mark is put behind the text, its own hash, which the text can't hold by
    # chance.  Only if the text is one whole value is the mark the second of two.
    mark = F.xxhash64(col_(text)).cast("string")
    marked = F.concat(F.lit("["), col_(text), F.lit(',"'), mark, F.lit('"]'))
    alone = (F.json_array_length(marked) == 2) & (F.get_json_object(marked, "$[1]") == mark)
    return F.coalesce(alone & F.json_object_keys(col_(text)).isNotNull(), F.lit(False))


def json_array_size(text: str | Column, field: str) -> Column:
    """Elements of the array ``field`` of a JSON object; NULL when it is missing or no array."""
    value = F.try_variant_get(F.try_parse_json(col_(text)), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.json_array_length(F.get_json_object(col_(text), f"$.{field}")))


def half_even(value: str | Column, digits: int = 0) -> Column:
    """Round a double half to even on its computed value (as pandas does)."""
    scale = float(10 ** digits)
    v = col_(value)
    if digits == 0:
        return F.rint(v)
    return F.rint(v * F.lit(scale)) / F.lit(scale)
