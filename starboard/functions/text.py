"""Scalar functions over wire lines: decoding, splitting, times and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and run on every executor without Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_400_YEARS = 12_622_780_800_000

# The wire format separates fields with a tab and has no quoting.
FIELD_SEPARATOR = "\t"

# A time field is accepted only when it is ASCII digits with an optional sign.
# ``\z`` anchors at the very end: ``$`` would also match before a final line
# terminator and accept a field such as "12\n".
TIME_PATTERN = r"^[+-]?[0-9]+\z"

# Dashboard hour label: month, day and hour, no year.
HOUR_LABEL_FORMAT = "MM-dd HH:mm:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_body(body) -> Column:
    """Bytes to text as UTF-8; each maximal ill-formed sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(body).cast("string"))


def split_fields(line) -> Column:
    """Split a wire line on tabs after removing every trailing tab.

    Empty middle fields stay as ''; an empty line gives one empty field.  This
    matches a JVM ``String.split`` on tab, which drops trailing empty fields.
    Quotes and backslashes have no meaning.
    """
    return F.split(F.rtrim(_col(line), F.lit(FIELD_SEPARATOR)), FIELD_SEPARATOR, -1)


def first_field(line) -> Column:
    """The text before the first tab, or the whole line when it has none."""
    return F.substring_index(_col(line), FIELD_SEPARATOR, 1)


def accepted_time(field) -> Column:
    """The field as a BIGINT when it is a signed run of ASCII digits that fits
    in 64 bits, else NULL.  ``try_cast`` alone would accept surrounding spaces."""
    field = _col(field)
    return F.when(field.rlike(TIME_PATTERN), field.try_cast("bigint"))


def hour_bucket(ts_ms) -> Column:
    """Epoch ms truncated toward zero to a whole hour, so -1 falls in hour 0.

    Spark's ``%`` keeps the sign of the dividend, so subtracting the remainder
    truncates toward zero and can never overflow.
    """
    ts_ms = _col(ts_ms).cast("bigint")
    return ts_ms - ts_ms % F.lit(MS_PER_HOUR)


def hour_label(timestamp_hour, time_zone: str = "UTC") -> Column:
    """Format an epoch-ms hour bucket as 'MM-dd HH:mm:00' in ``time_zone``.

    The instant goes to a zone-free wall clock first, so the label does not
    depend on the session time zone.
    """
    # The label has no year and the calendar repeats every 400 years, so times
    # that a timestamp can't hold are moved into its range by whole cycles.
    ms = _col(timestamp_hour)
    held = ms.between(F.lit(-9_000_000_000_000_000), F.lit(9_000_000_000_000_000))
    ms = F.when(held, ms).otherwise(F.pmod(ms, F.lit(MS_PER_400_YEARS)))
    local = F.timestamp_millis(ms).cast("timestamp_ntz")
    wall = F.convert_timezone(F.current_timezone(), F.lit(time_zone), local)
    return F.date_format(wall, HOUR_LABEL_FORMAT)


def stars_label(stars) -> Column:
    """Numeric stars as the text the analytics counts, through a double.

    Whole numbers read '5.0' and halves '4.5'; NULL stays NULL.
    """
    return _col(stars).cast("double").cast("string")


def star_text(n: int) -> str:
    """The star text counted for ``n`` stars: '1.0' .. '5.0'."""
    return f"{n}.0"
