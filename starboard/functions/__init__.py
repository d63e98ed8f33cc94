"""Column expressions: JVM-side, codegen-friendly building blocks."""

from starboard.functions.text import (
    accepted_time,
    decode_body,
    first_field,
    hour_bucket,
    hour_label,
    split_fields,
    stars_label,
)

__all__ = [
    "accepted_time",
    "decode_body",
    "first_field",
    "hour_bucket",
    "hour_label",
    "split_fields",
    "stars_label",
]
