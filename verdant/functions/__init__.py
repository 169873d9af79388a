"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from verdant.functions.expressions import (
    calendar_date,
    coerce_integral,
    coerce_number,
    coerce_timestamp,
    date_parts,
    json_text,
    key_present,
    label_to_id,
    ntz_literal,
    plant_label,
    scientific_name_of,
    second_floor,
    text_of,
)

__all__ = [
    "calendar_date",
    "coerce_integral",
    "coerce_number",
    "coerce_timestamp",
    "date_parts",
    "json_text",
    "key_present",
    "label_to_id",
    "ntz_literal",
    "plant_label",
    "scientific_name_of",
    "second_floor",
    "text_of",
]
