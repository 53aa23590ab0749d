"""Column expressions used across the jobs."""

from tessera.functions.binary import byte_length, decode_utf8, epoch_millis, hashed_unit_coordinate, uniform_draw
from tessera.functions.json import PERSON_JSON_SCHEMA, json_integral, json_string, parse_person, person_columns
from tessera.functions.text import (
    bracketed_pair,
    contains_text,
    is_blank,
    key_value_label,
    name_label,
    parse_int,
    text_or_null_word,
    tokens,
    tokens_without_empty,
    trim_control,
    utf16_length,
)

__all__ = [
    "PERSON_JSON_SCHEMA",
    "bracketed_pair",
    "byte_length",
    "contains_text",
    "decode_utf8",
    "epoch_millis",
    "hashed_unit_coordinate",
    "is_blank",
    "json_integral",
    "json_string",
    "key_value_label",
    "name_label",
    "parse_int",
    "parse_person",
    "person_columns",
    "text_or_null_word",
    "tokens",
    "tokens_without_empty",
    "trim_control",
    "uniform_draw",
    "utf16_length",
]
