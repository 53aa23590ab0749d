"""DataFrame-to-DataFrame operators."""

from tessera.operators.aggregates import (
    MergeableAggregate,
    hit_rate,
    mergeable_average,
    reduce_values,
    register_average_finish,
    sum_by_key,
    sum_values,
)
from tessera.operators.lines import count_matching_lines, line_profile, matching_line_length
from tessera.operators.messages import (
    decode_messages,
    distinct_records,
    hourly_records,
    latest_per_key,
    live_keys,
    missing_offsets,
    partition_offsets,
    versions_per_key,
)
from tessera.operators.neighbours import with_next
from tessera.operators.people import (
    clean_people_json,
    parse_delimited_fields,
    parse_name_age_lines,
    parse_people_csv_lines,
    parse_people_json,
)
from tessera.operators.schemas import (
    conform,
    generate_range,
    infer_json_schema,
    keyed_records,
    parse_json_strings,
    rename_columns,
)
from tessera.operators.sessions import gap_sessions, session_updates
from tessera.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tessera.operators.udf import filter_values, flat_map_rows, java_space_split, map_values
from tessera.operators.words import (
    explode_tokens,
    sort_splitting_ties,
    split_to_array,
    token_totals,
    top_words,
    word_count,
)

__all__ = [
    "MergeableAggregate",
    "approx_distinct",
    "approx_quantiles",
    "clean_people_json",
    "conform",
    "count_matching_lines",
    "decode_messages",
    "distinct_records",
    "explode_tokens",
    "filter_values",
    "flat_map_rows",
    "gap_sessions",
    "generate_range",
    "heavy_hitters",
    "hit_rate",
    "hourly_records",
    "infer_json_schema",
    "keyed_records",
    "java_space_split",
    "latest_per_key",
    "line_profile",
    "live_keys",
    "map_values",
    "matching_line_length",
    "mergeable_average",
    "missing_offsets",
    "parse_delimited_fields",
    "parse_json_strings",
    "parse_name_age_lines",
    "parse_people_csv_lines",
    "parse_people_json",
    "partition_offsets",
    "reduce_values",
    "register_average_finish",
    "rename_columns",
    "session_updates",
    "sort_splitting_ties",
    "split_to_array",
    "sum_values",
    "token_totals",
    "top_words",
    "versions_per_key",
    "with_next",
    "word_count",
]
