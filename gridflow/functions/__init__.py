"""Column expressions shared by every job (pure `Column -> Column` helpers)."""

from gridflow.functions.columns import (
    HOUR_LABEL_FORMAT,
    cursor_doc,
    cursor_from_doc,
    hour_in_range,
    hour_label,
    int_range_ok,
    landing_path,
    parse_hour_label,
    utc_date,
    value_to_int,
)
