"""Column expressions used by the reports."""

from cartlens.functions.labels import (
    bucket_label_position,
    daypart_label,
    hour_label,
    reorder_label,
    size_bucket,
    size_bucket_position,
    weekday_name,
    weekend_label,
)
from cartlens.functions.numeric import is_missing, log_strength, ratio, round_half_even

__all__ = [
    "bucket_label_position",
    "daypart_label",
    "hour_label",
    "is_missing",
    "log_strength",
    "ratio",
    "reorder_label",
    "round_half_even",
    "size_bucket",
    "size_bucket_position",
    "weekday_name",
    "weekend_label",
]
