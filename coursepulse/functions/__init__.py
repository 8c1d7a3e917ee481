"""Column expressions shared by the feature, preprocessing and metric jobs."""

from coursepulse.functions.columns import (
    COURSE,
    ENROLMENT,
    effective_deadline,
    encode_label,
    failed_flag,
    safe_divide,
)

__all__ = [
    "COURSE",
    "ENROLMENT",
    "effective_deadline",
    "encode_label",
    "failed_flag",
    "safe_divide",
]
