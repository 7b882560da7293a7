"""Column expressions used by the reports; all run inside the JVM."""
from auditlens.functions.text import (
    contains_ignoring_ascii_case,
    decode_utf8,
    full_name,
    is_well_formed_utf8,
    statement_digest,
)
from auditlens.functions.time import (
    ReportDays,
    elapsed_millis,
    elapsed_seconds,
    format_timestamp,
    halved_count,
    micros_to_seconds,
    millis_to_rounded_seconds,
    report_day,
    select_report_days,
)

__all__ = [
    "ReportDays",
    "contains_ignoring_ascii_case",
    "decode_utf8",
    "elapsed_millis",
    "elapsed_seconds",
    "format_timestamp",
    "full_name",
    "halved_count",
    "is_well_formed_utf8",
    "micros_to_seconds",
    "millis_to_rounded_seconds",
    "report_day",
    "select_report_days",
    "statement_digest",
]
