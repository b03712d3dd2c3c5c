"""Column expressions shared by all jobs. Everything here is a native Spark expression."""

from creditlens.functions.parse import (
    clean_userid, finite_double, lenient_double, lenient_long, lookup_id, month_of,
    parse_report_date, strict_int,
)
from creditlens.functions.metrics import (
    pct, round_half_even, segment_of, sum_or_zero,
)
