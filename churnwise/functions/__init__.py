"""Column expressions shared by the operators.

Every helper returns a native Spark ``Column``, so the expressions stay
inside whole-stage code generation and never cross into Python.
"""

from churnwise.functions.columns import (
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_WEEK,
    hash_bucket,
    hours_from_ms,
    is_anonymous,
    is_cancellation,
    is_play,
    iso_week,
    iso_year,
    os_of_agent,
    round_hours,
    signed_in,
    state_of_location,
    strip_ws,
    utc_date,
    utc_timestamp,
)
