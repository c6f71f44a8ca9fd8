"""Native column expressions for the activity log.

All times in the log are epoch milliseconds in UTC. Calendar parts are
derived from the UTC day number rather than from a timestamp, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.schema import CANCEL_PAGE

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_WEEK = 7 * MS_PER_DAY

# White space as Python's str.split() and str.strip() understand it.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
# Characters that are not letters, digits (of any script) or '_'.
_NON_WORD = r"[^\p{L}\p{N}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_in(user_id: str | Column = "user_id") -> Column:
    """True for events of a signed-in user: the id is neither NULL nor ''."""
    u = _col(user_id)
    return u.isNotNull() & (u != "")


def is_anonymous(user_id: str | Column = "user_id") -> Column:
    """True for anonymous events: the id is NULL or ''."""
    u = _col(user_id)
    return u.isNull() | (u == "")


def is_play(artist: str | Column = "artist") -> Column:
    """A play is an event with an artist that is neither NULL nor ''."""
    a = _col(artist)
    return a.isNotNull() & (a != "")


def is_cancellation(page: str | Column = "page") -> Column:
    """The page that marks a user as churned."""
    return _col(page) == F.lit(CANCEL_PAGE)


def os_of_agent(agent: str | Column = "user_agent") -> Column:
    """Operating system of a client agent.

    The second white-space separated token of the agent with every
    character other than letters, digits and '_' removed. NULL when the
    agent is NULL or has fewer than two tokens. One anchored match reads
    only the first two tokens, however long the agent is.
    """
    ws, token = _WS, f"[^{_WS[1:-1]}]"
    # The anchored pattern matches at most once; no match leaves an empty array.
    matches = F.regexp_extract_all(_col(agent), F.lit(f"^{ws}*+{token}++{ws}++({token}++)"), 1)
    return F.regexp_replace(F.get(matches, 0), _NON_WORD, "")


# The same white space as literal characters, for trimming without a regex.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(text: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(_col(text), F.lit(WHITE_SPACE))


def state_of_location(location: str | Column = "location") -> Column:
    """State of a location: text after the last comma, before the first hyphen.

    ``'Aa-Bb, NY-NJ-PA'`` gives ``'NY'``; a location without a comma is
    taken whole; NULL stays NULL.
    """
    after_comma = F.substring_index(_col(location), ",", -1)
    before_hyphen = F.substring_index(after_comma, "-", 1)
    return strip_ws(before_hyphen)


def utc_date(ts_ms: str | Column = "ts_ms") -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    day_number = F.floor(_col(ts_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day_number)


def utc_timestamp(ts_ms: str | Column = "ts_ms") -> Column:
    """Epoch milliseconds as a timestamp (an instant, shown in the session zone)."""
    return F.timestamp_millis(_col(ts_ms))


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week of a date as two digits, '01' to '53'."""
    return F.lpad(F.weekofyear(date).cast("string"), 2, "0")


def hours_from_ms(ms: str | Column) -> Column:
    """Milliseconds as hours, passed through single precision.

    Durations are kept as 32-bit floats before widening back to double,
    which fixes the digits that later rounding sees.
    """
    return (_col(ms).cast("double") / F.lit(float(MS_PER_HOUR))).cast("float").cast("double")


def round_hours(ms: str | Column) -> Column:
    """Hours of a millisecond duration, rounded half-up to two places."""
    return F.round(hours_from_ms(ms), 2)


def hash_bucket(user_id: str | Column, seed: int | str = 41, buckets: int = 10_000) -> Column:
    """Repeatable bucket of an id: md5 of ``'<seed>:<id>'``, first 8 hex digits, mod buckets."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(user_id)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(buckets)).cast("int")
