"""Date and time expressions. Timestamps are UTC TIMESTAMP_NTZ; the session time zone is ignored."""

import re

from rollbook.functions.text import comma_join, matches, quote_literal

# yyyy-MM-dd, excluding year 0000, which doesn't exist in the calendar.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_FIELDS = ("yyyy", "MM", "dd")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date. Return null for other formats and invalid dates."""
    return f"if({matches(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_date(text: str, date_format: str) -> str:
    """Parse a date in a format such as dd/MM/yyyy. Return null unless the whole string is valid.

    The format must contain ``yyyy``, ``MM`` and ``dd`` once each. Other characters match literally.
    """
    if sorted(re.findall("y+|M+|d+", date_format)) != sorted(_DATE_FIELDS):
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each: {date_format}"
        )
    pattern = "".join(
        "[0-9]" if char in "yMd" else re.escape(char) for char in date_format
    )
    parts = (
        f"substring({text}, {date_format.index(f) + 1}, {len(f)})" for f in _DATE_FIELDS
    )
    iso_string = f"concat_ws('-', {comma_join(parts)})"
    return f"if({matches(text, pattern)}, {parse_iso_date(iso_string)}, NULL)"


def epoch_micros(timestamp: str) -> str:
    """Convert to epoch microseconds, avoiding ``timestampdiff`` as it uses the session time zone."""
    return f"(({timestamp} - {_EPOCH}) DIV INTERVAL 1 MICROSECOND)"


def format_timestamp(timestamp: str, zone: str) -> str:
    """Format a timestamp as dd MMM yyyy HH:mm:ss in the time zone ``zone``.

    The date and time are formatted separately: ``date_format`` would convert the full value through
    the session time zone and shift times that fall in its daylight-saving gap.
    """
    shifted_ts = f"from_utc_timestamp(timestamp_micros({epoch_micros(timestamp)}), {quote_literal(zone)})"
    local_ts = f"timestampadd(MICROSECOND, unix_micros({shifted_ts}), {_EPOCH})"
    date_part = f"date_format(CAST({local_ts} AS DATE), 'dd MMM yyyy')"
    time_part = f"left(substring_index(CAST({local_ts} AS STRING), ' ', -1), 8)"
    return f"concat({date_part}, ' ', {time_part})"
