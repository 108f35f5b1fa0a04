"""Fields of an access-log line in Common Log Format.

    ip - user [dd/MMM/yyyy:HH:mm:ss zone] "METHOD path protocol" status bytes

Parsing never fails: a field that cannot be read is NULL. The hour is taken from the text as
written, so a zone offset never moves it, and status and bytes are the last two white-space
separated tokens, so a status-like number inside the path does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def client_ip(line: Column | str = "line") -> Column:
    """Text before the first space; NULL when that text is empty."""
    ip = F.substring_index(_c(line), " ", 1)
    return F.when(ip != "", ip)


# Patterns over the line, each anchored at its start and written with possessive quantifiers,
# so a match costs one pass over the line however long its request path is. Status and bytes
# are read from the reversed line, where the last two tokens come first.
_DATE = r"^[^\[]*+\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4})"
_HOUR = r"^[^\[]*+\[[^:]*+:([+-]?[0-9]++):"
_REV_LAST = r"^\s*+([0-9]++[+-]?|-)\s++\S"
_REV_SECOND = r"^\s*+\S++\s++([0-9]++[+-]?)(?:\s|$)"
_TIME = r"^[^\[]*+\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):([0-9]{2}):([0-9]{2})"

# The log fields parse_lines can add.
FIELDS = ("ip", "log_date", "hour", "status", "bytes")


def log_date(line: Column | str = "line") -> Column:
    """The dd/MMM/yyyy date that opens the first bracket (English month abbreviations)."""
    text = F.regexp_extract(_c(line), _DATE, 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "dd/MMM/yyyy")


def log_hour(line: Column | str = "line") -> Column:
    """The integer between the first and second ':' after the first '['; NULL unless 0 to 23."""
    hour = F.nullif(F.regexp_extract(_c(line), _HOUR, 1), F.lit("")).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def status_code(line: Column | str = "line") -> Column:
    """The second-to-last white-space separated token as an integer; NULL when the line has
    fewer than two tokens or that token is not an integer."""
    token = F.reverse(F.regexp_extract(F.reverse(_c(line)), _REV_SECOND, 1))
    return F.nullif(token, F.lit("")).try_cast("int")


def bytes_sent(line: Column | str = "line") -> Column:
    """The last token as an integer, 0 for '-'; NULL with fewer than two tokens or when the
    token is neither."""
    token = F.reverse(F.regexp_extract(F.reverse(_c(line)), _REV_LAST, 1))
    return F.when(token == "-", F.lit(0).cast("bigint")).otherwise(F.nullif(token, F.lit("")).try_cast("bigint"))


_PARSERS = {"ip": client_ip, "log_date": log_date, "hour": log_hour, "status": status_code, "bytes": bytes_sent}


def parse_lines(lines: DataFrame, line_col: str = "line", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Add the requested fields (ip, log_date, hour, status, bytes) to raw log lines; anything
    that does not parse is NULL and no line fails."""
    return lines.withColumns({f: _PARSERS[f](line_col) for f in fields})


def log_seconds(line: Column | str = "line") -> Column:
    """Seconds since 1970-01-01 00:00:00 of the time written in the bracket, as written (the
    zone offset is ignored, like the hour); NULL unless date and time are valid."""
    c = _c(line)
    h, m, s = (F.regexp_extract(c, _TIME, i).try_cast("int") for i in (1, 2, 3))
    ok = h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    day = F.unix_date(log_date(c)).cast("bigint")
    return F.when(ok, day * 86400 + h * 3600 + m * 60 + s)
