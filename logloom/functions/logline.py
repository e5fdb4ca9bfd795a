"""Grammar of one access-log line and the checks ingest applies to it.

A well-formed line is::

    IP - - [TIME OFFSET] "METHOD PAGE PROTO" STATUS BYTES "REFERER" "AGENT"

IP holds digits, dots and colons; METHOD word characters; BYTES digits;
REFERER and AGENT are non-empty and contain no quotes.  PAGE keeps its query
string and may contain spaces.  A line is *parsed* when it matches as a
whole, its TIME is a real ``dd/Mon/yyyy:HH:mm:ss`` and its IP is four decimal
octets 0-255.  The logged OFFSET is ignored: TIME is read as a UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import blank_to_dash, strip

# Field layout of the combined log format, captured in order:
# 1 ip, 2 time, 3 offset, 4 method, 5 page, 6 protocol, 7 status, 8 bytes,
# 9 referer, 10 agent.
_FIELDS = (
    r'([0-9.:]+) - - \[(\S+) ([^"]+)\] "(\w+) ([^"]+) (HTTP/[0-9.]+)" '
    r'([0-9]+) ([0-9]+) "([^"]+)" "([^"]+)"'
)
# The whole line must match (\z: no trailing text, not even a line break).
LINE_PATTERN = "^" + _FIELDS + r"\z"
# The looser form: only the beginning of the line must match.
LINE_PREFIX_PATTERN = "^" + _FIELDS

GROUP = {
    "ip": 1, "time": 2, "offset": 3, "method": 4, "page": 5, "protocol": 6,
    "status": 7, "bytes": 8, "referer": 9, "agent": 10,
}

_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def field(line: Column, name: str, pattern: str = LINE_PATTERN) -> Column:
    """One captured field (empty where the line does not match)."""
    return F.regexp_extract(line, pattern, GROUP[name])


# Separator of the rejoined fields: a quote followed by a tab.  No field can
# contain it (only TIME may hold a quote, and TIME holds no whitespace), so
# splitting on it recovers the ten fields exactly.
_SEP = '"\t'
# One pass: a well-formed line is rewritten to its ten fields joined by _SEP;
# any other non-empty line is rewritten to bare separators, so its first
# field comes out empty (a real IP field never is).
_REWRITE_PATTERN = "^(?:" + _FIELDS + r"\z|(?s).+)"
_REWRITE = _SEP.join(f"${i}" for i in range(1, 11))


def split_fields(line: Column) -> Column:
    """The ten fields of a line joined by a separator, from one regex pass.

    Read single fields with :func:`part`; :func:`matched` tells whether the
    line was well-formed (otherwise every field is empty).
    """
    return F.regexp_replace(line, _REWRITE_PATTERN, _REWRITE)


def field_array(joined: Column) -> Column:
    """All fields of :func:`split_fields` output as an array (one split per line)."""
    return F.split(joined, _SEP, -1)


def element(fields: Column, name: str) -> Column:
    """One field of :func:`field_array` output."""
    return F.get(fields, GROUP[name] - 1)


def matched(joined: Column) -> Column:
    """Whether :func:`split_fields` found a well-formed line (its IP field is never empty)."""
    return part(joined, "ip") != ""


def part(joined: Column, name: str) -> Column:
    """One field of :func:`split_fields` output (a literal, not regex, split)."""
    return F.split_part(joined, F.lit(_SEP), F.lit(GROUP[name]))


def wall_clock_seconds(time_text: Column) -> Column:
    """Epoch seconds of a ``dd/Mon/yyyy:HH:mm:ss`` text read as UTC; null if not a real time.

    The explicit ``+0000`` makes the result independent of the session time
    zone, and try_to_timestamp keeps impossible dates from failing the job
    under ANSI mode.
    """
    parsed = F.try_to_timestamp(F.concat(time_text, F.lit(" +0000")), F.lit(_TIME_FORMAT))
    return F.unix_seconds(parsed)


def ipv4_number(ip: Column) -> Column:
    """The address as an unsigned 32-bit number, or null unless four decimal octets 0-255."""
    # The IP field holds only digits, dots and colons, so an octet without a
    # colon that casts to a number is a run of digits.
    octets = F.split(ip, r"\.", -1)
    o = [F.get(octets, i).try_cast("bigint") for i in range(4)]
    valid = (F.size(octets) == 4) & ~ip.contains(":")
    for x in o:
        valid = valid & F.coalesce(x <= 255, F.lit(False))
    number = F.shiftleft(o[0], 24) + F.shiftleft(o[1], 16) + F.shiftleft(o[2], 8) + o[3]
    return F.when(valid, number)


def typed_columns(text: dict[str, Column]) -> dict[str, Column]:
    """Typed request fields from the text fields (meaningful only where the line matched)."""
    return {
        "ip": text["ip"],
        "ts": wall_clock_seconds(text["time"]),
        "method": text["method"],
        "page": strip(text["page"]),
        "status_text": text["status"],
        "status": text["status"].try_cast("int"),
        "bytes": text["bytes"].try_cast("bigint"),
        "referer": blank_to_dash(text["referer"]),
        "user_agent": text["agent"],
    }


def reject_reason(matched: Column, ts: Column, ip_number: Column) -> Column:
    """'malformed', 'bad_time', 'bad_ip', or null for a line ingest can use."""
    return (
        F.when(~matched, F.lit("malformed"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(ip_number.isNull(), F.lit("bad_ip"))
    )
