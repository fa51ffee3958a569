"""Text rules shared by the jobs: paths, sentinels, clock text, emails, rep ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the true end of a value; $ would also match before a final line break.

# Clock-time text accepted as a time of issue: h:mm, optional seconds after
# spaces, optional spaces, then an a.m./p.m. marker with optional '.' or ','.
CLOCK_TIME_PATTERN = r"(?i)^\d{1,2}:\d{1,2}( +\d{2})? *[ap][.,]?m[.,]?\z"
# Trailing a.m./p.m. marker, with the spaces before it.
CLOCK_MARKER_PATTERN = r"(?i) *([ap])[.,]?m[.,]?\z"
# Leading h:mm of a time of issue, and its trailing marker as written.
CLOCK_PREFIX_PATTERN = r"^\d{1,2}:\d{2}"
CLOCK_SUFFIX_PATTERN = r"(?i)[ap][.,]?m[.,]?\z"
# Location as 'ST 12345 (lat, lon)' on one line.
STATE_ZIP_COORDS_PATTERN = r"^[A-Z]{2} [0-9]{5} [(]-?[0-9]+[.][0-9]+, -?[0-9]+[.][0-9]+[)]\z"
# A complete path starts with a drive letter and a colon.
DRIVE_ROOT_PATTERN = r"^[A-Z]:"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def anchored(regex: str) -> str:
    """A regular expression whose ``$`` means the true end of a value, not the place before a final line break."""
    part = r"\\.|\[(?:\\.|[^\]\\])*\]|\$"  # an escaped character, a set, or the anchor
    return re.sub(part, lambda m: r"\z" if m[0] == "$" else m[0], regex, flags=re.S)


def is_sentinel(value: Column | str) -> Column:
    """'None' in any letter case, the empty string, or only white space."""
    v = _c(value)
    return (F.lower(v) == F.lit("none")) | v.rlike(r"^\s*\z")


def nullify(value: Column | str) -> Column:
    """NULL for sentinel values, the value unchanged otherwise."""
    v = _c(value)
    return F.when(is_sentinel(v), F.lit(None).cast("string")).otherwise(v)


def flatten_line_breaks(value: Column | str) -> Column:
    """Each CR LF, LF or CR becomes one space."""
    return F.regexp_replace(_c(value), r"\r\n|\n|\r", " ")


def collapse_spaces(value: Column | str) -> Column:
    """Runs of two or more spaces become one space."""
    return F.regexp_replace(_c(value), " {2,}", " ")


def normalize_clock(value: Column | str) -> Column:
    """'h:mm[ ss] AM|PM' for clock-time text, NULL for anything else."""
    v = _c(value)
    letter = F.upper(F.regexp_extract(v, CLOCK_MARKER_PATTERN, 1))
    stem = F.regexp_replace(v, CLOCK_MARKER_PATTERN, "")
    fixed = F.concat(F.regexp_replace(stem, " +", " "), F.lit(" "), letter, F.lit("M"))
    return F.when(v.rlike(CLOCK_TIME_PATTERN), fixed).otherwise(F.lit(None).cast("string"))


def dir_of(path: Column | str) -> Column:
    """The part of a '/'-separated path before its last '/'; a path without '/' is its own directory."""
    p = _c(path)
    last = F.substring_index(p, "/", -1)
    return F.when(F.instr(p, "/") > 0, F.substr(p, F.lit(1), F.length(p) - F.length(last) - 1)).otherwise(p)


def domain_part(email: Column | str) -> Column:
    """Text of an email from its first '@' to the end; '' without '@'; NULL stays NULL."""
    e = _c(email)
    pos = F.instr(e, "@")
    return (
        F.when(e.isNull(), F.lit(None).cast("string"))
        .when(pos > 0, F.substr(e, pos, F.length(e)))
        .otherwise(F.lit(""))
    )


def short_rep_id(repid: Column | str) -> Column:
    """First character followed by the last four characters of a rep id."""
    r = _c(repid)
    return F.concat(F.left(r, F.lit(1)), F.right(r, F.lit(4)))


def short_text(value: Column | str) -> Column:
    """Text that is equal where ``value`` is equal, for comparing only: of 44 bytes or more, its SHA-256 in base 64.

    A digest has 44 characters and the texts kept as they are have fewer, so the two never meet.
    """
    v = _c(value)
    return F.when(F.octet_length(v) >= 44, F.base64(F.unhex(F.sha2(v, 256)))).otherwise(v)
