"""Text expressions: lines, stamps, frame tokens and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"
# A recording stamp, yyyyMMdd-HHmmss.
STAMP = r"[0-9]{8}-[0-9]{6}"
# A frame token: a stamp with an optional dash and 1 to 6 digits.
TOKEN_SHAPE = r"^[0-9]{8}-[0-9]{6}(-[0-9]{1,6})?$"
# Characters Python's str.strip() removes for ASCII text.
_EDGE_SPACE = r"^\s+|\s+$"


def split_lines(content: Column) -> Column:
    """Lines of a text; a final line break adds no line and empty text has none."""
    parts = F.split(content, LINE_BREAK)
    drop_last = F.when(content.rlike(r"[\r\n]\z") | (content == ""), F.lit(1)).otherwise(F.lit(0))
    return F.slice(parts, 1, F.size(parts) - drop_last)


def numbered(lines: Column) -> Column:
    """Array of ``struct(line_no, line)`` with zero-based line numbers."""
    return F.transform(lines, lambda x, i: F.struct(i.cast("long").alias("line_no"), x.alias("line")))


def line_at(lines: Column, line_no: int) -> Column:
    """Line ``line_no`` (zero-based), or null when the text is shorter."""
    return F.try_element_at(lines, F.lit(line_no + 1))


def starts_with_ci(text: Column, prefix: str) -> Column:
    """True when ``text`` starts with ``prefix`` in any letter case."""
    return F.lower(F.substring(text, 1, len(prefix))) == prefix.lower()


def strip(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text."""
    return text.rlike(r"^\s*$")


def last_stamp(text: Column) -> Column:
    """The last stamp in ``text``, overlapping matches included, or null.

    The greedy ``.*`` backtracks from the end, so the group matches at the greatest start position.
    """
    found = F.regexp_extract(text, r"(?s)^.*(" + STAMP + ")", 1)
    return F.when(found != "", found)


def all_stamps(text: Column) -> Column:
    """Every stamp in ``text``, overlapping ones included, as an array."""
    return F.regexp_extract_all(text, F.lit("(?=(" + STAMP + "))"), F.lit(1))


def stamp_to_ts(stamp: Column) -> Column:
    """Read the first 15 characters ``yyyyMMdd-HHmmss`` as a timestamp; null when impossible."""
    def part(start: int, n: int) -> Column:
        return F.substring(stamp, start, n).cast("int")

    seconds = part(14, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), seconds)
    shaped = F.substring(stamp, 1, 15).rlike(r"^[0-9]{8}-[0-9]{6}$")
    return F.when(shaped & (seconds < 60), ts)


def token_to_ts(token: Column) -> Column:
    """Frame time of a token: its stamp plus the suffix digits as a decimal fraction of a second.

    ``-2`` is 0.2 s, ``-10`` is 0.1 s and ``-002`` is 0.002 s.  Any other shape gives null.
    """
    suffix = F.regexp_extract(token, r"^.{15}-([0-9]{1,6})$", 1)
    micros = F.when(suffix == "", F.lit(0)).otherwise(F.rpad(suffix, 6, "0").cast("long"))
    base = stamp_to_ts(token)
    return F.when(token.rlike(TOKEN_SHAPE), F.timestamp_add("MICROSECOND", micros, base))


# Text that reads as a decimal number, such as 2, 2.000, -.5 or 1e3.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column) -> Column:
    """A decimal number as double; null for other text, ``30f`` and ``NaN`` included."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def second_key(token: Column) -> Column:
    """The second a token or image name falls in: its first 15 characters."""
    return F.substring(token, 1, 15)


def format_stamp(ts: Column) -> Column:
    """Write a timestamp without zone as ``yyyyMMdd-HHmmss``, whatever the session's time zone."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), " -:", "-")


def write_token(ts: Column, length: Column) -> Column:
    """The frame token of ``length`` characters that :func:`token_to_ts` reads as ``ts``."""
    digits = F.rpad(F.substring(ts.cast("string"), 21, 6), 6, "0")
    return F.when(length > 16, F.concat(format_stamp(ts), F.lit("-"), F.substring(digits, F.lit(1), length - 16))).otherwise(format_stamp(ts))


def decode_text(raw: Column) -> Column:
    """Decode bytes as UTF-8 when valid, else as Latin-1, which accepts any byte."""
    as_utf8 = raw.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(F.decode(raw, "ISO-8859-1"))


def between_equals(line: Column) -> Column:
    """Text between the first and second ``=`` of a line (to the end when there is no second)."""
    return F.try_element_at(F.split(line, "="), F.lit(2))


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def first_part(path: Column) -> Column:
    """Text before the first ``/``: the download entry of a path."""
    return F.substring_index(path, "/", 1)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractional."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds, of timestamps without zone.

    Their difference is an interval, which the session's time zone does not touch.
    """
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def add_micros(ts: Column, micros: Column) -> Column:
    """``ts`` shifted by ``micros`` microseconds."""
    return F.timestamp_add("MICROSECOND", micros, ts)
