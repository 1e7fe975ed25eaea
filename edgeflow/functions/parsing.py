"""Column expressions that turn raw ``follower,followed`` lines into ids.

Rules, shared by the text and CSV readers:

* a line is split at commas; field 1 is the follower, field 2 the followed,
  any later fields are ignored;
* a field is trimmed of spaces, tabs and carriage returns;
* under the CSV rule one pair of enclosing double quotes is then removed;
* the field is valid when it is an optional sign followed by ASCII digits and
  fits a signed 64-bit integer (leading zeros allowed, so ``007`` is 7);
* a line that is empty after trimming is blank and ignored; any other line
  without two valid fields is malformed.

Fields are cut with ``substring_index`` rather than ``split`` so a runaway
line of thousands of fields never materialises an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around every field and around the whole line.
TRIM_CHARS = " \t\r"
_DIGITS = r"^[+-]?[0-9]+$"


def trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(TRIM_CHARS))


def is_blank(line: Column) -> Column:
    return F.length(trimmed(line)) == 0


def unquote(col: Column) -> Column:
    """Remove one pair of enclosing double quotes, if present."""
    quoted = col.startswith('"') & col.endswith('"') & (F.length(col) >= 2)
    return F.when(quoted, col.substr(F.lit(2), F.length(col) - 2)).otherwise(col)


def field(line: Column, n: int) -> Column:
    """Field ``n`` (1 or 2) of a comma-separated line; null when it is missing."""
    first = F.substring_index(line, ",", 1)
    if n == 1:
        return first
    has_second = F.instr(line, ",") > 0
    return F.when(has_second, F.substring_index(F.substring_index(line, ",", 2), ",", -1))


def parse_id(raw: Column, csv: bool) -> Column:
    """BIGINT id from one raw field, or null when the field is not valid."""
    text = trimmed(raw)
    if csv:
        text = unquote(text)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parsed_edge(line: Column, csv: bool) -> tuple[Column, Column]:
    """``(src, dst)`` columns parsed from a line; either is null when invalid."""
    return parse_id(field(line, 1), csv), parse_id(field(line, 2), csv)
