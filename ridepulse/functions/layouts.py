"""Message layouts of the ride feeds and the column expressions that parse them.

Every message value is one comma-separated line with no header and no quoting.
A line is split at every comma, with no trimming, and trailing empty fields are
dropped (the behaviour of a plain ``String.split(",")``). Fields are read by
position; fields past the layout are ignored.

Numeric fields accept an optional ``+`` or ``-`` followed only by decimal
digits. Any Unicode decimal digit counts and is read by its value, so the
Arabic-Indic ``٣٠`` is 30. White space, a decimal point or any other character
makes the field invalid, as does a value that does not fit the field's width.

All of it is expressed with built-in Spark functions so that parsing runs inside
whole-stage code generation, never in Python.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "text"
LONG = "long"
INT = "int"

_SPARK_TYPE = {TEXT: "string", LONG: "bigint", INT: "int"}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPE[self.kind]

    @property
    def numeric(self) -> bool:
        return self.kind != TEXT


@dataclass(frozen=True)
class Layout:
    """A positional record layout: the first ``len(fields)`` fields of a line."""

    name: str
    fields: tuple[Field, ...]

    @property
    def min_fields(self) -> int:
        return len(self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.spark_type}" for f in self.fields)


# trip layout: event time, pickup zone, drop-off zone
TRIP = Layout("trip", (Field("event_ms", LONG), Field("pickup", TEXT), Field("dropoff", TEXT)))

# ride layout: driver, pickup zone and time, drop-off zone and time, final time
RIDE = Layout(
    "ride",
    (
        Field("driver", TEXT),
        Field("pickup", TEXT),
        Field("pickup_ms", LONG),
        Field("dropoff", TEXT),
        Field("dropoff_ms", LONG),
        Field("final_ms", LONG),
    ),
)

# fare layout: the ride layout followed by a whole-number fare
FARE = Layout("fare", RIDE.fields + (Field("fare", INT),))

LAYOUTS = {"trip": TRIP, "ride": RIDE, "fare": FARE}


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database by rule rather than listed: there are
    several hundred such characters.
    """
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGIT_VALUES = _decimal_digit_table()

# a signed run of ASCII digits filling the whole field; \A and \z rather than
# ^ and $ so that a trailing line break is not tolerated
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# rejection reasons, in the order they are checked
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"


# digits that always fit: 18 for a 64-bit field, 9 for a 32-bit one
_SAFE_DIGITS = {LONG: 18, INT: 9}


def layout_pattern(layout: Layout) -> str:
    """Regex a line (trailing commas removed) matches when it is valid for certain.

    Numbers must be ASCII and short enough to fit their width, so a match
    needs no further check. Lines that do not match (non-ASCII digits, long
    numbers, damaged lines) go through the exact field-by-field check.
    """
    fields = []
    for f in layout.fields:
        if f.numeric:
            fields.append(f"[+-]?[0-9]{{1,{_SAFE_DIGITS[f.kind]}}}")
        else:
            fields.append("[^,]*")
    # anchored at the start and stopping after the layout's last field, so the
    # extra fields of a long line are never scanned (rlike finds, not matches)
    return r"\A" + ",".join(fields) + r"(?:,|\z)"


def split_line(line: Column, layout: Layout | None = None) -> Column:
    """Split a message at every comma, dropping trailing empty fields.

    With a ``layout`` the split stops after the layout's fields: everything
    past them stays in one last element, which is ignored. The number of
    elements still tells whether the layout's fields are all there.
    """
    limit = -1 if layout is None else layout.min_fields + 1
    return F.split(strip_trailing_commas(line), ",", limit)


def strip_trailing_commas(line: Column) -> Column:
    # trimming maps out the whole line first, so only lines that need it are trimmed
    return F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)


def ascii_digits(text: Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of equal value."""
    return F.translate(text, UNICODE_DIGITS, ASCII_DIGIT_VALUES)


def is_integer_text(text: Column) -> Column:
    return ascii_digits(text).rlike(INTEGER_PATTERN)


def integer_value(text: Column, kind: str) -> Column:
    """The field's value, or null when it is not an integer of width ``kind``.

    The cast is only attempted on text shaped like an integer: a cast that
    fails is far slower than the shape check.
    """
    ascii = ascii_digits(text)
    return F.when(ascii.rlike(INTEGER_PATTERN), ascii.try_cast(_SPARK_TYPE[kind]))


def is_valid(line: Column, layout: Layout) -> Column:
    """True when ``line`` is valid in ``layout``, false otherwise (also for a null line).

    One regex decides almost every line; only the lines it cannot vouch for
    are split and checked field by field.
    """
    stripped = strip_trailing_commas(line)
    parts = F.split(stripped, ",", layout.min_fields + 1)
    exact = F.size(parts) >= layout.min_fields
    for pos, f in enumerate(layout.fields):
        if f.numeric:
            exact = exact & integer_value(F.get(parts, pos), f.kind).isNotNull()
    return F.coalesce(stripped.rlike(layout_pattern(layout)) | exact, F.lit(False))


def field_columns(line: Column, layout: Layout, valid: bool = False) -> dict[str, Column]:
    """The layout's typed fields of ``line``; numeric fields are null when invalid.

    With ``valid`` the line is known to be valid, so numbers are cast directly
    and only translated to ASCII digits when the direct cast fails.
    """
    parts = split_line(line, layout)
    out: dict[str, Column] = {}
    for pos, f in enumerate(layout.fields):
        raw = F.get(parts, pos)
        if not f.numeric:
            out[f.name] = raw
        elif valid:
            out[f.name] = F.coalesce(raw.try_cast(f.spark_type), ascii_digits(raw).try_cast(f.spark_type))
        else:
            out[f.name] = integer_value(raw, f.kind)
    return out


def reject_columns(line: Column, layout: Layout) -> dict[str, Column]:
    """``reject_reason`` and ``reject_field`` of a line, both null for a valid line.

    ``reject_reason`` is the first failing check: null value, too few fields,
    then the first numeric field (in field order) that is not an integer or
    does not fit its width. ``reject_field`` is that numeric field's 0-based
    position.
    """
    parts = split_line(line, layout)
    count = F.size(parts)
    reason = F.when(line.isNull(), F.lit(NULL_VALUE)).when(count < layout.min_fields, F.lit(TOO_FEW_FIELDS))
    field = F.when(line.isNull() | (count < layout.min_fields), F.lit(None).cast("int"))
    for pos, f in enumerate(layout.fields):
        if not f.numeric:
            continue
        raw = F.get(parts, pos)
        shaped = is_integer_text(raw)
        value = ascii_digits(raw).try_cast(_SPARK_TYPE[f.kind])
        reason = reason.when(~shaped, F.lit(NOT_INTEGER)).when(value.isNull(), F.lit(OUT_OF_RANGE))
        field = field.when(~shaped | value.isNull(), F.lit(pos))
    return {"reject_reason": reason, "reject_field": field}


def parse_columns(line: Column, layout: Layout) -> dict[str, Column]:
    """Typed fields plus ``reject_reason`` and ``reject_field`` (see ``reject_columns``)."""
    return {**field_columns(line, layout), **reject_columns(line, layout)}
