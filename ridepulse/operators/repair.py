"""Recovering quarantined lines whose damage can be undone without guessing.

Three kinds of damage leave the fields readable: a line written as a JSON object
with members ``f0``, ``f1`` ...; a quoted first field, which may hold commas; and
white space around numbers. Everything else stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.layouts import Layout, integer_value, split_line, strip_trailing_commas
from .ingest import FEED_META

# a quoted first field up to the first quote before a comma, and the rest of the line
_QUOTED = r'(?s)\A"(.*?)",(.*)\z'
_PADDING = " \t\r"


def _json_fields(line: Column, layout: Layout) -> Column:
    """The members of a JSON object as an array; null for any other line, or if one is not a string."""
    # in brackets, text after the object makes the line invalid
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    members = [F.try_variant_get(parsed, f"$[0].f{i}", "variant") for i in range(layout.min_fields)]
    whole = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    for member in members:
        whole = whole & (F.schema_of_variant(member) == "STRING")
    return F.when(whole, F.array(*[F.try_variant_get(parsed, f"$[0].f{i}", "string") for i in range(layout.min_fields)]))


def repaired(line: Column, layout: Layout) -> Column:
    """The layout's typed fields of a damaged line as a struct, null unless all of them are there."""
    is_object = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull() & line.rlike(r"\A\s*\{")
    rest = F.split(strip_trailing_commas(F.regexp_extract(line, _QUOTED, 2)), ",", layout.min_fields)
    parts = (F.when(is_object, _json_fields(line, layout))
             .when(line.rlike(_QUOTED), F.concat(F.array(F.regexp_extract(line, _QUOTED, 1)), rest))
             .otherwise(split_line(line, layout)))

    def typed(parts: Column) -> Column:
        return F.struct(*[
            (integer_value(F.btrim(F.get(parts, place), F.lit(_PADDING)), field.kind) if field.numeric
             else F.get(parts, place)).alias(field.name) for place, field in enumerate(layout.fields)])

    def whole(fields: Column) -> Column:
        there = F.lit(True)
        for name in layout.names:
            there = there & fields[name].isNotNull()
        return F.when(there, fields)

    # each step is applied to a one-element array, so that the line is taken apart once and not once per field
    return F.get(F.transform(F.transform(F.array(parts), typed), whole), 0)


def recovered(rejected: DataFrame, layout: Layout) -> DataFrame:
    """The typed rides among quarantined records (``FEED_META`` and ``line``), one per ``msg_id``."""
    rows = rejected.select(*FEED_META, repaired(F.col("line"), layout).alias("ride")).where("ride is not null")
    return rows.select(*FEED_META, "ride.*").distinct()


def unrecovered(rejected: DataFrame, layout: Layout) -> DataFrame:
    """The quarantined records that stay rejected, as they are."""
    return rejected.where(repaired(F.col("line"), layout).isNull())
