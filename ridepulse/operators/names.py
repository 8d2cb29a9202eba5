"""Names that were written in several ways.

Spark has no Unicode normalization or full case folding, so a name's common
form is worked out in Python, once per distinct spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_with_functions

ship_with_functions(__name__)

# all characters with the Unicode property White_Space
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002"
               "\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def common_form(spelling: str) -> str:
    """The form that all spellings of a name share: composed, without case, no white space at its ends."""
    folded = unicodedata.normalize("NFC", spelling).casefold()
    return unicodedata.normalize("NFC", folded).strip(WHITE_SPACE)


def spellings(uses: DataFrame, kind: str = "kind", spelling: str = "spelling", count: str = "uses") -> DataFrame:
    """(kind, spelling, main_spelling, uses) of names with two or more spellings.

    ``uses`` has one row per kind and spelling. The main spelling is the most
    used one, ties going to the smallest in code point order.
    """
    @F.pandas_udf("string")
    def form(texts: pd.Series) -> pd.Series:
        return texts.map(common_form, na_action="ignore")

    named = uses.where(F.col(spelling).isNotNull()).withColumn("_name", form(spelling))
    name = Window.partitionBy(kind, "_name")
    named = named.withColumn("_spellings", F.count("*").over(name))
    named = named.withColumn("_main", F.min(F.struct(-F.col(count), F.col(spelling).alias("text"))).over(name))
    return named.where("_spellings > 1").select(kind, spelling, F.col("_main.text").alias("main_spelling"), count)
