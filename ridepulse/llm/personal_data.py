"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find the certain cases, and these always count. Looser patterns
propose more: numbers that fail a check, phone numbers without a country code,
addresses spelled "name (at) host (dot) com". Which of them are personal data is
learnt without labels. Several labelers vote on every candidate: its format, a
gazetteer of known endings and prefixes, its shape, the words before it and
its borders. Expectation-maximisation estimates how reliable each labeler is
from how they agree, the resulting probabilities train a classifier on the
candidates' features, and it decides about the proposals.

Everything runs as built-in Spark functions. Only the model, a few dozen numbers,
passes through the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import keep

KINDS = ["email", "ip", "card", "phone"]

# A run of characters is tried from its beginning or from the end of the last match, and never
# given back: the same matches as the plain patterns, in time proportional to the text.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LOOSE_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
_LOOSE_EMAIL = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[a-z0-9-]{1,64}+(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]{1,64}+)++"
_DIGITS = "[0-9]{2}|[0-9][ -][0-9]"  # in every card and phone number

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))"
ENDINGS = ["com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at"]
CUES = ["mail", "contact", "write", "call", "phone", "tel", "mobile", "fax", "card", "visa", "pay", "address", "server", "host", "login"]
OTHER_CUES = ["version", "order", "invoice", "isbn", "article", "release", "serial", "figure", "total"]

_MARK = "\u0001"
_CHUNK = 500
_ROUNDS = 30


def _starts(parts: Column) -> Column:
    """Where each of the parts of a text begins, added up in chunks so that long lists stay cheap."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _CHUNK).cast("int")),
                         lambda c: F.slice(parts, c * _CHUNK + 1, _CHUNK))
    long = lambda x: x.cast("bigint")
    sizes = F.transform(chunks, lambda c: F.aggregate(c, long(F.lit(0)), lambda n, x: n + long(F.length(x))))
    firsts = F.aggregate(sizes, F.array(long(F.lit(0))), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    begin = F.array().cast("array<bigint>")
    return F.flatten(F.zip_with(chunks, F.slice(firsts, 1, F.size(chunks)), lambda c, first: F.aggregate(
        c, F.struct(first.alias("at"), begin.alias("all")),
        lambda a, x: F.struct((a["at"] + long(F.length(x))).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")),
        lambda a: a["all"])))


def _matches(df: DataFrame, name: str, pattern: str, needs: str) -> DataFrame:
    """Add ``name``: the pattern's matches in ``text`` as (start, end, value, before, after), in code points.

    Only texts in which the cheaper pattern ``needs`` occurs are searched; it must occur in every match.
    """
    marked = F.regexp_replace("text", F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    df = df.withColumn("_parts", F.when(F.col("text").rlike(needs), F.split(marked, _MARK)))
    df = df.withColumn("_parts", F.when(F.size("_parts") > 1, F.col("_parts")))
    df = df.withColumn("_starts", F.when(F.col("_parts").isNotNull(), _starts(F.col("_parts"))))
    part, start = (lambda i: F.get("_parts", i)), (lambda i: F.get("_starts", i))
    match = lambda i: F.struct(start(i).alias("start"), (start(i) + F.length(part(i))).alias("end"), part(i).alias("value"),
                               F.right(part(i - 1), F.lit(40)).alias("before"), F.left(part(i + 1), F.lit(1)).alias("after"))
    found = F.transform(F.sequence(F.lit(1), F.size("_parts") - 2, F.lit(2)), match)
    return df.withColumn(name, F.coalesce(found, F.array())).drop("_parts", "_starts")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _candidate(kind: str, x: Column, strict: bool) -> Column:
    """A match with the labelers' votes and the classifier's features."""
    value, before, after = x["value"], F.lower(x["before"]), x["after"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    valid = _valid(kind, value) if strict else F.lit(False)
    known = {
        "email": F.lower(value).rlike(rf"[. )\]](?:{'|'.join(ENDINGS)})$"),
        "ip": ~value.rlike(r"^(?:0|127|2[2-5][0-9])\."),
        "card": digits.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
        "phone": digits.rlike("^(?:1|[2-9])") & ~digits.rlike("^1?(?:000|123)"),
    }[kind]
    usual = {"email": F.length(value).between(6, 60), "ip": F.length(value).between(7, 15),
             "card": F.length(digits).between(15, 16), "phone": F.length(digits).between(10, 13)}[kind]
    free = ~(before.rlike(r"[a-z0-9]$") | after.rlike("[A-Za-z0-9]"))
    cue, other = before.rlike("|".join(CUES)), before.rlike("|".join(OTHER_CUES))
    votes = F.array(_vote(valid, F.lit(strict)), _vote(known, ~known), _vote(usual, ~usual), _vote(cue & ~other, other), _vote(free, ~free))
    spaced = value.rlike("[ ().-]")
    features = F.array(F.lit(f"kind {kind}"), F.concat(F.lit(f"{kind} digits "), F.least(F.lit(20), F.length(digits)).cast("string")),
                       F.concat(F.lit(f"{kind} spaced "), spaced.cast("string")), F.concat(F.lit(f"{kind} known "), known.cast("string")),
                       F.concat(F.lit("cue "), cue.cast("string"), F.lit(" "), other.cast("string")), F.concat(F.lit("free "), free.cast("string")))
    return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end"), valid.alias("base"),
                    votes.alias("votes"), features.alias("features"))


def candidates(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to rows with a ``text``: every certain and possible piece of personal data."""
    rows = docs.withColumn("text", F.translate(F.coalesce("text", F.lit("")), _MARK, "\u0002"))
    sources = [("email", _EMAIL, "@", True), ("ip", _IP, r"[0-9]\.[0-9]", True), ("card", _CARD, _DIGITS, True), ("phone", _PHONE, r"\+", True),
               ("phone", _LOOSE_PHONE, _DIGITS, False), ("email", _LOOSE_EMAIL, r"(?i)[(\[]at[)\]]", False)]
    for i, (_, pattern, needs, _) in enumerate(sources):
        rows = _matches(rows, f"_found{i}", pattern, needs)
    judged = lambda kind, strict: lambda x: _candidate(kind, x, strict)
    spans = []
    for i, (kind, _, _, strict) in enumerate(sources):
        found = F.col(f"_found{i}")
        if kind == "card":  # shorter runs of digits are numbers of any sort
            found = F.filter(found, lambda x: F.length(x["value"]) >= 13)
        spans.append(F.transform(found, judged(kind, strict)))
    return rows.withColumn("spans", F.array_sort(F.concat(*spans))).drop(*(f"_found{i}" for i in range(len(sources))))


def _odds(weights: list[float] | Column, votes: Column) -> Column:
    """Log odds of a candidate: the prior's and those of the labelers that vote."""
    if isinstance(weights, list):
        return reduce(lambda a, b: a + b, [F.get(votes, F.lit(i)) * w for i, w in enumerate(weights[1:])], F.lit(weights[0]))
    return F.aggregate(F.zip_with(votes, F.slice(weights, 2, F.size(votes)), lambda v, w: v * w), F.get(weights, F.lit(0)), lambda a, x: a + x)


def _probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def reliabilities(spans: DataFrame) -> list[float]:
    """Log odds of the prior and of each labeler being right, by expectation-maximisation.

    Works on the number of candidates per combination of votes, of which there
    are at most 243.
    """
    counts = spans.groupBy("votes").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("votes", "n")).alias("seen"))
    logit = lambda p: F.log(p / (1 - p))
    total = lambda seen, f: F.aggregate(seen, F.lit(0.0), lambda a, x: a + f(x))

    def better(weights: Column, _: Column) -> Column:
        seen = F.transform("seen", lambda x: F.struct(x["votes"].alias("votes"), x["n"].alias("n"), _probability(_odds(weights, x["votes"])).alias("p")))
        prior = (total(seen, lambda x: x["n"] * x["p"]) + 1) / (total(seen, lambda x: x["n"].cast("double")) + 2)
        right = lambda i: (total(seen, lambda x: x["n"] * F.when(x["votes"][i] > 0, x["p"]).when(x["votes"][i] < 0, 1 - x["p"]).otherwise(0.0)) + 3) / (
            total(seen, lambda x: x["n"] * F.abs(x["votes"][i]).cast("double")) + 4)
        clip = lambda p, low: F.greatest(F.lit(low), F.least(F.lit(0.98), p))
        return F.array(logit(clip(prior, 0.02)), *(logit(clip(right(i), 0.5)) for i in range(5)))

    first = F.array(F.lit(0.0), *[F.lit(math.log(0.7 / 0.3))] * 5)
    return counts.select(F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), first, better).alias("w")).first()["w"]


def train(spotted: DataFrame) -> dict[str, float]:
    """Log odds of each feature of a candidate, learnt from all ``spans`` of the rows."""
    spans = spotted.select(F.explode("spans").alias("s")).select("s.votes", "s.features")
    chance = _probability(_odds(reliabilities(spans), F.col("votes")))
    told = spans.select(chance.alias("p"), F.explode(F.concat(F.array(F.lit("")), "features")).alias("feature"))
    sums = {r["feature"]: (r["yes"] + 1, r["no"] + 1) for r in told.groupBy("feature").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()}  # fewer than 150 features
    yes, no = sums.get("", (1, 1))
    return {f: math.log(a / b) - (math.log(yes / no) if f else 0) for f, (a, b) in sums.items()}


def decide(spotted: DataFrame, model: dict[str, float]) -> DataFrame:
    """Keep in ``spans`` what is certain, and of the rest what the classifier accepts.

    A proposal also needs a word before it that announces such data, and may
    not overlap a certain span.
    """
    weight = F.create_map(*(F.lit(x) for item in (model or {"": 0.0}).items() for x in item))
    odds = lambda x: F.aggregate(x["features"], F.lit(model.get("", 0.0)), lambda a, f: a + F.coalesce(weight[f], F.lit(0.0)))
    rows = spotted.withColumn("_sure", F.filter("spans", lambda x: x["base"]))
    apart = lambda x: ~F.exists("_sure", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    return rows.withColumn("spans", F.filter("spans", lambda x: x["base"] | (x["votes"][3] > 0) & (odds(x) > 0) & apart(x))).drop("_sure")


def _listed(spans: Column) -> Column:
    name = lambda x: F.get(F.array(*(F.lit(k) for k in KINDS)), x["kind"])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each row's text.

    Returns ``id_col``, the number of certain spans of each kind (n_email, n_ip,
    n_card, n_phone), the SHA-256 of their list and ``spans``, the list of all:
    ``kind:start:end`` in code points, end exclusive, by start and then kind,
    joined by commas. A null or empty text has none. Repeated rows are each
    returned; other columns are ignored.
    """
    spotted = keep(candidates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).drop("text"), "spans")
    found = decide(spotted, train(spotted))
    base = F.filter("spans", lambda x: x["base"])
    number = lambda i: F.size(F.filter(base, lambda x: x["kind"] == i)).cast("bigint")
    return found.select(F.col("id").alias(id_col), *(number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in its text replaced by the kind in brackets; other columns stay."""
    model = train(keep(candidates(docs.select(F.col(text_col).alias("text"))).select("spans"), "spans"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = decide(candidates(rows), model)
    text, long = F.col(f"row.`{text_col}`"), (lambda n: F.lit(n).cast("bigint"))
    label = lambda x: F.get(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), x["kind"])
    # of overlapping spans only the part after the last one is left to cover, under the first one's label
    parts = F.aggregate("spans", F.struct(long(0).alias("at"), F.array().cast("array<string>").alias("out")), lambda a, x: F.struct(
        F.greatest(a["at"], x["end"]).alias("at"),
        F.when(x["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.array(
            F.substring(text, (a["at"] + 1).cast("int"), (x["start"] - a["at"]).cast("int")), label(x)))).alias("out")))
    found = found.withColumn("_parts", F.when(F.size("spans") > 0, parts))
    rest = F.substring(text, (F.col("_parts.at") + 1).cast("int"), F.length(text))
    masked = F.when(F.col("_parts").isNull(), text).otherwise(F.concat(F.array_join("_parts.out", ""), rest))
    return found.select(*((masked if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return find(spark.read.parquet(f"{data_dir}/documents.parquet"))
