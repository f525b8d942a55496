"""Personal data in texts: mail and network addresses, card and phone numbers.

Fixed rules find the usual written forms, and what they find is always kept.
Looser patterns propose more: mail addresses spelled out, phone numbers without a
country code, long network addresses.  Nobody has labelled those, so three
labelers vote on every find: its written form (regular expressions), lists of
known issuers, country codes and domains (a gazetteer), and the words in front of
it (context).  Each may abstain.  Expectation maximisation estimates from their
agreement how far each can be trusted, and the resulting probabilities train the
classifier that decides on the looser finds.

Texts are read once.  Everything after that works on the finds, and the models
see only how often each combination of votes and features occurs.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.staging import staged

KINDS = ["email", "ip", "card", "phone"]

# A looser find counts from this probability on.
LEAST_PROBABILITY = 0.8
EM_STEPS = 50
CONTEXT = 40

# Kind, whether the rule is a fixed one, the pattern, and a cheap test that every
# matching text passes.  Patterns never step back inside a run of characters, so
# they take linear time and constant stack on any text.
_LOCAL = "[A-Za-z0-9._%+-]"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
FINDERS = [
    ("email", True, rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", True, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", True, r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    ("phone", True, _PHONE, r"\+[0-9]"),
    ("email", False, rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]\x20?dot\x20?[)\]])\x20?[A-Za-z0-9-]++)++", r"[(\[]\x20?at\x20?[)\]]"),
    ("ip", False, r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])", r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:"),
    # The fixed phone rule comes first here, so that parts of its finds are not proposed again.
    ("phone", False, rf"{_PHONE}|(?<![\w.+/-])\(?[0-9][\x20()./0-9-]{{5,18}}[0-9](?![\w/-])", r"[0-9][\x20()./-][0-9(]"),
]

# Written forms that speak for and against a find.
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
FORMS = {
    "phone": r"^(?:\(0?[0-9]{2,4}\)\x20?[0-9]{3,4}[\x20-][0-9]{3,5}|0[0-9]{1,4}[\x20/-][0-9]{3,4}(?:[\x20-]?[0-9]{2,4}){1,2}|[0-9]{3}[.\x20-][0-9]{3}[.\x20-][0-9]{4})$",
    "email": r"(?i)\x20?[(\[]\x20?at\x20?[)\]]\x20?[a-z0-9-]+\x20?(?:\.|[(\[]\x20?dot\x20?[)\]])",
    "ip": "(?i)[a-f]",
}
NO_FORMS = {
    "phone": r"^(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}|[0-9]+[.\x20][0-9]+|[0-9]{1,3}(?:[.\x20][0-9]{3})+|[0-9]+)$",
    "email": "^$",
    "ip": r"^(?:[0-9]{1,2}:)+[0-9]{1,2}$",
}

# Known beginnings and endings: top-level domains, private networks, card issuers, country codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|us|de|at|ch|fr|es|it|nl|be|pl|pt|se|no|dk|fi|ie|ca|mx|br|ar|jp|cn|in|au)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|36|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|0|\()",
}
UNKNOWN = {"ip": r"^(?:0|10|127|255|192\.168|169\.254)[.]"}

# Words in front of a find that speak for and against it.
NEAR = {
    "email": r"(?i)mail|contact|kontakt|write|schreib|écri|escri|address|adress",
    "ip": r"(?i)\bip|host|server|login|client|address|adress",
    "card": r"(?i)card|karte|carte|tarjeta|visa|master|credit|kredit",
    "phone": r"(?i)phone|telefon|téléphone|teléfono|\btel\b|call|fax|mobil|cell|handy|ruf|whatsapp",
}
NOT_NEAR = r"(?i)order|invoice|isbn|issn|version|page|price|total|item|model|serial|commit|bestell|rechnung|preis|seite|facture|prix|pedido|precio"


def _by_kind(patterns: dict[str, str], value: Column) -> Column:
    """Whether ``value`` matches the pattern of the row's kind; false without one."""
    result = F.lit(False)
    for kind, pattern in patterns.items():
        result = F.when(F.col("kind") == kind, value.rlike(pattern)).otherwise(result)
    return result


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""

    def added(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added) % 10 == 0


def finds(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with a ``row`` number and, for each
    finder, the list of its matches: ``value``, ``gap`` (characters since the match
    before it) and ``before``, the last of them."""
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    for at, (_, _, pattern, sign) in enumerate(FINDERS):
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        rows = rows.withColumn(f"values{at}", F.when(F.col("text").rlike(sign), matches))
    lists = []
    for at, (_, _, pattern, _) in enumerate(FINDERS):
        gaps = F.transform(
            F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before"))
        )
        lists.append(F.when(F.size(f"values{at}") > 0, F.arrays_zip(F.col(f"values{at}").alias("value"), gaps.alias("gap"))).alias(f"found{at}"))
    return staged(rows.select("row", "doc_id", *lists), "personal-data")


def placed(found: DataFrame) -> DataFrame:
    """One row for each match with its kind, ``start`` and ``end`` in characters, and
    ``base``: whether a fixed rule found it (``rule``) and its checks hold."""
    parts = [
        found.select("row", F.lit(at).alias("finder"), F.lit(kind).alias("kind"), F.lit(rule).alias("rule"), F.posexplode(f"found{at}").alias("place", "m"))
        for at, (kind, rule, _, _) in enumerate(FINDERS)
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    rows = rows.select("row", "finder", "kind", "rule", "place", F.col("m.value").alias("value"), F.col("m.gap.gap").alias("gap"), F.col("m.gap.before").alias("before"))
    earlier = Window.partitionBy("row", "finder").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("value")
    rows = rows.withColumn("end", F.sum(F.coalesce(F.col("gap") + size, F.lit(0)).cast("long")).over(earlier))
    rows = rows.where("value is not null").withColumn("start", F.col("end") - size)
    digits = F.regexp_replace("value", "[^0-9]", "")
    long_enough = F.length(digits)
    holds = (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(F.col("kind") == "card", F.when(long_enough.between(13, 19), passes_luhn(digits)).otherwise(F.lit(False)))
        .when(F.col("kind") == "phone", long_enough.between(9, 15))
        .otherwise(F.lit(True))
    )
    return rows.where(F.col("rule") | ~F.col("value").startswith("+")).withColumn("base", F.col("rule") & holds)


def voted(spans: DataFrame) -> DataFrame:
    """Add the votes of the labelers (1 for, 0 against, -1 abstains) and the features
    of the classifier, which take few values each."""
    value = F.col("value")
    form = F.when(F.col("rule"), F.col("base").cast("int")).when(_by_kind(NO_FORMS, value), 0).when(_by_kind(FORMS, value), 1)
    known = F.when(_by_kind(KNOWN, value), 1).when(_by_kind(UNKNOWN, value), 0)
    near = F.when(_by_kind(NEAR, F.col("before")), 1).when(F.col("before").rlike(NOT_NEAR), 0)
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    signs = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace("value", r"[^\x20()./:+@-]", ""), ""))), "")
    return spans.select(
        "*",
        *[F.coalesce(vote, F.lit(-1)).alias(name) for name, vote in (("form", form), ("known", known), ("near", near))],
        F.concat_ws(":", "kind", F.least(digits, F.lit(20))).alias("digits"),
        F.concat_ws(":", "kind", signs).alias("signs"),
    )


LABELERS = ["form", "known", "near"]
FEATURES = [*LABELERS, "digits", "signs"]


def estimated(patterns: list[dict]) -> list[float]:
    """Probability that each combination of votes is personal data.

    Every labeler has its own chances to vote for, against or abstain, given what
    the span is; these and the share of true spans of each kind are fitted to the
    counts ``n`` in turn.  The small starting counts say that labelers tend to be
    right, which keeps the two classes from changing places."""
    chance = [(1 + sum(p[name] == 1 for name in LABELERS)) / (2 + sum(p[name] >= 0 for name in LABELERS)) for p in patterns]
    for _ in range(EM_STEPS):
        votes = {(name, vote, true): 4.0 if vote == true else 1.0 for name in LABELERS for vote in (-1, 0, 1) for true in (0, 1)}
        share = defaultdict(lambda: [1.0, 1.0])
        for p, q in zip(patterns, chance, strict=True):
            for true, weight in ((1, q * p["n"]), (0, (1 - q) * p["n"])):
                share[p["kind"]][true] += weight
                for name in LABELERS:
                    votes[name, p[name], true] += weight
        total = {(name, true): sum(votes[name, vote, true] for vote in (-1, 0, 1)) for name in LABELERS for true in (0, 1)}
        chance = []
        for p in patterns:
            no, yes = (share[p["kind"]][t] * math.prod(votes[name, p[name], t] / total[name, t] for name in LABELERS) for t in (0, 1))
            chance.append(yes / (yes + no))
    return chance


def fitted_weights(patterns: list[dict], chance: list[float]) -> dict[str, float]:
    """Evidence of each feature value, as the logarithm of the odds it gives; the
    classifier adds it up."""
    counts, total = defaultdict(lambda: [1.0, 1.0]), [1.0, 1.0]
    for p, q in zip(patterns, chance, strict=True):
        for true, weight in ((1, q * p["n"]), (0, (1 - q) * p["n"])):
            total[true] += weight
            for name in FEATURES:
                counts[f"{name}={p[name]}"][true] += weight
    odds = math.log(total[1] / total[0])
    return {"": odds} | {value: math.log(yes / no) - odds for value, (no, yes) in counts.items()}


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_probability: float = LEAST_PROBABILITY
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: the kind, ``start`` and ``end`` (in
    characters, end exclusive) of all personal data, by kind and place, and ``base``,
    whether a fixed rule found it.

    Looser finds never overlap those of fixed rules.  Null and empty texts have no
    spans, repeated rows each return theirs, and an empty table gives an empty one.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    found = finds(chosen)
    spans = staged(voted(placed(found)).drop("before", "gap", "value"), "personal-data-votes")
    patterns = [row.asDict() for row in spans.groupBy("kind", *FEATURES).agg(F.count("*").alias("n")).collect()]
    weights = fitted_weights(patterns, estimated(patterns))
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    odds = sum((F.coalesce(table[F.concat(F.lit(f"{name}="), F.col(name).cast("string"))], F.lit(0.0)) for name in FEATURES), F.lit(weights[""]))
    likely = ~F.col("rule") & (odds >= math.log(least_probability / (1 - least_probability)))
    # A looser find is free if the fixed ones that start before its end also end before its start.
    row = Window.partitionBy("row")
    reached = F.max(F.when(F.col("base"), F.col("end"))).over(row.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    coming = F.min(F.when(F.col("base"), F.col("start"))).over(row.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(coming, F.col("end")) >= F.col("end"))
    kept = spans.where(F.col("base") | likely).withColumn("free", free).where("base or free")
    kind_order = F.array_position(F.lit(KINDS), F.col("kind"))
    grouped = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind_order.alias("order"), "start", "end", "kind", "base"))).alias("s"))
    listed = F.transform(F.coalesce("s", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return found.select("row", "doc_id").join(grouped, "row", "left").select("doc_id", listed.alias("spans"))
