"""Personal data: strict patterns, and further spans that several weak labelers agree on.

Strict patterns find emails, IP addresses, payment cards and phone numbers.  Looser patterns propose more
spans, such as phone numbers without a country code.  Labelers vote on every span: its form, the words before
it (context), and lists of known prefixes and endings (gazetteer).  Expectation-maximisation estimates from the
votes alone how reliable each labeler is.  The resulting probabilities train a span classifier, which
decides about the proposed spans.  Strict ones always stay.

Everything is made of built-in Spark expressions.  Patterns use possessive quantifiers, and start only where
a run begins, so long runs of digits or letters take linear time.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9.+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT = {
    "email": r"(?i)(?:e-?mail|contact|write\s+to|reach|correo|courriel)\W*\w*\W*$",
    "ip": r"(?i)(?:\bip\b|host|server|address|from|client)\W*\w*\W*$",
    "card": r"(?i)(?:card|visa|master|amex|payment|credit|debit|karte|carte|tarjeta)\W*\w*\W*$",
    "phone": r"(?i)(?:phone|\btel|call|mobile|cell|fax|dial|telefon|t.l.phone|tel.fono)\W*\w*\W*$",
}
AGAINST = r"(?i)(?:version|order|invoice|isbn|issn|page|part|serial|section|chapter|article|no\.|nr\.?|#)\W*$"
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
VOTERS = ("form", "context", "gazetteer")
SPAN = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:array<int>,shape:int>>"


def spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass the kind's test, with the labelers' votes.

    Offsets count code points and the end is exclusive.  Votes are 1 for, 2 against, 0 for none.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<m:string,before:string,start:int>>").alias("out"))

    def placed(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["g"])
        found = F.struct(x["m"].alias("m"), F.right(x["g"], F.lit(30)).alias("before"), begin.alias("start"))
        return F.struct((begin + F.length(x["m"])).alias("at"),
                        F.when(passes(kind, x["m"], strict), F.array_append(a["out"], found)).otherwise(a["out"]).alias("out"))

    def voted(x: Column) -> Column:
        context = F.when(x["before"].rlike(AGAINST), 2).when(x["before"].rlike(CONTEXT[kind]), 1).otherwise(0)
        known = F.when(x["m"].rlike(GAZETTEER[kind]), 1).otherwise(2)
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"].alias("start"),
                        (x["start"] + F.length(x["m"])).alias("end"), F.lit(strict).alias("strict"),
                        F.array(F.lit(1 if strict else 0), context, known).alias("votes"),
                        F.least(F.length(x["m"]) / 4, F.lit(9)).cast("int").alias("shape"))

    return F.transform(F.aggregate(pieces, start, placed, lambda a: a["out"]), voted).cast(SPAN)


def passes(kind: str, match: Column, strict: bool) -> Column:
    digits = F.regexp_replace(match, "[^0-9]+", "")
    if not strict or kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = reduce(operator.add, [F.substring(padded if i % 2 == 0 else doubled, i, 1).cast("int") for i in range(1, 21)])
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def found(docs: DataFrame) -> DataFrame:
    """Add ``base`` (strict spans, by kind and start) and ``more`` (proposed spans that touch none of them)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(SPAN)
    worth = {"email": text.contains("@"), "phone": text.contains("+")}
    digit = text.rlike("[0-9]")
    base = F.concat(*[F.when(worth.get(k, digit), spans(text, k, STRICT[k], True)).otherwise(none) for k in KINDS])
    more = F.concat(F.when(text.rlike(r"[(\[]at[)\]]"), spans(text, "email", LOOSE["email"], False)).otherwise(none),
                    F.when(digit, spans(text, "phone", LOOSE["phone"], False)).otherwise(none))
    out = docs.withColumns({"base": base, "_more": more})
    free = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return out.withColumn("more", F.filter("_more", free)).drop("_more")


def reliabilities(votes: DataFrame, rounds: int = 25) -> DataFrame:
    """Estimate from votes alone how likely each combination of votes marks personal data.

    ``votes`` has votes and n, one row for each combination (at most 3 to the number of labelers).  The
    model has a share of true spans and, for each labeler, how often it votes each way on true and on
    false ones.  Returns votes and probability.
    """
    size = 3 * len(VOTERS)
    one = votes.agg(F.collect_list(F.struct("votes", "n")).alias("rows"))
    rows = F.col("rows")
    first = F.struct(F.lit(0.5).alias("p"), F.array(*[F.lit(x) for x in (0.3, 0.6, 0.1) * len(VOTERS)]).alias("t"),
                     F.array(*[F.lit(x) for x in (0.4, 0.2, 0.4) * len(VOTERS)]).alias("f"))

    def chance(a: Column, v: Column) -> Column:
        yes = reduce(operator.mul, [F.get(a["t"], F.get(v, j) + 3 * j) for j in range(len(VOTERS))], a["p"])
        no = reduce(operator.mul, [F.get(a["f"], F.get(v, j) + 3 * j) for j in range(len(VOTERS))], 1 - a["p"])
        return yes / (yes + no)

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda s, r: s + value(r))

    def step(a: Column, _: Column) -> Column:
        weigh = lambda r: F.struct(r["votes"].alias("votes"), (r["n"] * chance(a, r["votes"])).alias("yes"), r["n"].cast("double").alias("n"))

        def update(w: Column) -> Column:
            yes, both = total(w, lambda r: r["yes"]), total(w, lambda r: r["n"])
            cell = lambda value, whole: F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda c: (total(
                w, lambda r: F.when(F.get(r["votes"], F.floor(c / 3).cast("int")) == c % 3, value(r)).otherwise(0.0)) + 0.5) / (whole + 1.5))
            return F.struct(((yes + 1) / (both + 2)).alias("p"), cell(lambda r: r["yes"], yes).alias("t"),
                            cell(lambda r: r["n"] - r["yes"], both - yes).alias("f"))

        return F.get(F.transform(F.array(F.transform(rows, weigh)), update), 0)

    fitted = one.withColumn("model", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, step))
    return fitted.select("model", F.explode("rows").alias("r")).select(
        "r.votes", chance(F.col("model"), F.col("r.votes")).alias("probability"))


def classifier(found_spans: DataFrame) -> dict[tuple[str, int], float]:
    """Train a naive Bayes span classifier on the probabilities: log-odds for each value of each feature."""
    one = found_spans.select(F.explode(F.concat("base", "more")).alias("s")).select("s.*")
    counts = one.groupBy("kind", "shape", "votes").agg(F.count("*").alias("n"))
    chances = reliabilities(counts.groupBy("votes").agg(F.sum("n").alias("n")))
    names = ("kind", "shape", *VOTERS)
    values = ["kind", "shape", *[F.get("votes", F.lit(j)) for j in range(len(VOTERS))]]
    cells = counts.join(chances, "votes").select("n", "probability", F.explode(F.create_map(
        *[x for name, v in zip(names, values) for x in (F.lit(name), F.col(v) if isinstance(v, str) else v)])).alias("feature", "value"))
    yes, all_ = F.sum(F.col("n") * F.col("probability")), F.sum("n")
    rows = cells.groupBy("feature", "value").agg(yes.alias("yes"), (all_ - yes).alias("no")).collect()  # under 40 rows
    kinds = [r for r in rows if r["feature"] == "kind"]
    prior_yes, prior_no = sum(r["yes"] for r in kinds) + 1, sum(r["no"] for r in kinds) + 1
    from math import log

    odds = {(r["feature"], r["value"]): log((r["yes"] + 0.5) / prior_yes) - log((r["no"] + 0.5) / prior_no) for r in rows}
    return odds | {("prior", 0): log(prior_yes / prior_no)}


def detected(found_spans: DataFrame, odds: dict[tuple[str, int], float], least: float = 2.2) -> DataFrame:
    """Replace ``more`` by the proposed spans whose log-odds reach ``least`` (about nine in ten)."""
    if not odds:
        return found_spans
    table = F.create_map(*[F.lit(x) for (name, value), w in odds.items() for x in (f"{name}{value}", w)])
    weight = lambda name, value: F.coalesce(F.element_at(table, F.concat(F.lit(name), value.cast("string"))), F.lit(0.0))
    score = lambda s: reduce(operator.add, [weight(v, F.get(s["votes"], j)) for j, v in enumerate(VOTERS)],
                             weight("prior", F.lit(0)) + weight("kind", s["kind"]) + weight("shape", s["shape"]))
    return found_spans.withColumn("more", F.filter("more", lambda s: score(s) >= least))


def written(items: Column) -> Column:
    """Spans as text: kind:start:end by kind and start, comma-joined."""
    ordered = F.array_sort(F.transform(items, lambda s: F.struct(s["kind"].alias("k"), s["start"].alias("s"), s["end"].alias("e"))))
    name = lambda k: F.get(F.array(*[F.lit(x) for x in KINDS]), k)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s["k"]), s["s"], s["e"])), ",")


def masked(docs: DataFrame, odds: dict[tuple[str, int], float]) -> DataFrame:
    """The documents with each detected span replaced by its kind in brackets; other columns as they are."""
    out = detected(found(docs.select(F.struct("*").alias("_row"), "text")), odds)
    ordered = F.array_sort(F.transform(F.concat("base", "more"), lambda s: F.struct(s["start"].alias("s"), s["end"].alias("e"), s["kind"].alias("k"))))
    name = lambda k: F.get(F.array(*[F.lit(f"[{x}]") for x in KINDS]), k)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["e"]).alias("at"),
        F.when(s["s"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.array(
            F.substring(F.col("text"), a["at"] + 1, s["s"] - a["at"]), name(s["k"])))).alias("out"))
    parts = F.aggregate("_spans", begin, step, lambda a: F.concat(
        F.array_join(a["out"], ""), F.substring(F.col("text"), a["at"] + 1, F.lit(2**31 - 1))))
    out = out.withColumn("_spans", ordered)
    text = F.when(F.size("_spans") > 0, parts).otherwise(F.col("text"))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])
