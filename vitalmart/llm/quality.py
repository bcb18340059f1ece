"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Each rule is a number that grows as a text gets worse, cut into steps.  Labelled documents are the
holdout.  For every stratum (language) and rule, cutoffs are tried from the most lenient down.  An exact
binomial test asks whether the share of good documents that a cutoff rejects could still exceed the
allowed share; the sequence ends at the first cutoff for which it could.  The level is divided by the
number of strata and rules (Bonferroni), so the promise holds for all of them together.  Among the cutoffs
that qualify, the one that rejects most labelled bad documents is taken.  A rule that rejects none stays off.

Everything is made of built-in Spark expressions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmart.llm.tables import stored

SYMBOLS = "[#*$%&|<>]+"
STEPS = 50
FAR = 2**30
RULES = ("repeated_words", "symbols", "duplicate_lines", "short_words", "long_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Cutoffs = dict[str, dict[str, int]]


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts of each text, whether it fails the fixed rules, and its step under each rule.

    A null text counts as empty: all counts are 0, and it fails for having under ten words.  There is one
    row for each input row, repeated and null ids included.  Columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, lines = F.col("_words"), F.col("_lines")
    out = docs.withColumns({
        "_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "_n_lines": F.size(lines),
        "_pairs": F.zip_with(words, F.slice(words, 2, FAR), lambda a, b: F.xxhash64(a, b)),
    })
    pairs, n_windows = F.col("_pairs"), F.greatest(F.col("n_words").cast("int") - 4, F.lit(0))
    # a window's hash joins those of words 1-2 and 3-4 with word 5
    fives = F.zip_with(F.zip_with(pairs, F.slice(pairs, 3, FAR), lambda a, b: F.xxhash64(a, b)),
                       F.slice(words, 5, FAR), lambda a, b: F.xxhash64(a, b))
    out = out.withColumn("_windows", F.slice(fives, 1, n_windows))
    out = with_repeated_words(out.drop("_words", "_lines", "_pairs"))
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rules = {
        "repeated_words": F.col("n_repeat_words") / n,
        "symbols": F.col("n_symbols") / chars,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "short_words": 1 - F.col("word_chars") / n / 8,
        "long_words": F.col("word_chars") / n / 20,
    }
    step = {f"_{r}": F.greatest(F.lit(0), F.least(F.lit(STEPS), F.floor(x * STEPS))).cast("int") for r, x in rules.items()}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumns(step | {"base_failed": failed}).drop("_windows", "_n_lines")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in five-word windows found at least twice.

    ``_windows`` holds a 64-bit hash for each window.  Only texts in which one repeats are sorted.
    """
    windows, placed = F.col("_windows"), F.col("_placed")
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    df = df.withColumn("_placed", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(pairs)))
    same = lambda x, k: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
    repeated = F.array_sort(F.transform(F.filter(placed, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 5).alias("end"), (a["n"] + i + 5 - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_placed")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, allowed: float = 0.02, level: float = 0.05) -> Cutoffs:
    """The lowest rejected step of each rule in each stratum; an absent rule is off.

    ``labels`` has doc_id and quality (1 good, 0 bad; good wins if both occur).  In every stratum the rules
    together reject at most the share ``allowed`` of good documents, with confidence 1 - ``level``.
    Too few labels, or none, leave the rules off.
    """
    truth = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("_good"))
    rows = (measured.filter(~F.col("base_failed")).withColumn("_stratum", stratum())
            .select("doc_id", "_stratum", *[f"_{r}" for r in RULES]).join(truth, "doc_id"))
    steps = rows.unpivot(["_stratum", "_good"], [f"_{r}" for r in RULES], "rule", "step")
    counts = steps.groupBy("_stratum", "rule", "step").agg(
        F.count_if(F.col("_good") == 1).alias("good"), F.count_if(F.col("_good") != 1).alias("bad"))
    each = Window.partitionBy("_stratum", "rule")
    down = each.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tried = counts.select("_stratum", "rule", "step", F.sum("good").over(each).alias("n"),
                          F.sum("good").over(down).alias("k"), F.sum("bad").over(down).alias("hit"))
    share = allowed / len(RULES)
    strata = F.greatest(counts.select(F.count_distinct("_stratum")).scalar(), F.lit(1))
    proved = tried.filter((F.col("hit") > 0) & (F.col("k") < F.col("n") * share)
                          & (binomial_tail("k", "n", share) <= level / len(RULES) / strata))
    best = proved.groupBy("_stratum", "rule").agg(F.max_by("step", F.struct("hit", "step")).alias("step"))
    cutoffs: Cutoffs = {}
    for row in best.collect():  # a few numbers for each language
        cutoffs.setdefault(row["_stratum"], {})[row["rule"][1:]] = row["step"]
    return cutoffs


def binomial_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), for k below the mean.

    The terms fall off from k downwards.  Those beyond ten standard deviations are under double precision.
    """
    at, of = F.col(k).cast("double"), F.col(n).cast("double")
    top = log_factorial(of) - log_factorial(at) - log_factorial(of - at) + at * F.log(F.lit(p)) + (of - at) * F.log(F.lit(1 - p))
    reach = F.least(at, 10 * F.sqrt(of * p) + 50).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), reach), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, j: F.struct((a["term"] * (at - j) / (of - at + j + 1) * ((1 - p) / p)).alias("term"),
                              (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.exp(top) * total


def log_factorial(x: Column) -> Column:
    """ln x! by Stirling's series, taken eight steps higher where it is exact to double precision."""
    z = x + 9
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - reduce(operator.add, [F.log(x + i) for i in range(1, 9)])


def stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def judged(measured: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add ``kept``: false if the fixed rules or a cutoff of the document's stratum reject it."""
    rejects = [(stratum() == s) & (F.col(f"_{rule}") >= step) for s, rules in cutoffs.items() for rule, step in rules.items()]
    bad = reduce(operator.or_, rejects, F.col("base_failed"))
    return measured.withColumn("kept", ~bad).drop(*[f"_{r}" for r in RULES])


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, columns unchanged."""
    # written once: a filter on the verdict would otherwise be pushed down and work out every count again
    rows = stored(measures(docs.select(F.struct("*").alias("_row"), "doc_id", "lang", "text")).drop("text"), "quality")
    return judged(rows, fit_cutoffs(rows, labels)).filter("kept").select("_row.*")
