"""Quality rules whose cutoffs keep good documents with a stated certainty.

Each rule rejects documents in which something happens too often per word.  The
cutoffs of all rules are lowered together, step by step, as long as an exact
binomial test on labelled documents shows that they reject no more than a given
share of good ones, separately for each language.  Everything is built from Spark
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.expressions import once
from plover.tables import stored

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: What each rule counts per word; levels of a share are half powers of two, from 2 ** -10 on.
RULES = {"symbols": "n_symbols", "copied lines": "n_dup_lines", "repeated words": "n_repeat_words", "exclamations": "n_exclamations", "letters": "word_chars"}
LEVELS = 32
#: Half powers of two between the usual letters per word and too many.
_LONGER = 3


def _count(text: Column, characters: str) -> Column:
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c))
    return (F.length(text) - F.length(rest)).cast("long")


def _repeated(words: Column) -> Column:
    """How many words lie in 5-word windows that occur twice or more."""
    def marked(hashes: Column) -> Column:
        def covered(at: Column) -> Column:
            step = lambda x, i: F.when(i + 1 < F.size(at), F.least(F.lit(5), F.get(at, i + 1) - x)).otherwise(5)
            return F.aggregate(F.transform(at, step), F.lit(0), lambda s, x: s + x)

        def twice(sorted_: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(sorted_, i + 1)["h"] == x["h"], F.lit(False)) | (
                (i > 0) & (F.get(sorted_, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))
            return F.sort_array(F.transform(F.filter(sorted_, same), lambda x: x["i"]))

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(once(once(placed, twice), covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5))))
    return F.when(F.size(words) > 5, once(windows, marked)).otherwise(0).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``docs``, with doc_id and lang ('' for null or none).

    Words are runs without ASCII white space.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    by_words = once(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", lang.alias("lang"), by_words.alias("w"), (F.length(text) - _count(text, _SPACE)).cast("long").alias("word_chars"),
        _count(text, _SYMBOLS).alias("n_symbols"), _count(text, "!").alias("n_exclamations"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "w.*", "word_chars", "n_symbols", "n_exclamations", "n_dup_lines")


def _level(count: str) -> Column:
    """0 for none, else 1 to ``LEVELS`` by the count per word."""
    share = F.col(count) / F.greatest("n_words", F.lit(1))
    return F.when(F.col(count) == 0, 0).otherwise(F.greatest(F.lit(1), F.least(F.lit(LEVELS), F.floor(2 * F.log2(share)) + 21))).cast("int")


def _log_factorial(n: Column) -> Column:
    """ln(n!), from a table below 10 and by Stirling's series from there, to 12 digits."""
    small = F.array(*(F.lit(math.lgamma(i + 1)) for i in range(10)))
    x = F.greatest(n, F.lit(10)).cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n < 10, F.get(small, n.cast("int"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of a binomial variable with n trials, for k below n * p; 1 from there on.

    Sums probabilities from k down, as far as they count in double precision.
    """
    at_k = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 50)

    def add(s: Column, j: Column) -> Column:
        term = s["term"] * (k - j + 1) * (1 - p) / ((n - k + j) * p)
        return F.struct((s["sum"] + term).alias("sum"), term.alias("term"))

    one = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))
    total = F.when(terms < 1, 1.0).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(terms, F.lit(1))), one, add, lambda s: s["sum"]))
    return F.when(k < n * p, F.exp(at_k) * total).otherwise(1.0)


def _strictness(typical: Column) -> Column:
    """The loosest step at which a measured document is rejected, 0 for none.

    Step t rejects what reaches level t in any rule.  Every text has letters, so
    their rule starts ``_LONGER`` levels above the ``typical`` one of the language.
    """
    levels = {r: _level(c) for r, c in RULES.items()}
    letters = levels.pop("letters")
    return F.greatest(*levels.values(), F.when(letters >= typical + _LONGER, letters).otherwise(0))


def cutoffs(good: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """lang and the strictest safe step, from the steps (lang, step) that reject documents labelled good.

    With probability 1 - ``error``, all rules together reject at most the share
    ``risk`` of good documents in every language.  Steps are tested from the
    loosest on, up to the first that fails, so only the number of languages
    divides the level of a test.  A language without a safe step is left out.
    """
    seen = good.groupBy("lang", "step").agg(F.count("*").alias("n"))
    by_lang = seen.groupBy("lang").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("at"))
    grid = by_lang.select("lang", "n", "at", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("step"))
    above = F.sum(F.coalesce(F.try_element_at("at", F.col("step")), F.lit(0))).over(Window.partitionBy("lang").orderBy(F.desc("step")))
    level = error / max(by_lang.count(), 1)
    # The share rejected only grows from step to step, so no step after a failed one passes.
    return grid.withColumn("rejected", above).where(binomial_tail(F.col("rejected"), F.col("n"), risk) <= level).groupBy("lang").agg(F.min("step").alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    Texts of under 10 words or with over a fifth of repeated words fail at once;
    the others are kept unless a rule's level reaches their language's cutoff.  ``labels``
    names good documents by quality 1; without enough of them, no rule rejects.
    Repeated rows are judged alike; columns other than doc_id, text and lang are ignored.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(measures(docs).withColumn("base_failed", failed))
    known = labels.where("quality = 1").select("doc_id").distinct()
    passed = measured.where("NOT base_failed")
    # Documents that are not tested say what is typical, so the steps don't depend on those that are.
    typical = passed.join(known, "doc_id", "left_anti").groupBy("lang").agg(F.median(_level(RULES["letters"])).alias("typical"))
    step = _strictness(F.col("typical")).alias("step")
    good = passed.join(known, "doc_id", "left_semi").join(F.broadcast(typical), "lang", "left").select("lang", step)
    limits = typical.join(cutoffs(good), "lang", "full")
    return measured.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(step < F.col("cutoff"), F.lit(True))).alias("kept"))
