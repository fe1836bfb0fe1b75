"""Secrets in text: known forms by pattern, others by character Markov models.

Two first-order models score each token of some length: one of random strings,
trained on the secrets that the patterns find, and one of ordinary identifiers,
trained on all other tokens.  A token that the first explains better, by a cutoff
set on secrets that neither has learned from, is a secret.
Everything is built from Spark expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.expressions import once
from plover.tables import stored

#: kind, pattern, group whose length counts, least length; of equal starts, the earlier kind comes first.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Least length of the tokens that the models score.
LEAST = 10
TOKEN = r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{%d,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CLASSES = [range(0, 26), range(26, 52), range(52, 62), range(62, 67)]
#: How identifiers go on after a small letter, a capital, a digit and a mark, as far as no text shows it.
_USUAL = [(0.7, 0.05, 0.05, 0.2), (0.4, 0.4, 0.05, 0.15), (0.05, 0.05, 0.7, 0.2), (0.4, 0.2, 0.35, 0.05)]
_USUAL_SHARE = 0.2
#: Scores from here on count as equal when the cutoff is set.
_HIGHEST = 10.0
_SPAN = "array<struct<start:int,kind:int,stop:int,text:string>>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Start, kind, stop and counted group of the leftmost non-overlapping matches, in code points; only ``wanted`` groups."""
    found = F.struct(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def placed(x: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(x["between"], i))
            stop = start + F.length(F.get(x["whole"], i))
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), F.get(x["part"], i).alias("text"))
            spans = F.concat(done["spans"], F.array(span))
            if wanted is not None:
                spans = F.when(wanted(F.get(x["part"], i)), spans).otherwise(done["spans"])
            return F.struct(stop.alias("at"), spans.alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(x["whole"]) - 1), none, add, lambda done: done["spans"])

    spans = F.when(text.rlike(pattern), once(found, placed)).otherwise(F.array().cast(_SPAN))
    return F.filter(spans, lambda s: F.length(s["text"]) >= least)


def _base(text: Column) -> Column:
    return F.array_sort(F.concat(*(_spans(text, k, *rule[1:]) for k, rule in enumerate(KINDS))))


def _steps(tokens: DataFrame) -> dict[tuple[int, int], int]:
    """How often each character of ``ALPHABET`` follows another in ``token``, which comes ``n`` times; at most 67 x 67 counts."""
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    pairs = tokens.where(F.length("token") > 1).select("token", "n", at.alias("i")).select(F.substring("token", F.col("i"), F.lit(2)).alias("pair"), "n")
    rows = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()
    return {(ALPHABET.index(r["pair"][0]), ALPHABET.index(r["pair"][1])): r["n"] for r in rows}


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio, random string to ordinary identifier, of each pair of characters, and the cutoff of their mean."""

    ratios: list[float]
    cutoff: float = 0.0

    def score(self, token: Column) -> Column:
        table = F.split(F.lit(",".join(map(repr, self.ratios))), ",").cast("array<double>")
        place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
        begin = F.struct(F.lit(0.0).alias("sum"), place(F.lit(1)).alias("last"))

        def add(s: Column, i: Column) -> Column:
            return once(place(i), lambda now: F.struct((s["sum"] + F.get(table, s["last"] * len(ALPHABET) + now)).alias("sum"), now.alias("last")))

        return F.aggregate(F.sequence(F.lit(2), F.length(token)), begin, add, lambda s: s["sum"] / (F.length(token) - 1))


def _ratios(random: dict[tuple[int, int], int], plain: dict[tuple[int, int], int]) -> list[float]:
    """Within letters of one case, digits or marks, the random model finds each
    character as likely as the others; it is mixed half and half with a uniform
    one, for alphabets not seen yet.  The ordinary one is mixed with ``_USUAL``,
    where letters follow each other as they do in either case.
    """
    kind = {c: k for k, cs in enumerate(_CLASSES) for c in cs}
    moves, leaves, after = defaultdict(int), defaultdict(int), defaultdict(int)
    for (a, b), n in random.items():
        moves[kind[a], kind[b]] += n
        leaves[kind[a]] += n
    # A pair that came once may stem from a secret that no pattern knows.
    plain = {pair: n for pair, n in plain.items() if n > 1}
    letters, letter_after = defaultdict(int), defaultdict(int)
    for (a, b), n in plain.items():
        after[a] += n
        if kind[a] < 2 and kind[b] < 2:
            letters[a % 26, b % 26] += n
            letter_after[a % 26] += n
    size = len(ALPHABET)

    def ratio(a: int, b: int) -> float:
        within = 1 / len(_CLASSES[kind[b]])
        same = (letters[a % 26, b % 26] + 1) / (letter_after[a % 26] + 26) if kind[a] < 2 and kind[b] < 2 else within
        usual, weight = _USUAL[kind[a]][kind[b]] * (same + within) / 2, max(_USUAL_SHARE, 20 / (after[a] + 20))
        ordinary = (1 - weight) * plain.get((a, b), 0) / max(after[a], 1) + weight * usual
        return math.log((moves[kind[a], kind[b]] + 1) / (leaves[kind[a]] + 4) * within / 2 + 0.5 / size) - math.log(ordinary)

    return [ratio(a, b) for a in range(size) for b in range(size)]


def _cutoff(scores: DataFrame) -> float:
    """Half of what at least 19 of 20 known secrets score; never below 0, where both models are equally likely.

    ``scores`` (score) is counted in steps of a hundredth, all from ``_HIGHEST`` on together.
    """
    step = F.floor(F.least(F.greatest("score", F.lit(0.0)), F.lit(_HIGHEST)) * 100)
    counts = scores.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy("step").collect()
    missed, allowed = 0, sum(r["n"] for r in counts) / 20
    for r in counts:
        missed += r["n"]
        if missed > allowed:
            return r["step"] / 200
    return 0.0


def train(docs: DataFrame) -> SecretModel:
    """Learn from the whole texts of all documents.

    What the patterns find are samples of random strings, all tokens outside of
    that samples of identifiers.  One token in five is kept out of the models, and
    secrets among those set the cutoff.  Only counts of character pairs and scores leave Spark.
    """
    text, known = F.col("text"), "|".join(k[1] for k in KINDS)
    rest = F.regexp_replace(text, known, " ")
    tokens = F.concat(
        F.transform(_base(text), lambda s: F.struct(F.lit(True).alias("secret"), s["text"].alias("token"))),
        F.transform(F.regexp_extract_all(rest, F.lit(TOKEN % 3), F.lit(0)), lambda t: F.struct(F.lit(False).alias("secret"), t.alias("token"))))
    seen = stored(docs.select(F.explode(tokens).alias("t")).groupBy("t.secret", "t.token").agg(F.count("*").alias("n")))
    kept_out = F.pmod(F.xxhash64("token"), F.lit(5)) == 0
    learned = seen.where(~kept_out)
    model = SecretModel(_ratios(_steps(learned.where("secret")), _steps(learned.where("NOT secret"))))
    scored = seen.where(F.col("secret") & kept_out & F.col("token").rlike(f"^[A-Za-z0-9+/_=-]{{{LEAST},}}$")).select(model.score(F.col("token")).alias("score"))
    return SecretModel(model.ratios, _cutoff(scored))


def find_secrets(text: Column, model: SecretModel) -> Column:
    """All spans in ``text`` (null: none) as start, kind, stop and text, by start and kind.

    Kinds 0 to 2 are those of ``KINDS``; kind 3 are tokens that only the models
    find, which never overlap the others.
    """
    text = F.coalesce(text, F.lit(""))
    random = lambda token: model.score(token) > model.cutoff

    def more(base: Column) -> Column:
        free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
        return F.array_sort(F.concat(base, F.filter(_spans(text, len(KINDS), TOKEN % LEAST, 0, LEAST, random), free)))

    return once(_base(text), more)


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS), F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``: counts by kind, a digest of the pattern spans, and all spans.

    A span is kind:start:end in code points, end exclusive; null and empty texts
    have none.  Other columns of ``docs`` are neither read nor returned.
    """
    found = docs.select("doc_id", find_secrets(F.col("text"), train(docs)).alias("found"))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("found", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{rule[0]}") for k, rule in enumerate(KINDS)),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs``, all rows and columns, with each secret in ``text`` replaced; overlapping ones by one mask.

    ``n_chars``, if there is such a column, follows the new text.
    """
    text = F.col("text")

    def masked(spans: Column) -> Column:
        def put(done: Column, s: Column) -> Column:
            new = s["start"] >= done["at"]
            out = F.when(new, F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).otherwise(done["out"])
            return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), out.alias("out"))

        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
        return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, begin, put, rest))

    out = docs.withColumn("text", once(find_secrets(text, train(docs)), masked))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
