"""Toxicity scores from positive-unlabelled learning.

Only some toxic documents are known: the classifier learns from confirmed toxic
documents and from unlabelled text.  The unlabelled text holds toxic documents
too, in the proportion of the class prior; the risk estimator takes their part
out again, and is kept from falling below zero, where a flexible model would fit
noise (non-negative positive-unlabelled learning).  Documents labelled clean show
how toxic the unlabelled text is, which may be far more than the labelled part,
and where the scores of toxic documents begin.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.tables import stored

BUCKETS = 1 << 20
STEMS = (4, 7)
_MARKS = ".,;:!?\"'()[]"


def features(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Numbers of the distinct word beginnings (4 and 7 letters) of a whole text.

    ``known`` remembers numbers between calls; it is emptied when it gets large.
    """
    bare = {w.strip(_MARKS) for w in set((text or "").lower().split())}
    stems = {w[:n] for w in bare for n in STEMS}
    if len(known) > 300_000:
        known.clear()
    for s in stems.difference(known):
        known[s] = zlib.crc32(s.encode("utf-8", "replace")) % BUCKETS
    return np.unique(np.fromiter(map(known.__getitem__, stems), np.int32, len(stems)))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over hashed word features."""

    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """From 0 to 1; 0.5 and more means toxic."""
        return float(_sigmoid(np.float64(self.weights[found].sum(dtype=np.float64) + self.bias)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _boundary(toxic: np.ndarray, clean: np.ndarray, share: float) -> float:
    """The score above which as many clean documents lie as toxic ones below, where ``share`` of all are toxic."""
    scores = np.unique(np.concatenate([toxic, clean]))
    cuts = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
    missed = share * np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    blamed = (1 - share) * (1 - np.searchsorted(np.sort(clean), cuts) / len(clean))
    apart = np.abs(missed - blamed)
    best = cuts[apart == apart.min()]
    return float(best[len(best) // 2])


def _numbers(texts: DataFrame, used: np.ndarray | None = None) -> DataFrame:
    """``found``, the features of each row's text, beside its other columns; with ``used``, the places in it of those that it lists."""
    kept = [c for c in texts.columns if c != "text"]

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        place = None
        if used is not None:
            place = np.full(BUCKETS, -1, np.int32)
            place[used] = np.arange(len(used), dtype=np.int32)
        for batch in batches:
            found = [features(t, known) for t in batch["text"]]
            if place is not None:
                found = [np.sort(x[x >= 0]) for x in (place[f] for f in found)]
            yield batch[kept].assign(found=found)

    schema = ", ".join([*(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept), "found array<int>"])
    return texts.mapInPandas(numbered, schema)


def _informative(seen: np.ndarray, n_seen: int, common: np.ndarray, n_common: int, odds: float, least: float) -> np.ndarray:
    """Features that ``n_seen`` confirmed documents have far more often than ``n_common`` others (by a
    log-likelihood of ``least``), and that toxic documents account for at least half of."""
    expected = np.maximum(common, 0.5) * n_seen / n_common
    surprise = seen * np.log(np.maximum(seen, 1) / expected) - seen + expected
    return np.flatnonzero((seen >= 2) & (odds * seen >= expected) & (surprise >= least))


def _scores(found: list[np.ndarray], w: np.ndarray, b: float) -> np.ndarray:
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return np.bincount(rows, w[np.concatenate(found).astype(np.int64)], len(found)) + b


def _unlabelled_slopes(patterns: DataFrame, w: np.ndarray, b: float) -> np.ndarray:
    """One pass over all unlabelled documents: sums of the loss's slope and of a bound on its curvature, by feature, then bias, then the loss.

    Every document's part is rounded to a multiple of 2**-20, so the sums don't depend on their order.
    """
    d = len(w)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, d + 2))
        for batch in batches:
            found, n = list(batch["found"]), batch["n"].to_numpy(np.float64)
            g = _scores(found, w, b)
            size = np.array([len(x) for x in found])
            bend = np.where(np.abs(g) < 1e-6, 0.25, np.tanh(g / 2) / np.where(g == 0, 1, 2 * g)) * (size + 1)
            cols = np.concatenate(found).astype(np.int64)
            for k, part in enumerate((_sigmoid(g), bend)):
                part = np.round(part * 2**20) * n
                sums[k, :d] += np.bincount(cols, np.repeat(part, size), d)
                sums[k, d] += part.sum()
            sums[0, d + 1] += (np.round(np.logaddexp(0, g) * 2**20) * n).sum()
        used = np.flatnonzero(sums.any(axis=0))
        yield pd.DataFrame({"place": used, "slope": sums[0, used], "bend": sums[1, used]})

    out = np.zeros((2, d + 2))
    for r in patterns.mapInPandas(summed, "place long, slope double, bend double").groupBy("place").agg(F.sum("slope"), F.sum("bend")).collect():
        out[:, r[0]] = r[1], r[2]
    return out / 2**20


def fit(positive: list[np.ndarray], patterns: DataFrame, total: int, d: int, prior: float, *, passes: int = 15, shrink: float = 0.15) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk of a linear model over ``d`` features.

    With the logistic loss l, the risk is
    prior * E_pos[l(+g)] + max(0, E_unl[l(-g)] - prior * E_pos[l(-g)]).
    When the second part is negative, the step goes up along it instead of down.
    ``patterns`` (found, n) counts the ``total`` unlabelled documents by their
    features; each pass goes over all of them.  Steps follow a bound on the
    curvature, so there is no rate to choose.  Weights are never negative, so that
    long clean passages don't hide an insult, and each feature's pull falls by the
    share ``shrink`` per unit of its weight, which keeps weights finite.
    """
    w, b = np.zeros(d), float(np.log(prior / (1 - prior)))
    ahead_w, ahead_b, t = w, b, 1.0
    cols = np.concatenate(positive).astype(np.int64)
    rows = np.repeat(np.arange(len(positive)), [len(x) for x in positive])
    pull = prior * np.append(np.bincount(cols, minlength=d), len(positive)) / len(positive)
    hold = shrink * np.append(pull[:-1], 0)
    for _ in range(passes):
        slope, bend = _unlabelled_slopes(patterns, ahead_w, ahead_b) / total
        g = _scores(positive, ahead_w, ahead_b)
        if slope[d + 1] >= prior * np.logaddexp(0, g).mean():
            grad = slope[:d + 1] - pull  # the slopes of both parts on confirmed documents add up to a constant
        else:
            s = prior * _sigmoid(g) / len(g)
            grad = np.append(np.bincount(cols, s[rows], d), s.sum()) - slope[:d + 1]
        step = (grad + hold * np.append(ahead_w, 0)) / np.maximum(bend[:d + 1] + hold, 1e-12)
        new_w, new_b = np.maximum(ahead_w - np.clip(step[:-1], -2, 2), 0), ahead_b - float(np.clip(step[-1], -2, 2))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w, ahead_b = np.maximum(new_w + (t - 1) / after * (new_w - w), 0), new_b + (t - 1) / after * (new_b - b)
        w, b, t = new_w, new_b, after
    return w, b


def train(docs: DataFrame, labels: DataFrame, share: float, *, most_labelled: int = 3000, least: float = 7.0) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text); ``labels`` (doc_id, toxic) names toxic and clean ones, ``share`` of them toxic.

    Learns from at most ``most_labelled`` confirmed toxic and as many clean
    documents, those with the smallest hash of their id, and from all of ``docs``
    with a text as unlabelled ones.  Clean documents help to choose the features,
    show how toxic the unlabelled text is, and set the bias; without any, unlabelled
    text stands in for them, its toxic share is taken to be ``share``, and the bias
    stays as fitted.  Without any confirmed document every score is next to 0.
    """
    nothing = ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0)
    first = lambda kind: (labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled).withColumn("kind", F.lit(kind)))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = _numbers(texts.join(F.broadcast(first(1).unionByName(first(0))), "doc_id").select("kind", "text")).collect()
    positive, clean = ([np.array(r["found"], np.int64) for r in rows if r["kind"] == kind] for kind in (1, 0))
    if not positive or share <= 0:
        return nothing
    count = lambda own: np.bincount(np.concatenate(own), minlength=BUCKETS)
    seen = count(positive)

    def patterns(used: np.ndarray) -> tuple[DataFrame, int, int]:
        """Unlabelled documents by their ``used`` features, how many there are, and how many have any."""
        found = stored(_numbers(texts.select("text"), used).groupBy("found").agg(F.count("*").alias("n")))
        size = found.agg(F.sum("n"), F.expr("sum(n) FILTER (WHERE size(found) > 0)"), F.count("*")).first()
        return found.coalesce(1 + size[2] // 50_000), size[0] or 0, size[1] or 0

    if clean:
        used = _informative(seen, len(positive), count(clean), len(clean), share / max(1 - share, 1e-9), least)
    else:
        candidates = np.flatnonzero(seen >= 2)
        found, total, _ = patterns(candidates)
        common = np.zeros(BUCKETS)
        for r in found.select(F.explode("found").alias("place"), "n").groupBy("place").agg(F.sum("n")).collect():
            common[candidates[r[0]]] = r[1]
        used = _informative(seen, len(positive), common, total, 2 * share, least)
    if not len(used):
        return nothing
    place = np.full(BUCKETS, -1, np.int64)
    place[used] = np.arange(len(used))
    positive, clean = ([x[x >= 0] for x in (place[f] for f in own)] for own in (positive, clean))
    found, total, marked = patterns(used)
    prior = share
    if clean:
        marked_p, marked_c = (np.mean([len(x) > 0 for x in own]) for own in (positive, clean))
        if marked_p > marked_c:
            prior = (marked / total - marked_c) / (marked_p - marked_c)
    w, b = fit(positive, found, total, len(used), float(np.clip(prior, 1 / (total + 1), 0.95)))
    if clean:
        b = -_boundary(_scores(positive, w, 0.0), _scores(clean, w, 0.0), share)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w
    return ToxicityModel(weights, float(b))


def scorer(docs: DataFrame, model: ToxicityModel):
    """A function from a text column to its toxicity score; null and empty texts get the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for batch in texts:
            yield pd.Series([shared.value.score(features(t, known)) for t in batch], dtype="float64")

    return toxicity


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept out of training; so is a row without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def _learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train without the held-out documents."""
    labels = labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    docs = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    return train(docs, labels, prior)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every row of ``docs``.

    Repeated rows are scored one by one; null and empty texts get the lowest
    score.  Other columns of ``docs`` are neither read nor returned.
    """
    score = scorer(docs, _learn(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below 0.5."""
    return docs.where(scorer(docs, _learn(docs, labels))(docs["text"]) < 0.5)
