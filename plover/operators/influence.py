"""Influence in a network of mentions: being mentioned by influential users counts more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.text import mentions
from plover.tables import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def mention_pairs(tweets: DataFrame, author: str = "profile_name", text: str = "text") -> DataFrame:
    """Distinct pairs (author, mentioned), A to Z in lower case; without nameless authors and self-mentions."""
    lower = lambda name: F.translate(name, _UPPER, _UPPER.lower())
    pairs = tweets.select(lower(F.col(author)).alias("author"), F.explode(mentions(text)).alias("mentioned"))
    return pairs.select("author", lower(F.col("mentioned")).alias("mentioned")).where("author <> '' AND author <> mentioned").distinct()


def influence(pairs: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """user_name, mentioned_by and score of everyone in ``pairs`` (author, mentioned).

    A score is what a reader meets who starts anywhere, follows a random mention
    with probability ``follow`` and else starts anew, as after a user who
    mentions nobody.  Starting anew only scales all scores alike, so they are
    summed up over chains of mentions, a step longer in each pass, and scaled at
    the end.  Only users at the end of such long chains take part in a pass.

    It stops once every score is within ``error``, as a fraction, of the exact
    one.  If all last steps are between p and q times the ones before, so are all
    later ones, and what is still missing from a sum is between p / (1 - p) and
    q / (1 - q) times its last step.  Where mentions mix users well, p and q soon
    meet, and the middle of these bounds is added instead of further passes.  No
    sum is below 1, and at most follow / (1 - follow) times all last steps
    together is missing in any case.
    """
    shares = pairs.groupBy("author").agg((follow / F.count("*")).alias("share"))
    links = stored(pairs.join(shares, "author"))
    users = links.select(F.col("author").alias("user_name")).union(links.select("mentioned")).distinct()
    steps = [stored(users.select("user_name", F.lit(1.0).alias("step")))]
    while True:
        reached = links.join(steps[-1], F.col("author") == F.col("user_name")).select(
            F.col("mentioned").alias("user_name"), (F.col("share") * F.col("step")).alias("step"), F.lit(0.0).alias("before"))
        both = reached.union(steps[-1].select("user_name", F.lit(0.0), "step"))
        last = stored(both.groupBy("user_name").agg(F.sum("step").alias("step"), F.sum("before").alias("before")))
        growth = F.col("step") / F.col("before")
        p, q, most, together = last.agg(F.min(growth), F.max(growth), F.max("step"), F.sum("step")).first()
        if not most:
            break
        going_on = last.where("step > 0")
        if q < 1 and most * (q / (1 - q) - p / (1 - p)) <= error:
            steps.append(going_on.select("user_name", (F.col("step") * (1 + (p / (1 - p) + q / (1 - q)) / 2)).alias("step")))
            break
        steps.append(going_on.select("user_name", "step"))
        if together * follow / (1 - follow) <= error:
            break
    sums = stored(reduce(DataFrame.union, steps).groupBy("user_name").agg(F.sum("step").alias("score")))
    whole = sums.agg(F.sum("score")).first()[0]
    mentioned = links.groupBy(F.col("mentioned").alias("user_name")).agg(F.count("*").alias("mentioned_by"))
    return sums.join(mentioned, "user_name", "left").select(
        "user_name", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"), (F.col("score") / F.lit(whole)).alias("score"))
