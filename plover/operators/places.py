"""Resolving free-text locations against a gazetteer of places.

Each distinct location is lower-cased and split into words; every run of one to
three consecutive words is a candidate phrase, matched to the gazetteer by an
equi-join (whole words only, never substring search).  Resolution runs once
per distinct location and is joined back, because locations repeat heavily.
The gazetteer is a fixed dictionary and is broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.text import place_words
from plover.operators.plan import join_resolved
from plover.operators.ranking import broadcast_if_small

MAX_PHRASE_WORDS = 3

_NGRAMS = f"""
flatten(transform(sequence(1, least({MAX_PHRASE_WORDS}, size(_words))), n ->
  transform(sequence(0, size(_words) - n), i ->
    named_struct('pos', i, 'len', n, 'phrase', array_join(slice(_words, i + 1, n), ' ')))))
"""


def candidate_phrases(locations: DataFrame, loc_col: str) -> DataFrame:
    """(location, pos, len, phrase) for every 1- to 3-word run of each location."""
    words = locations.select(loc_col, place_words(F.col(loc_col)).alias("_words")).where(F.size("_words") > 0)
    return words.select(loc_col, F.inline(F.expr(_NGRAMS)))


def _matches(df: DataFrame, loc_col: str, places: DataFrame, kinds: list[str]) -> DataFrame:
    locs = df.select(loc_col).where(F.col(loc_col).isNotNull() & (F.col(loc_col) != "")).distinct()
    gaz = broadcast_if_small(
        places.where(F.col("kind").isin(*kinds)).select("phrase", "kind", "name", "country", "priority")
    )
    return candidate_phrases(locs, loc_col).join(gaz, "phrase")


def resolve_countries(df: DataFrame, loc_col: str, places: DataFrame) -> DataFrame:
    """(location, country): the first country each distinct location names or implies.

    A named country beats a city; then the earliest first word, the longer
    phrase, the lower priority and the country name decide.
    """
    m = _matches(df, loc_col, places, ["country", "city"])
    order = F.struct(
        (F.col("kind") != "country").cast("int"), F.col("pos"), -F.col("len"), F.col("priority"), F.col("country")
    )
    return m.groupBy(loc_col).agg(F.min_by("country", order).alias("country"))


def location_country(df: DataFrame, loc_col: str, places: DataFrame, out_col: str = "country") -> DataFrame:
    """``df`` with ``out_col``: the resolved country of ``loc_col``, '' when none."""
    resolved = resolve_countries(df, loc_col, places).withColumnRenamed("country", "_resolved")
    return join_resolved(df, resolved, loc_col).withColumn(out_col, F.coalesce("_resolved", F.lit(""))).drop(
        "_resolved"
    )


def resolve_context(df: DataFrame, loc_col: str, places: DataFrame) -> DataFrame:
    """(location, countries, regions, cities) for each distinct non-empty location.

    Every matching gazetteer row counts, phrases inside longer matches included.
    The per-location list is bounded by the location's own word count.
    """
    m = _matches(df, loc_col, places, ["country", "region", "city"])
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("pos"), -F.col("len"), F.col("priority"), F.col("name"), F.col("kind"),
                                F.col("country")))
    )

    def names(kinds: list[str], field: str):
        picked = F.filter(ordered, lambda x: x["kind"].isin(*kinds) & x[field].isNotNull())
        return F.array_distinct(F.transform(picked, lambda x: x[field]))

    return m.groupBy(loc_col).agg(
        names(["country", "city"], "country").alias("countries"),
        names(["region"], "name").alias("regions"),
        names(["city"], "name").alias("cities"),
    )


def place_context(df: DataFrame, loc_col: str, places: DataFrame) -> DataFrame:
    """``df`` with countries, regions and cities lists (empty when nothing is found)."""
    empty = F.array().cast("array<string>")
    ctx = resolve_context(df, loc_col, places).select(
        loc_col,
        F.col("countries").alias("_countries"),
        F.col("regions").alias("_regions"),
        F.col("cities").alias("_cities"),
    )
    out = join_resolved(df, ctx, loc_col)
    return (
        out.withColumn("countries", F.coalesce("_countries", empty))
        .withColumn("regions", F.coalesce("_regions", empty))
        .withColumn("cities", F.coalesce("_cities", empty))
        .drop("_countries", "_regions", "_cities")
    )
