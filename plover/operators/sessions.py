"""Visits: a visitor's events up to a pause, without gathering any visitor's events in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause than this starts a new session.
PAUSE = "30 minutes"


def session_starts(events: DataFrame, visitor: str, time: str, pause: str = PAUSE) -> DataFrame:
    """visitor, slot and session_start: the session that all events of a visitor within a slot belong to.

    Slots are as long as the pause, so events of one slot are never parted.  A
    new session starts where a slot's first event lies more than the pause after
    the last event before it.  Only first and last times are compared: a busy
    visitor gives one row per slot, however many events it has.
    """
    slots = events.groupBy(visitor, F.window(time, pause).start.alias("slot")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    order = Window.partitionBy(visitor).orderBy("slot")
    before = F.lag("last").over(order)
    started = slots.withColumn("started", F.when(before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {pause}")), F.col("first")))
    return started.select(visitor, "slot", F.last("started", ignorenulls=True).over(order).alias("session_start"))


def web_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per visit of a client address, from web events with event_ts.

    Events are first summed up per slot and url, then joined to their session.
    """
    events = events.where(F.col("event_ts").isNotNull())
    place = F.struct("event_ts", "host", "source", "offset")
    pages = events.groupBy("remote_ip", F.window("event_ts", pause).start.alias("slot"), "url").agg(
        F.count(F.lit(1)).alias("events"), F.sum("body_bytes").alias("bytes"), F.min(place).alias("first"), F.max(place).alias("last"))
    starts = session_starts(events, "remote_ip", "event_ts", pause).withColumnsRenamed({"remote_ip": "ip", "slot": "at"})
    known = F.col("url").isNotNull()
    return (pages.join(starts, F.col("remote_ip").eqNullSafe(F.col("ip")) & (F.col("slot") == F.col("at")))
            .groupBy("remote_ip", "session_start").agg(
                F.max("last.event_ts").alias("session_end"), F.sum("events").alias("events"), F.count_distinct("url").alias("urls"),
                F.min_by("url", F.when(known, F.col("first"))).alias("entry_url"), F.max_by("url", F.when(known, F.col("last"))).alias("exit_url"),
                F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def page_moves(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """How often each url follows another within a visit, and in how many visits.

    Events without a url are no pages, but they keep a visit going.  Pages are put
    in order within each minute; only the first and last page of a minute are
    compared across minutes, so a busy visitor is spread over many tasks.
    ``events`` is read several times.
    """
    events = events.where(F.col("event_ts").isNotNull())
    place = F.struct("event_ts", "host", "source", "offset")
    pages = events.where(F.col("url").isNotNull()).select(
        "remote_ip", F.window("event_ts", pause).start.alias("slot"), F.date_trunc("minute", "event_ts").alias("minute"), "url", place.alias("place"))
    before = F.lag("url").over(Window.partitionBy("remote_ip", "minute").orderBy("place"))
    starts = session_starts(events, "remote_ip", "event_ts", pause).withColumnsRenamed({"remote_ip": "ip", "slot": "at"})

    def in_session(rows: DataFrame) -> DataFrame:
        return rows.join(starts, F.col("remote_ip").eqNullSafe(F.col("ip")) & (F.col("slot") == F.col("at"))).drop("ip", "at")

    pair = ["from_url", "to_url"]
    within = (pages.withColumn("from_url", before).where(F.col("from_url").isNotNull()).withColumnRenamed("url", "to_url")
              .groupBy("remote_ip", "slot", *pair).agg(F.count(F.lit(1)).alias("moves")))
    edges = pages.groupBy("remote_ip", "slot", "minute").agg(F.min_by("url", "place").alias("to_url"), F.max_by("url", "place").alias("last"))
    left = F.lag("last").over(Window.partitionBy("remote_ip", "session_start").orderBy("minute"))
    across = in_session(edges).withColumn("from_url", left).where(F.col("from_url").isNotNull()).withColumn("moves", F.lit(1).cast("long"))
    columns = ["remote_ip", "session_start", *pair, "moves"]
    visits = in_session(within).select(columns).unionByName(across.select(columns)).groupBy(columns[:-1]).agg(F.sum("moves").alias("moves"))
    return visits.groupBy(pair).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("sessions"))


def busiest_spans(events: DataFrame, minutes: int = 10) -> DataFrame:
    """The most different urls that each client address requested within any ``minutes``, from when, and how many events it had then.

    Spans start at the client's events.  An event is the first of its url in the
    spans that start after the event before it with the same url, and not before
    it lies a whole span ahead: it adds one url from there on until it happens.
    Both windows see one row per moment of a client at most (and url), however
    many events it had.
    """
    length = minutes * 60_000_000
    at = F.unix_micros("event_ts")
    moments = events.where(F.col("event_ts").isNotNull()).groupBy("remote_ip", "url", "event_ts").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag(at).over(Window.partitionBy("remote_ip", "url").orderBy("event_ts"))
    urls = moments.where(F.col("url").isNotNull()).select("remote_ip", F.greatest(before, at - length).alias("after"), at.alias("at"))
    none = F.lit(0).cast("long")
    changes = (urls.select("remote_ip", (F.col("after") + 1).alias("at"), F.lit(1).alias("more"), none.alias("n"))
               .unionByName(urls.select("remote_ip", (F.col("at") + 1).alias("at"), F.lit(-1).alias("more"), none.alias("n")))
               .unionByName(moments.select("remote_ip", at.alias("at"), F.lit(0).alias("more"), "n"))
               .groupBy("remote_ip", "at").agg(F.sum("more").alias("more"), F.sum("n").alias("n")))
    client = Window.partitionBy("remote_ip").orderBy("at")
    spans = changes.withColumns({"urls": F.sum("more").over(client), "requests": F.sum("n").over(client.rangeBetween(0, length - 1))})
    best = F.max_by(F.struct("urls", "at", "requests"), F.struct("urls", -F.col("at")))
    return spans.where("n > 0").groupBy("remote_ip").agg(best.alias("best")).select(
        "remote_ip", "best.urls", F.timestamp_micros("best.at").alias("span_start"), "best.requests")
