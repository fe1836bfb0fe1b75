"""Network flow records: one schema for v5 and v9, enrichment and panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.net import locality, with_address
from plover.functions.tcp import flag_label, flag_names
from plover.operators.lookups import dictionary_lookup, with_blocks_per_row
from plover.operators.ranking import broadcast_if_small, top_n
from plover.tables import stored

TAG_IP_VERSION = "__netflow_ip_version_not_recognized"
TAG_DIRECTION = "__netflow_direction_not_recognized"

NORMALIZED_COLUMNS = [
    "flow_id", "event_ts", "version", "ip_version", "src_addr", "dst_addr", "src_mask_len", "dst_mask_len",
    "next_hop", "direction", "src_port", "dst_port", "protocol", "tcp_flags", "tos", "bytes", "packets",
    "src_mac", "dst_mac", "vlan", "tags",
]

# Protocols whose ports name services: TCP, UDP, SCTP and DCCP.
PORT_PROTOCOLS = [6, 17, 132, 33]


def normalize(flows: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Map v5 and v9 records onto one flow schema, followed by the record's own ``kept`` columns."""
    v5 = F.col("version") == 5
    ipv = F.col("ip_protocol_version")
    has4 = F.col("ipv4_src_addr").isNotNull() | F.col("ipv4_dst_addr").isNotNull()
    has6 = F.col("ipv6_src_addr").isNotNull() | F.col("ipv6_dst_addr").isNotNull()
    use4 = v5 | has4 | F.coalesce(ipv == 4, F.lit(False))
    use6 = ~use4 & (has6 | F.coalesce(ipv == 6, F.lit(False)))
    d = F.col("direction")
    direction = F.when(v5, F.lit("ingress")).when(d == 0, F.lit("ingress")).when(d == 1, F.lit("egress"))
    tags = F.array_compact(F.array(
        F.when(~v5 & ~use4 & ~use6, F.lit(TAG_IP_VERSION)),
        F.when(~v5 & direction.isNull(), F.lit(TAG_DIRECTION)),
    ))

    def first(*cols: str) -> Column:
        return F.coalesce(*[F.col(c) for c in cols])

    def v5_or(v5_col: str, *v9_cols: str) -> Column:
        return F.when(v5, F.col(v5_col)).otherwise(first(*v9_cols))

    return flows.select(
        "flow_id",
        F.col("last_switched").alias("event_ts"),
        F.concat(F.lit("Netflow v"), F.col("version").cast("string")).alias("version"),
        F.when(v5, F.lit("IPv4")).when(ipv.isNotNull(), F.concat(F.lit("IPv"), ipv.cast("string"))).alias("ip_version"),
        F.when(use4, F.col("ipv4_src_addr")).when(use6, F.col("ipv6_src_addr")).alias("src_addr"),
        F.when(use4, F.col("ipv4_dst_addr")).when(use6, F.col("ipv6_dst_addr")).alias("dst_addr"),
        F.when(use4, F.col("src_mask")).when(use6, F.col("ipv6_src_mask")).alias("src_mask_len"),
        F.when(use4, F.col("dst_mask")).when(use6, F.col("ipv6_dst_mask")).alias("dst_mask_len"),
        F.when(use4, F.col("ipv4_next_hop")).alias("next_hop"),
        direction.alias("direction"),
        v5_or("l4_src_port", "l4_src_port", "tcp_src_port", "udp_src_port").alias("src_port"),
        v5_or("l4_dst_port", "l4_dst_port", "tcp_dst_port", "udp_dst_port").alias("dst_port"),
        "protocol",
        "tcp_flags",
        F.col("src_tos").alias("tos"),
        v5_or("in_bytes", "in_bytes", "out_bytes", "in_permanent_bytes").alias("bytes"),
        v5_or("in_pkts", "in_pkts", "out_pkts", "in_permanent_pkts").alias("packets"),
        first("in_src_mac", "out_src_mac").alias("src_mac"),
        first("in_dst_mac", "out_dst_mac").alias("dst_mac"),
        first("src_vlan", "dst_vlan").alias("vlan"),
        tags.alias("tags"),
        *kept,
    )


def with_locality(norm: DataFrame) -> DataFrame:
    """Add src_locality, dst_locality and flow_locality (public if either end is)."""
    out = with_address(with_address(norm, "src_addr", "_src_ip"), "dst_addr", "_dst_ip")
    out = out.withColumn("src_locality", locality(F.col("src_addr"), F.col("_src_ip"))).withColumn(
        "dst_locality", locality(F.col("dst_addr"), F.col("_dst_ip"))
    )
    return out.withColumn("flow_locality", _flow_locality()).drop("_src_ip", "_dst_ip")


def _flow_locality() -> Column:
    s, d = F.col("src_locality"), F.col("dst_locality")
    return F.when(s.isNull() & d.isNull(), F.lit(None).cast("string")).when(
        (s == "public") | (d == "public"), F.lit("public")).otherwise(F.lit("private"))


def with_protocol_name(norm: DataFrame, codes: DataFrame) -> DataFrame:
    return dictionary_lookup(norm, "protocol", codes, "code", "label", "protocol_name")


def with_service_names(df: DataFrame, services: DataFrame, ends: Sequence[str] = ("src", "dst")) -> DataFrame:
    """Add the port names of both ends, or of ``ends`` ('TCP/80 (http)' or 'TCP/8443')."""
    svc = broadcast_if_small(services.select("protocol", "port", "service").distinct())
    out = df
    for end in ends:
        s = svc.select(F.col("protocol").alias("_sp"), F.col("port").alias("_pp"), F.col("service").alias("_svc"))
        out = out.join(s, (out["protocol"] == s["_sp"]) & (out[f"{end}_port"] == s["_pp"]), "left")
        named = F.concat(
            F.col("protocol_name"), F.lit("/"), F.col(f"{end}_port").cast("string"),
            F.coalesce(F.concat(F.lit(" ("), F.col("_svc"), F.lit(")")), F.lit("")),
        )
        out = out.withColumn(
            f"{end}_port_name",
            F.when(F.col("protocol").isin(*PORT_PROTOCOLS) & F.col(f"{end}_port").isNotNull(), named),
        ).drop("_sp", "_pp", "_svc")
    return out


def with_flag_label(df: DataFrame) -> DataFrame:
    names = flag_names(F.col("tcp_flags"))
    return df.withColumn("tcp_flag_tags", names).withColumn(
        "tcp_flags_label", flag_label(F.col("tcp_flags"), F.col("tcp_flag_tags"))
    )


def _as_text(org: Column, asn: Column) -> Column:
    return (
        F.when(org.isNotNull() & asn.isNotNull(), F.concat(org, F.lit(" ("), asn.cast("string"), F.lit(")")))
        .when(org.isNotNull(), org)
        .when(asn.isNotNull(), asn.cast("string"))
    )


def with_blocks(df: DataFrame, blocks: DataFrame,
                columns: Sequence[str] = ("country", "city", "latitude", "longitude", "asn", "as_org")) -> DataFrame:
    """Add both ends' locality and ``columns`` of their containing blocks, as ``_src_country`` and so on.

    Each end is looked up per row against the broadcast block dictionary, so the
    flow table is not shuffled (see ``with_blocks_per_row``).
    """
    out = with_blocks_per_row(df, "src_addr", blocks, "_src_", list(columns))
    out = with_blocks_per_row(out, "dst_addr", blocks, "_dst_", list(columns))
    for end in ("src", "dst"):
        loc = F.when(F.col(f"{end}_addr").isNull(), F.lit(None).cast("string")).when(
            F.col(f"_{end}_private"), F.lit("private")).otherwise(F.lit("public"))
        out = out.withColumn(f"{end}_locality", loc).drop(f"_{end}_private")
    return out.withColumn("flow_locality", _flow_locality())


def with_as_labels(df: DataFrame) -> DataFrame:
    out = df
    for end in ("src", "dst"):
        loc = F.col(f"{end}_locality")
        label = F.when(loc == "private", F.lit("PRIVATE")).when(
            loc == "public", _as_text(F.col(f"_{end}_as_org"), F.col(f"_{end}_asn"))
        )
        out = out.withColumn(f"{end}_as", label)
    return out


ENRICHED_COLUMNS = [
    "flow_id", "event_ts", "ip_version", "src_addr", "dst_addr", "src_port", "dst_port", "protocol",
    "protocol_name", "bytes", "packets", "direction", "tcp_flags_label", "src_port_name", "dst_port_name",
    "src_locality", "dst_locality", "flow_locality", "geo_country", "geo_city", "src_as", "dst_as", "tags",
]

# What the flow end that a flow is placed by (the public one, the source first) gives.
_GEO = {"geo_country": "country", "geo_city": "city", "geo_latitude": "latitude", "geo_longitude": "longitude"}


def enrich(flows: DataFrame, blocks: DataFrame, services: DataFrame, codes: DataFrame,
           columns: Sequence[str] = ENRICHED_COLUMNS) -> DataFrame:
    """Raw flow records to flow events, one per record, with the wanted ``columns``.

    Columns of the record itself are among those to choose from.  Only the
    lookups that the columns need are done.
    """
    ev = normalize(flows, [c for c in columns if c in flows.columns and c not in NORMALIZED_COLUMNS])
    ends = [e for e in ("src", "dst") if f"{e}_port_name" in columns]
    if ends or "protocol_name" in columns:
        ev = with_protocol_name(ev, codes)
    if ends:
        ev = with_service_names(ev, services, ends)
    if "tcp_flags_label" in columns or "tcp_flag_tags" in columns:
        ev = with_flag_label(ev)
    geo = [c for c in _GEO if c in columns]
    owner = "src_as" in columns or "dst_as" in columns
    if geo or owner:
        ev = with_blocks(ev, blocks, [_GEO[c] for c in geo] + (["asn", "as_org"] if owner else []))
        src_pub, dst_pub = F.col("src_locality") == "public", F.col("dst_locality") == "public"
        ev = ev.select("*", *[F.when(src_pub, F.col(f"_src_{_GEO[c]}")).when(dst_pub, F.col(f"_dst_{_GEO[c]}")).alias(c)
                              for c in geo])
        if owner:
            ev = with_as_labels(ev)
    elif any(c.endswith("_locality") for c in columns):
        ev = with_locality(ev)
    return ev.select(*columns)


def _bytes(c: str = "bytes") -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def top_by_sum(ev: DataFrame, key: str, n: int, extra: dict[str, Column] | None = None) -> DataFrame:
    aggs = {"bytes": F.sum(_bytes()), "flows": F.count(F.lit(1))}
    aggs.update(extra or {})
    g = ev.where(F.col(key).isNotNull()).groupBy(key).agg(*[v.alias(k) for k, v in aggs.items()])
    return top_n(g, [F.col("bytes").desc(), F.col(key)], n)


def rate_series(flows: DataFrame, series_col: str = "protocol_name", n: int = 10,
                interval_seconds: int = 3600) -> DataFrame:
    """Per-second byte rate of the top ``n`` values of ``series_col`` per hour, gap-filled.

    The flow table is aggregated once, to bytes per (series, bucket), and that
    small result is stored; series, bucket range and grid all come from it.  The
    grid runs from the first to the last bucket holding any event; the first two
    buckets and the last are left out as incomplete.
    """
    step = F.expr(f"INTERVAL {interval_seconds} SECONDS")
    per = stored(
        flows.where(F.col("event_ts").isNotNull())
        .groupBy(series_col, F.window("event_ts", f"{interval_seconds} seconds").start.alias("bucket_start"))
        .agg(F.sum(_bytes()).alias("_bytes"))
    )
    named = per.where(F.col(series_col).isNotNull())
    totals = named.groupBy(series_col).agg(F.sum("_bytes").alias("_total"))
    series = top_n(totals, [F.col("_total").desc(), F.col(series_col)], n).select(series_col)
    bounds = per.agg(F.struct(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi")).alias("b"))
    b = bounds.select("b").scalar()
    grid = series.select(series_col, F.explode(F.sequence(b["lo"], b["hi"], step)).alias("bucket_start"))
    out = grid.join(named, [series_col, "bucket_start"], "left")
    lo2 = b["lo"] + F.expr(f"INTERVAL {2 * interval_seconds} SECONDS")
    return out.where((F.col("bucket_start") >= lo2) & (F.col("bucket_start") < b["hi"])).select(
        series_col, "bucket_start",
        F.greatest(F.coalesce(F.col("_bytes"), F.lit(0)) / F.lit(float(interval_seconds)), F.lit(0.0)).alias(
            "bytes_per_second"),
    )
