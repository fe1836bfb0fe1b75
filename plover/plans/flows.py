"""Network flow jobs over a folder of tables: normalization, enrichment, panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover import tables
from plover.functions.utc import utc_date, utc_text
from plover.operators import bandwidth, flows, nested
from plover.operators.ranking import top_n
from plover.sinks import index


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "flow_records", spread=True)


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "protocol_codes")


def flow_normalize(spark: SparkSession, root: str) -> DataFrame:
    return flows.normalize(_flows(spark, root))


def cidr_locality(spark: SparkSession, root: str) -> DataFrame:
    return flows.with_locality(flow_normalize(spark, root)).select(
        "flow_id", "src_locality", "dst_locality", "flow_locality")


def dictionary_lookup(spark: SparkSession, root: str) -> DataFrame:
    return flows.with_protocol_name(flow_normalize(spark, root), _codes(spark, root)).select(
        "flow_id", "protocol", "protocol_name")


def service_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    named = flows.with_protocol_name(flow_normalize(spark, root), _codes(spark, root))
    return flows.with_service_names(named, tables.read_table(spark, root, "service_ports")).select(
        "flow_id", "src_port_name", "dst_port_name")


def tcp_flag_tags(spark: SparkSession, root: str) -> DataFrame:
    return flows.with_flag_label(_flows(spark, root).select("flow_id", "tcp_flags")).select(
        "flow_id", "tcp_flags", "tcp_flag_tags", "tcp_flags_label")


def as_label(spark: SparkSession, root: str) -> DataFrame:
    blocks = tables.read_table(spark, root, "ip_blocks")
    return flows.with_as_labels(flows.with_blocks(flow_normalize(spark, root), blocks)).select(
        "flow_id", "src_as", "dst_as")


def flow_events(spark: SparkSession, root: str, columns: Sequence[str] = flows.ENRICHED_COLUMNS) -> DataFrame:
    """Flow events, one per flow record, enriched as far as ``columns`` need it."""
    return flows.enrich(
        _flows(spark, root), tables.read_table(spark, root, "ip_blocks"),
        tables.read_table(spark, root, "service_ports"), _codes(spark, root), columns,
    )


def flow_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flow events written partitioned by UTC day of event_ts."""
    path = f"{tables.new_run_dir(spark, 'flow_enrich')}/events"
    write_flow_events(flow_events(spark, root), path)
    return spark.read.parquet(path).select(*flows.ENRICHED_COLUMNS)


def write_flow_events(ev: DataFrame, path: str) -> None:
    ev.withColumn("day", utc_date(F.col("event_ts"))).write.mode("overwrite").partitionBy("day").parquet(path)


_NETFLOW_FIELDS = [
    *[c for c in flows.NORMALIZED_COLUMNS if c not in ("flow_id", "event_ts", "tags")],
    "first_switched", "last_switched", "tcp_flag_tags", "protocol_name", "tcp_flags_label", "src_port_name",
    "dst_port_name", "src_locality", "dst_locality", "flow_locality",
]


def flow_documents(ev: DataFrame) -> DataFrame:
    """Nested search documents of flow events: one index per UTC day of receipt, the flow's id as id.

    Null fields, empty lists and empty objects are left out.
    """
    def field(c: str) -> Column:
        kind = ev.schema[c].dataType.typeName()
        if kind == "timestamp":
            return utc_text(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        return F.when(F.size(c) > 0, F.col(c)) if kind == "array" else F.col(c)

    def fields(**named: Column) -> Column:
        """An object, or null when all of its fields are."""
        return F.when(F.coalesce(*[c.cast("string") for c in named.values()]).isNotNull(),
                      F.struct(*[c.alias(k) for k, c in named.items()]))

    src_pub, dst_pub = F.col("src_locality") == "public", F.col("dst_locality") == "public"
    document = F.struct(
        field("received_ts").alias("@timestamp"),
        F.col("exporter").alias("host"),
        field("tags").alias("tags"),
        F.struct(*[field(c).alias(c) for c in _NETFLOW_FIELDS]).alias("netflow"),
        fields(autonomous_system=F.col("src_as")).alias("geoip_src"),
        fields(autonomous_system=F.col("dst_as")).alias("geoip_dst"),
        fields(country_name=F.col("geo_country"), city_name=F.col("geo_city"),
               location=fields(lat=F.col("geo_latitude"), lon=F.col("geo_longitude")),
               autonomous_system=F.when(src_pub, F.col("src_as")).when(dst_pub, F.col("dst_as"))).alias("geoip"),
    )
    return ev.select(
        F.concat(F.lit("netflow-"), utc_text(F.col("received_ts"), "yyyy.MM.dd")).alias("index_name"),
        F.col("flow_id").cast("string").alias("doc_id"),
        F.to_json(document).alias("document"),
    )


def flow_documents_daily(spark: SparkSession, root: str) -> DataFrame:
    """Write nested flow documents to per-day indexes, replacing those with the same id."""
    path = f"{tables.new_run_dir(spark, 'flow_documents_daily')}/index"
    ev = flow_events(spark, root, [
        "flow_id", "received_ts", "exporter", "tags", *_NETFLOW_FIELDS, "src_as", "dst_as", "geo_country", "geo_city",
        "geo_latitude", "geo_longitude"])
    index.write_index(flow_documents(ev), path)
    return index.read_index(spark, path).select("index_name", "doc_id", "document")


def flow_bandwidth_billing(spark: SparkSession, root: str) -> DataFrame:
    """Mean, 95th percentile and peak of each exporter's five-minute load, in bits per second."""
    sent = flows.normalize(_flows(spark, root), ["exporter", "first_switched", "last_switched"])
    return bandwidth.billable(sent.select("exporter", "first_switched", "last_switched", "bytes"))


def terms_top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return flows.top_by_sum(flow_events(spark, root, ["dst_port_name", "bytes"]), "dst_port_name", n).select("rank", "dst_port_name", "bytes", "flows")


def metrics_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    ev = flow_events(spark, root, ["src_addr", "dst_addr", "bytes", "packets"]).where(
        F.col("src_addr").isNotNull() & F.col("dst_addr").isNotNull())
    pairs = ev.groupBy("src_addr", "dst_addr").agg(
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.sum(F.coalesce("packets", F.lit(0))).alias("packets"),
        F.count(F.lit(1)).alias("flows"),
    )
    top = top_n(pairs, [F.col("bytes").desc(), F.col("src_addr"), F.col("dst_addr")], n)
    cols = ["rank", "src_addr", "dst_addr", "bytes", "packets", "flows"]
    total = top.agg(F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.sum("flows").alias("flows"))
    total = total.select(F.lit(0).alias("rank"), F.lit(None).cast("string").alias("src_addr"),
                         F.lit(None).cast("string").alias("dst_addr"), "bytes", "packets", "flows")
    return top.select(*cols).unionByName(total)


def rate_series(spark: SparkSession, root: str) -> DataFrame:
    return flows.rate_series(flow_events(spark, root, ["event_ts", "protocol_name", "bytes"]))


def flow_service_rates(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per second of the 10 busiest destination services, hour by hour."""
    return flows.rate_series(flow_events(spark, root, ["event_ts", "dst_port_name", "bytes"]), "dst_port_name")


def flow_top_talkers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    extra = {"packets": F.sum(F.coalesce("packets", F.lit(0))), "destinations": F.count_distinct("dst_addr")}
    return flows.top_by_sum(
        flow_events(spark, root, ["src_addr", "dst_addr", "bytes", "packets"]), "src_addr", n, extra).select(
        "rank", "src_addr", "bytes", "packets", "flows", "destinations")


def flow_as_traffic(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    ev = flow_events(spark, root, ["src_as", "dst_as", "bytes"])
    sides = []
    for side in ("src", "dst"):
        t = flows.top_by_sum(ev, f"{side}_as", n).select(
            F.lit(side).alias("side"), F.col(f"{side}_as").alias("label"), "rank", "bytes", "flows")
        sides.append(t)
    return sides[0].unionByName(sides[1])


def flow_country_traffic(spark: SparkSession, root: str) -> DataFrame:
    ev = flow_events(
        spark, root, ["src_addr", "dst_addr", "src_locality", "geo_country", "bytes", "packets"],
    ).where(F.col("geo_country").isNotNull())
    external = F.when(F.col("src_locality") == "public", F.col("src_addr")).otherwise(F.col("dst_addr"))
    return ev.groupBy("geo_country").agg(
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.sum(F.coalesce("packets", F.lit(0))).alias("packets"),
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct(external).alias("addresses"),
    )


def flow_locality_bytes(spark: SparkSession, root: str) -> DataFrame:
    ev = flow_events(spark, root, ["event_ts", "flow_locality", "bytes"]).where(F.col("event_ts").isNotNull())
    return ev.groupBy(utc_date(F.col("event_ts")).alias("day"), "flow_locality").agg(
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.count(F.lit(1)).alias("flows"))


def flow_tcp_flags_top(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    ev = flow_events(spark, root, ["protocol", "tcp_flags_label", "bytes"]).where(
        (F.col("protocol") == 6) & F.col("tcp_flags_label").isNotNull())
    g = ev.groupBy("tcp_flags_label").agg(F.count(F.lit(1)).alias("flows"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    return top_n(g, [F.col("flows").desc(), F.col("tcp_flags_label")], n).select("rank", "tcp_flags_label", "flows", "bytes")


def flow_unique_sources_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    ev = flow_events(spark, root, ["event_ts", "src_addr"]).where(
        F.col("event_ts").isNotNull() & F.col("src_addr").isNotNull())
    return ev.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.approx_count_distinct("src_addr", rsd).cast("double").alias("sources_est"),
        F.count(F.lit(1)).alias("flows"))


def ordered_limit(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    norm = flow_normalize(spark, root)
    order = [F.col("bytes").desc_nulls_last(), F.col("packets").asc_nulls_last(), F.col("flow_id")]
    return top_n(norm, order, n).select("rank", "flow_id", "bytes", "packets", "src_addr", "dst_addr")


#: How raw flow events are brought into the collector's form.
FLOW_EDITS = [
    nested.rename("netflow.in_bytes", "netflow.bytes"),
    nested.rename("netflow.out_bytes", "netflow.bytes"),
    nested.rename("netflow.src_tos", "qos.tos"),
    nested.replace("netflow.version", lambda old: F.concat(F.lit("Netflow v"), old)),
    nested.add("host", "collector"),
    nested.convert("netflow.protocol", "string"),
    nested.remove("netflow.flow_seq_num"),
]


def field_mutate(spark: SparkSession, root: str, edits: Sequence[nested.Edit] = FLOW_EDITS) -> DataFrame:
    """Flow records as nested events, after ``edits``."""
    records = tables.read_table(spark, root, "flow_records")
    own = [c for c in records.columns if c not in ("flow_id", "exporter", "received_ts", "first_switched", "last_switched")]
    events = records.select("flow_id", F.struct(F.col("exporter").alias("host"), F.struct(*own).alias("netflow")).alias("event"))
    return events.select("flow_id", nested.edited_events(events, "event", edits).alias("event"))


# --- reference SQL (DuckDB, over the tables as views) --------------------------------------

FLOW_NORMALIZE_SQL = """
WITH f AS (
  SELECT *,
    version = 5 OR ipv4_src_addr IS NOT NULL OR ipv4_dst_addr IS NOT NULL OR coalesce(ip_protocol_version = 4, false)
      AS use4,
    ipv6_src_addr IS NOT NULL OR ipv6_dst_addr IS NOT NULL OR coalesce(ip_protocol_version = 6, false) AS has6,
    CASE WHEN version = 5 THEN 'ingress' WHEN direction = 0 THEN 'ingress' WHEN direction = 1 THEN 'egress' END
      AS dir
  FROM flow_records
)
SELECT flow_id, last_switched AS event_ts, 'Netflow v' || version AS version,
  CASE WHEN version = 5 THEN 'IPv4' WHEN ip_protocol_version IS NOT NULL THEN 'IPv' || ip_protocol_version END
    AS ip_version,
  CASE WHEN use4 THEN ipv4_src_addr WHEN has6 THEN ipv6_src_addr END AS src_addr,
  CASE WHEN use4 THEN ipv4_dst_addr WHEN has6 THEN ipv6_dst_addr END AS dst_addr,
  CASE WHEN use4 THEN src_mask WHEN has6 THEN ipv6_src_mask END AS src_mask_len,
  CASE WHEN use4 THEN dst_mask WHEN has6 THEN ipv6_dst_mask END AS dst_mask_len,
  CASE WHEN use4 THEN ipv4_next_hop END AS next_hop,
  dir AS direction,
  CASE WHEN version = 5 THEN l4_src_port ELSE coalesce(l4_src_port, tcp_src_port, udp_src_port) END AS src_port,
  CASE WHEN version = 5 THEN l4_dst_port ELSE coalesce(l4_dst_port, tcp_dst_port, udp_dst_port) END AS dst_port,
  protocol, tcp_flags, src_tos AS tos,
  CASE WHEN version = 5 THEN in_bytes ELSE coalesce(in_bytes, out_bytes, in_permanent_bytes) END AS bytes,
  CASE WHEN version = 5 THEN in_pkts ELSE coalesce(in_pkts, out_pkts, in_permanent_pkts) END AS packets,
  coalesce(in_src_mac, out_src_mac) AS src_mac, coalesce(in_dst_mac, out_dst_mac) AS dst_mac,
  coalesce(src_vlan, dst_vlan) AS vlan,
  list_filter([CASE WHEN version <> 5 AND NOT use4 AND NOT has6 THEN '__netflow_ip_version_not_recognized' END,
               CASE WHEN version <> 5 AND dir IS NULL THEN '__netflow_direction_not_recognized' END], lambda x: x IS NOT NULL)
    AS tags
FROM f
"""

TCP_FLAG_TAGS_SQL = """
WITH t AS (
  SELECT flow_id, tcp_flags,
    CASE WHEN tcp_flags IS NOT NULL THEN list_filter([
      CASE WHEN tcp_flags & 1 <> 0 THEN 'FIN' END, CASE WHEN tcp_flags & 2 <> 0 THEN 'SYN' END,
      CASE WHEN tcp_flags & 4 <> 0 THEN 'RST' END, CASE WHEN tcp_flags & 8 <> 0 THEN 'PSH' END,
      CASE WHEN tcp_flags & 16 <> 0 THEN 'ACK' END, CASE WHEN tcp_flags & 32 <> 0 THEN 'URG' END,
      CASE WHEN tcp_flags & 64 <> 0 THEN 'ECE' END, CASE WHEN tcp_flags & 128 <> 0 THEN 'CWR' END], lambda x: x IS NOT NULL)
    END AS tcp_flag_tags
  FROM flow_records
)
SELECT flow_id, tcp_flags, tcp_flag_tags,
  CASE WHEN tcp_flags IS NULL THEN NULL WHEN tcp_flags < 0 OR tcp_flags > 255 THEN tcp_flags::VARCHAR
       WHEN tcp_flags = 0 THEN 'none' ELSE array_to_string(tcp_flag_tags, '-') END AS tcp_flags_label
FROM t
"""

DICTIONARY_LOOKUP_SQL = f"""
WITH n AS ({FLOW_NORMALIZE_SQL})
SELECT n.flow_id, n.protocol, CASE WHEN n.protocol IS NULL THEN NULL ELSE coalesce(c.label, 'UNKNOWN') END
  AS protocol_name
FROM n LEFT JOIN protocol_codes c ON c.code = n.protocol
"""

SERVICE_NAME_LOOKUP_SQL = f"""
WITH n AS ({DICTIONARY_LOOKUP_SQL}),
p AS (SELECT n.*, f.src_port, f.dst_port FROM n JOIN ({FLOW_NORMALIZE_SQL}) f USING (flow_id)),
s AS (SELECT DISTINCT protocol, port, service FROM service_ports)
SELECT p.flow_id,
  CASE WHEN p.protocol IN (6, 17, 132, 33) AND p.src_port IS NOT NULL THEN
    p.protocol_name || '/' || p.src_port || coalesce(' (' || s1.service || ')', '') END AS src_port_name,
  CASE WHEN p.protocol IN (6, 17, 132, 33) AND p.dst_port IS NOT NULL THEN
    p.protocol_name || '/' || p.dst_port || coalesce(' (' || s2.service || ')', '') END AS dst_port_name
FROM p LEFT JOIN s s1 ON s1.protocol = p.protocol AND s1.port = p.src_port
LEFT JOIN s s2 ON s2.protocol = p.protocol AND s2.port = p.dst_port
"""

ORDERED_LIMIT_SQL = f"""
WITH n AS ({FLOW_NORMALIZE_SQL})
SELECT (row_number() OVER (ORDER BY bytes DESC NULLS LAST, packets ASC NULLS LAST, flow_id))::INTEGER AS rank,
       flow_id, bytes, packets, src_addr, dst_addr
FROM n ORDER BY bytes DESC NULLS LAST, packets ASC NULLS LAST, flow_id LIMIT 100
"""
