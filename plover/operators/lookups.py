"""Lookups against fixed dictionaries: codes, services, address blocks, user agents.

Dictionaries are small and fixed, so they are broadcast behind a size check.
Events are looked up row by row, so a popular address or agent never gathers
its events in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.net import is_private, with_address
from plover.operators.plan import fence
from plover.operators.ranking import broadcast_if_small

BLOCK_COLUMNS = ["country_code", "country", "city", "latitude", "longitude", "asn", "as_org"]


def dictionary_lookup(df: DataFrame, col: str, table: DataFrame, code: str, label: str, out: str,
                      fallback: str = "UNKNOWN") -> DataFrame:
    """``out`` is the label of ``col`` in ``table``, ``fallback`` if absent, null for null."""
    d = broadcast_if_small(table.select(F.col(code).alias("_code"), F.col(label).alias("_label")).dropDuplicates(
        ["_code"]))
    j = df.join(d, df[col] == d["_code"], "left")
    return j.withColumn(out, F.when(F.col(col).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("_label"), F.lit(fallback)))).drop("_code", "_label")


def blocks_by_prefix(blocks: DataFrame) -> DataFrame:
    """Address blocks keyed by (family, prefix length, leading bits), one per network.

    Of a network listed more than once the smallest block_id counts.
    """
    plen = F.substring_index("network", "/", -1).try_cast("int")
    nets = with_address(blocks.withColumn("_addr", F.substring_index("network", "/", 1)), "_addr", "_net")
    keyed = nets.withColumn("_len", plen).where(F.col("_net").isNotNull() & F.col("_len").isNotNull())
    first = F.min_by(F.struct(*BLOCK_COLUMNS), "block_id")
    return keyed.groupBy(
        F.col("_net.family").alias("_family"), "_len", F.expr("substring(_net.bits, 1, _len)").alias("_key"),
    ).agg(first.alias("_block"))


def _keyed_blocks(blocks: DataFrame) -> tuple[DataFrame, dict[int, list[int]]]:
    """Blocks keyed by prefix (cached: a fixed dictionary) and the prefix lengths of each family."""
    keyed = blocks_by_prefix(blocks).cache()
    lengths: dict[int, list[int]] = {4: [], 6: []}
    for r in keyed.select("_family", "_len").distinct().collect():
        lengths[r["_family"]].append(r["_len"])
    return keyed, lengths


def with_blocks_per_row(df: DataFrame, addr_col: str, blocks: DataFrame, prefix: str,
                        columns: list[str] = BLOCK_COLUMNS) -> DataFrame:
    """Add ``<prefix>private`` and ``<prefix><column>`` of the block holding each row's address.

    This is one equi-join per prefix length present (a handful) on the row's
    leading address bits; the most specific match wins.  Blocks of a length that
    are small in bytes are broadcast, so the event table is not shuffled.
    """
    keyed, lengths = _keyed_blocks(blocks)
    ip = f"{prefix}ip"
    out = with_address(df, addr_col, ip)
    out = out.withColumn(f"{prefix}private", F.coalesce(is_private(F.col(ip)), F.lit(False)))
    found = []
    for fam in (4, 6):
        for n in sorted(lengths[fam], reverse=True):
            tag = f"{prefix}b{fam}_{n}"
            part = keyed.where((F.col("_family") == fam) & (F.col("_len") == n)).select(
                F.col("_key").alias(f"{tag}_key"), F.struct(*[f"_block.{c}" for c in columns]).alias(tag))
            cond = (F.col(f"{ip}.family") == fam) & (F.expr(f"substring({ip}.bits, 1, {n})") == F.col(f"{tag}_key"))
            out = out.join(broadcast_if_small(part), cond, "left").drop(f"{tag}_key")
            found.append(tag)
    if not found:
        return out.select("*", *[F.lit(None).cast(blocks.schema[c].dataType).alias(prefix + c) for c in columns]).drop(ip)
    out = out.withColumn(f"{prefix}block", F.coalesce(*[F.col(t) for t in found])).drop(*found, ip)
    return out.select("*", *[F.col(f"{prefix}block")[c].alias(prefix + c) for c in columns]).drop(f"{prefix}block")


def address_facts(addresses: DataFrame, addr_col: str, blocks: DataFrame) -> DataFrame:
    """One row per distinct non-null address: ``_private`` and its block's columns.

    ``_private`` is false for text that is not an address.  The containing block
    is found by an equi-join on the address's leading bits at every prefix
    length that occurs among the blocks (at most 33 + 129 lengths, read from the
    dictionary); the most specific block wins should blocks ever overlap.
    """
    keyed, lengths = _keyed_blocks(blocks)
    distinct = addresses.select(addr_col).where(F.col(addr_col).isNotNull()).distinct()
    parsed = with_address(distinct, addr_col, "_ip").withColumn(
        "_private", F.coalesce(is_private(F.col("_ip")), F.lit(False)))
    by_family = F.when(F.col("_ip.family") == 4, F.array(*[F.lit(n) for n in sorted(lengths[4])] or [F.lit(-1)])) \
        .otherwise(F.array(*[F.lit(n) for n in sorted(lengths[6])] or [F.lit(-1)]))
    cand = parsed.where(F.col("_ip").isNotNull()).select(
        addr_col, F.col("_ip.family").alias("_family"), F.explode(by_family).alias("_len"),
        F.col("_ip.bits").alias("_bits"),
    ).where(F.col("_len") >= 0).withColumn("_key", F.expr("substring(_bits, 1, _len)")).drop("_bits")
    best = F.max_by("_block", "_len")
    found = cand.join(keyed, ["_family", "_len", "_key"]).groupBy(addr_col).agg(best.alias("_b"))
    out = parsed.select(addr_col, "_private").join(found, addr_col, "left")
    return out.select(addr_col, "_private", *[F.col("_b")[c].alias(c) for c in BLOCK_COLUMNS])


def ip_geo(addresses: DataFrame, addr_col: str, blocks: DataFrame) -> DataFrame:
    """One row per distinct address: its block's place and owner; null when private or unknown."""
    facts = address_facts(addresses, addr_col, blocks)
    return facts.select(addr_col, *[F.when(~F.col("_private"), F.col(c)).alias(c) for c in BLOCK_COLUMNS])


def _group_count(pattern: str) -> int:
    try:
        return re.compile(pattern).groups
    except re.error:
        return len(re.findall(r"(?<!\\)\((?!\?)", pattern))


AGENT_KINDS = ["browser", "os", "device"]
AGENT_COLUMNS = ["browser", "browser_major", "os", "os_major", "device"]


def with_agents(df: DataFrame, agent_col: str, rules: DataFrame, columns: list[str] = AGENT_COLUMNS) -> DataFrame:
    """Add ``columns``: browser, os and device of each row's agent, with major versions.

    The first matching rule of a kind gives the name ('Other' if none matches)
    and its group 1 the major version; all are null for a null agent.  The rule
    table is a fixed dictionary and becomes one ordered chain of tests per kind,
    so rows are neither shuffled nor joined.
    """
    rows = sorted(rules.select("rule_id", "priority", "kind", "pattern", "name").collect(),
                  key=lambda r: (r["priority"], r["rule_id"]))
    agent = F.col(agent_col)
    kinds = [k for k in AGENT_KINDS if k in columns or f"{k}_major" in columns]

    def found(name: str | None, major: Column) -> Column:
        return F.struct(F.lit(name).cast("string").alias("name"), major.cast("string").alias("major"))

    out = df
    for kind in kinds:
        rule = F.when(agent.isNull(), found(None, F.lit(None)))
        for r in rows:
            if r["kind"] == kind:
                major = F.regexp_extract(agent, r["pattern"], 1) if _group_count(r["pattern"]) else F.lit(None)
                rule = rule.when(agent.rlike(r["pattern"]), found(r["name"], major))
        out = out.withColumn(f"_{kind}", rule.otherwise(found("Other", F.lit(None))))
    fields = [F.col(f"_{c.removesuffix('_major')}")["major" if c.endswith("_major") else "name"].alias(c) for c in columns]
    return fence(out).select("*", *fields).drop(*[f"_{k}" for k in kinds])


def user_agents(agents: DataFrame, agent_col: str, rules: DataFrame) -> DataFrame:
    """One row per distinct non-null agent: browser, os and device with major versions."""
    distinct = agents.select(agent_col).where(F.col(agent_col).isNotNull()).distinct()
    return with_agents(distinct, agent_col, rules)
