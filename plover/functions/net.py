"""IP addresses as bit strings, for exact CIDR tests with built-in expressions.

An address becomes ``struct<family:int, bits:string>``: family 4 or 6 and the
address as 32 or 128 characters '0'/'1'.  A network of prefix length p contains
an address of the same family exactly when the first p characters agree, so
range tests become string prefixes and block lookups become equi-joins.  Text
that is not a valid address gives null.
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_V6_WITH_V4 = rf"^(.*:){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
_HEX_GROUP = r"^[0-9a-f]{1,4}$"

# Networks treated as private (local, reserved, multicast, broadcast) for both ends of a flow.
PRIVATE_NETWORKS = [
    "0.0.0.0/32", "::/128", "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7",
    "127.0.0.0/8", "::1/128", "169.254.0.0/16", "fe80::/10", "224.0.0.0/4", "ff00::/8",
    "255.255.255.255/32",
]


def _octet_bits(o: Column) -> Column:
    return F.lpad(F.conv(o, 10, 2), 8, "0")


def with_address(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``struct<family, bits>`` of the address text in ``text_col``.

    Intermediate steps are separate projected columns, so every step refers to
    the previous one by name instead of copying its expression tree.
    """
    t = F.col(text_col)
    tmp = [f"{out_col}__{i}" for i in range(8)]
    v4, low, conv, lg, rg, groups, hex32, v6 = tmp
    out = df.withColumn(v4, F.when(t.rlike(IPV4_PATTERN), F.concat(*[_octet_bits(F.split(t, r"\.")[i]) for i in range(4)])))
    # A zone suffix (fe80::1%eth0) names an interface, not part of the address.
    out = out.withColumn(low, F.when(F.col(v4).isNull() & t.contains(":"), F.regexp_replace(F.lower(t), "%[^%]+$", "")))
    l = F.col(low)
    o = [F.regexp_extract(l, _V6_WITH_V4, i).cast("int") for i in range(2, 6)]
    tail = F.concat(F.lower(F.hex(o[0] * 256 + o[1])), F.lit(":"), F.lower(F.hex(o[2] * 256 + o[3])))
    # An IPv4 tail (::ffff:1.2.3.4) becomes two hexadecimal groups.
    out = out.withColumn(conv, F.when(l.rlike(_V6_WITH_V4), F.concat(F.regexp_extract(l, _V6_WITH_V4, 1), tail))
                         .otherwise(l))
    c = F.col(conv)
    empty = F.array().cast("array<string>")
    left = F.substring_index(c, "::", 1)
    right = F.substring_index(c, "::", -1)
    has_double = c.contains("::")
    out = out.withColumn(lg, F.when(~has_double, F.split(c, ":", -1)).when(left == "", empty)
                         .otherwise(F.split(left, ":", -1)))
    out = out.withColumn(rg, F.when(~has_double, empty).when(right == "", empty).otherwise(F.split(right, ":", -1)))
    n_double = F.size(F.split(c, "::", -1)) - 1
    fill = F.array_repeat(F.lit("0"), F.lit(8) - F.size(lg) - F.size(rg))
    grp = (
        F.when(~c.rlike(r"^[0-9a-f:]+$") | (n_double > 1), F.lit(None).cast("array<string>"))
        .when((n_double == 1) & (F.size(lg) + F.size(rg) <= 7), F.concat(F.col(lg), fill, F.col(rg)))
        .when((n_double == 0) & (F.size(lg) == 8), F.col(lg))
    )
    out = out.withColumn(groups, grp)
    ok = F.forall(groups, lambda g: g.rlike(_HEX_GROUP))
    out = out.withColumn(hex32, F.when(ok, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")))
    h = F.col(hex32)
    out = out.withColumn(v6, F.concat(
        F.lpad(F.conv(F.substring(h, 1, 16), 16, 2), 64, "0"),
        F.lpad(F.conv(F.substring(h, 17, 16), 16, 2), 64, "0"),
    ))
    addr = (
        F.when(F.col(v4).isNotNull(), F.struct(F.lit(4).alias("family"), F.col(v4).alias("bits")))
        .when(F.col(v6).isNotNull(), F.struct(F.lit(6).alias("family"), F.col(v6).alias("bits")))
    )
    # A fence keeps filters on the parsed address from being inlined back through
    # the chain of steps above, which would copy the tree once per reference.
    from plover.operators.plan import fence
    return fence(out.withColumn(out_col, addr).drop(*tmp))


def network_prefix(cidr: str) -> tuple[int, str]:
    """(family, leading bits) of a CIDR network given as a Python string."""
    n = ipaddress.ip_network(cidr, strict=False)
    bits = format(int(n.network_address), f"0{n.max_prefixlen}b")
    return n.version, bits[: n.prefixlen]


_PRIVATE_PREFIXES = [network_prefix(n) for n in PRIVATE_NETWORKS]


def in_networks(addr: Column, prefixes: list[tuple[int, str]]) -> Column:
    """True when the parsed address lies in one of the (family, prefix) networks."""
    cond = F.lit(False)
    for fam, prefix in prefixes:
        cond = cond | ((addr["family"] == fam) & addr["bits"].startswith(prefix))
    return cond


def is_private(addr: Column) -> Column:
    """Private test of a parsed address (null for a null address)."""
    return F.when(addr.isNotNull(), in_networks(addr, _PRIVATE_PREFIXES))


def locality(text: Column, addr: Column) -> Column:
    """'private' or 'public' for an address text ('public' if unreadable), null for null.

    ``addr`` is the parsed address column of ``text`` (see ``with_address``).
    """
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        F.coalesce(is_private(addr), F.lit(False)), F.lit("private")
    ).otherwise(F.lit("public"))
