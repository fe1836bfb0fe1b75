"""TCP flag bits as names and a joined label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# TCP header flags by bit value, in bit order.
TCP_FLAGS = [(1, "FIN"), (2, "SYN"), (4, "RST"), (8, "PSH"), (16, "ACK"), (32, "URG"), (64, "ECE"), (128, "CWR")]


def flag_names(flags: Column) -> Column:
    """Names of the set bits in bit order; null for null."""
    names = F.array(*[F.when(flags.bitwiseAND(bit) != 0, F.lit(name)) for bit, name in TCP_FLAGS])
    return F.when(flags.isNotNull(), F.array_compact(names))


def flag_label(flags: Column, names: Column) -> Column:
    """Names joined by '-', 'none' for 0, the number itself outside 0 to 255."""
    return (
        F.when(flags.isNull(), F.lit(None).cast("string"))
        .when((flags < 0) | (flags > 255), flags.cast("string"))
        .when(flags == 0, F.lit("none"))
        .otherwise(F.array_join(names, "-"))
    )
