"""User code that edits, drops or multiplies events, run as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def custom_transform(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``df`` (as pandas); it may edit, drop or add rows.

    This is the slow path for logic that column expressions cannot state;
    prefer built-in functions where they can.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)
