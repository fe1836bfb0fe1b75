"""Reading the input tables of a data folder and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    With ``spread`` a scan with fewer partitions than the cluster has cores is
    repartitioned first; use it for tables whose rows need heavy parsing.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread:
        from plover.operators.plan import spread as spread_out
        df = spread_out(df)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Snapshots, stream checkpoints and quarantines are written below it, so that
    they survive the loss of any executor.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode the machine is the whole cluster, so a local folder is shared.
        path = tempfile.mkdtemp(prefix="plover-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/plover/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept below the shared folder, where it outlives any executor."""
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
