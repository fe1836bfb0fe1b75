"""Token files: a corpus as shards of compressed, checksummed blocks of ids.

Shards follow the order of doc_id.  Each row of the files is a block: its shard
and number, the documents with ids in it, and the coded ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import idcoder
from plover.llm.tokens import word_tokens

#: Blocks that a task codes side by side.
TOGETHER = 64
_BLOCKS = "shard int, block int, continues boolean, doc_ids array<long>, counts array<long>, ids binary"


def write(docs: DataFrame, path: str, tokenizer: str, end: int = 1) -> None:
    """Write the ids of all documents, each followed by ``end``, in ascending order of doc_id.

    A null text is empty.  Rows without a doc_id come first, repeated rows are
    written once each.  Columns other than doc_id and text are left out.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, encode, last = TaskContext.get().partitionId(), word_tokens(tokenizer), np.array([end], "<u4").tobytes()
        size, rest, open_, full, number = 4 * idcoder.BLOCK, b"", [], [], 0
        continues = False

        def coded() -> pd.DataFrame:
            rows = [(shard, number - len(full) + k, f[0], f[1], f[2], ids)
                    for k, (f, ids) in enumerate(zip(full, idcoder.encode([np.frombuffer(f[3], "<u4") for f in full])))]
            full.clear()
            return pd.DataFrame(rows, columns=["shard", "block", "continues", "doc_ids", "counts", "ids"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids, at = ids + last, 0
                while at < len(ids):
                    part = ids[at : at + size - len(rest)]
                    open_.append((None if pd.isna(doc_id) else int(doc_id), len(part) // 4))
                    at, rest = at + len(part), rest + part
                    if len(rest) == size:
                        full.append((continues, [d for d, _ in open_], [n for _, n in open_], rest))
                        number, rest, open_, continues = number + 1, b"", [], at < len(ids)
                        if len(full) == TOGETHER:
                            yield coded()
        if rest:
            full.append((continues, [d for d, _ in open_], [n for _, n in open_], rest))
            number += 1
        if full:
            yield coded()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    sorted_.mapInPandas(blocks, _BLOCKS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    files = spark.read.schema(_BLOCKS).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, now, start, n, crc = None, None, 0, 0, 0
        for batch in batches:
            rows = []
            for i in range(0, len(batch), TOGETHER):
                some = batch.iloc[i : i + TOGETHER]
                for own, continues, doc_ids, counts, ids in zip(some["shard"], some["continues"], some["doc_ids"], some["counts"], idcoder.decode(list(some["ids"]))):
                    data, at = ids.tobytes(), 0
                    for k, (doc_id, count) in enumerate(zip(doc_ids, counts)):
                        if k or not continues:
                            if shard is not None:
                                rows.append((shard, now, start, n, crc))
                            start = start + n if own == shard else 0
                            shard, now, n, crc = own, doc_id, 0, 0
                        n, crc, at = n + int(count), zlib.crc32(data[at : at + 4 * int(count)], crc), at + 4 * int(count)
            yield _frame(rows)
        if shard is not None:
            yield _frame([(shard, now, start, n, crc)])

    # A document that runs over several blocks is put together by the task that reads its shard.
    found = (files.repartition("shard").sortWithinPartitions("shard", "block")
             .mapInPandas(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long"))
    sizes = files.select("shard", F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n).alias("n")).groupBy("shard").agg(F.sum("n")).collect()
    before, total = {}, 0
    for shard, n in sorted(sizes):
        before[shard], total = total, total + n
    if not before:
        return found.drop("shard")
    offsets = spark.createDataFrame(list(before.items()), "shard int, before long")
    return found.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])
    return out.assign(doc_id=pd.array([None if pd.isna(x) else int(x) for x in out["doc_id"]], "Int64"))
