"""All stages in a row, over documents with repeated rows, missing texts and missing ids."""

from collections import defaultdict

import corpus_pipeline
from plover.tables import new_run_dir


def test_packed_sequences_hold_each_kept_document_once(spark, odd):
    folder = new_run_dir(spark, "test_corpus")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    one, two = (" ".join(f"{word}{i * i}" for i in range(200)) for word in ("left", "right"))
    # Texts made up for the test: a repeated row, a copy without id, and rows without text.
    rows = [(900001, one), (900001, one), (None, one), (900002, two), (900003, None), (900004, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    docs.unionByName(made, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({p.doc_id for p in pieces}) < docs.count()
    assert sorted(p.doc_id for p in pieces if (p.doc_id or 0) > 900000 and p.length > 1 and p.piece == 0) == [900001, 900002]
    assert len({(p.doc_id, p.piece) for p in pieces}) == len(pieces)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
