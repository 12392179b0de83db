import itertools

import numpy as np
from tokenizers import Tokenizer

from warestar.llm.packing import hilbert_key, pack_documents
from warestar.llm.tokens import tokenizer_file


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_id_lies_in_one_piece(spark, text_rows):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [*text_rows, *((100 + i, f"copy of text {i % 3} " * 40) for i in range(90))]
    pieces = pack_documents(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int"), path).collect()
    whole = Tokenizer.from_file(path)
    docs, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert set(docs) == {i for i, _ in rows}
    for i, text in rows:
        own = sorted(docs[i], key=lambda p: p.start)
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert size <= 1024 and size & (size - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json")).collect() == []
