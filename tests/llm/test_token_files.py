import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from warestar.llm.id_coder import decode_ids, encode_ids
from warestar.llm.token_files import read_token_files, write_token_files
from warestar.llm.tokens import WordEncoder, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_are_those_of_the_whole_text(name, text_rows):
    encoder = WordEncoder(tokenizer_file(name))
    whole = Tokenizer.from_file(tokenizer_file(name))
    texts = [t for _, t in text_rows if t is not None] + [
        "  a  b ", "a\t\n b", "a  b \x1c c.\x1c d", "<|endoftext|> x<|endoftext|>y", "É ́a ΑΣ ΑΣ. İ", "don't 's  \n\n x\r\n y", "\n", "3.14, x.y,z ..,, ²,x", "é.",
    ]
    for text in texts:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_blocks_round_trip_and_compress():
    rng = np.random.default_rng(1)
    skewed = rng.zipf(1.3, 200_000) % 49_408
    for ids in ([], [0], [5] * 1000, [65_535] * 3, rng.integers(0, 50_000, 70_000), skewed, np.arange(9_999), np.tile(rng.integers(0, 900, 500), 300)):
        ids = np.array(ids, np.int64)
        assert np.array_equal(decode_ids(encode_ids(ids)), ids)
    assert len(encode_ids(skewed)) < len(zlib.compress(skewed.astype("<u2").tobytes()))


def test_damaged_block_is_refused():
    block = bytearray(encode_ids(np.arange(500)))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(block))
    with pytest.raises(ValueError):
        decode_ids(b"")


def test_files_give_back_every_document(spark, text_rows, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(i, t, 0) for i, t in text_rows] + [(5, "a repeated id", 1)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int"), path, str(tmp_path / "ids"))
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(path)
    want = {(i, *whole.encode(t or "", add_special_tokens=False).ids, 1) for i, t, _ in rows}
    assert {(r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got} == want
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
