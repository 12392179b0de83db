"""Fill-in-the-middle texts: cuts, forms and the way back."""

import re
from hashlib import sha256

import numpy as np
import pytest

from warestar.llm.fill_middle import SkipList, draws, fill_in_middle, original, rearrange, restore_texts


@pytest.mark.parametrize("n", [0, 1, 31, 32, 33, 1024, 1025, 40_000])
def test_every_rank_leads_to_its_place(n):
    text = "".join(np.random.default_rng(n).choice(list("ab é\U0001f600\n"), n))
    points, words = SkipList.of(text), SkipList.of(text, re.compile(r"\w+"))
    assert points.length == n
    parts = [p for p in re.split(r"(\w+)", text) if p]
    assert words.length == len(parts)
    for rank in {0, 1, n // 3, n // 2, n - 1, n} & set(range(n + 1)):
        assert points.place(rank) == rank
    for rank in {0, 1, len(parts) // 3, len(parts)} & set(range(len(parts) + 1)):
        assert words.place(rank) == len("".join(parts[:rank]))


def test_forms_of_a_text():
    text = "0123456789"
    assert rearrange(text, [7, 3, 0, 99]) == (10, "psm", 3, 4, "<P>012<S>789<M>3456")
    assert rearrange(text, [3, 7, 0, 0]) == (10, "spm", 3, 4, "<S>789<P>012<M>3456")
    assert rearrange(text, [3, 7, 95, 0]) == (10, "plain", None, None, text)
    # Made up for the test: a text that already holds a mark, and ones that nearly do.
    assert rearrange("a <M> b", [1, 2, 0, 0])[1] == "plain"
    for odd in ("<P", "<<", "S><M", ">M>"):
        for cut in range(len(odd) + 1):
            for order in (0, 99):
                _, form, _, _, output = rearrange(odd, [cut, len(odd), 0, order])
                assert original(output, form) == odd


def test_documents_come_back_exactly(spark, text_rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in text_rows], "doc_id long, text string, form string, n int")
    rows = restore_texts(fill_in_middle(docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((i or 0, t or "") for i, t in text_rows)
    for r in rows:
        assert r.n == len(r.text)
        h = [int(sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
        assert h == draws(r.doc_id, 1)
        if r.form == "plain":
            assert r.output == r.text and r.prefix_chars is None and r.middle_chars is None
        else:
            a, b = sorted((h[0] % (r.n + 1), h[1] % (r.n + 1)))
            assert (r.prefix_chars, r.middle_chars) == (a, b - a)
            assert r.output.endswith("<M>" + r.text[a:b])
    assert {r.form for r in rows if not r.text} == {"plain"}
    assert fill_in_middle(docs.limit(0)).collect() == []
