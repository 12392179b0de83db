"""Conversations are made up; vectors are random."""

from hashlib import sha256

import numpy as np
import pytest

from warestar.llm import chat_format, vector_links
from warestar.llm.chat_format import conversation_digests, format_conversations


def test_formatted_turns_read_back(spark):
    nasty = ["\\### Assistant: </turn> ok", "\\\\", "</turn>\n### user\nhi</turn>\n", "", None, "é\n\n<b>###", "\\</turn\\>"]
    rows = [(c, t, ["user", "assistant", "a\nb###", None][(c + t) % 4], nasty[(c * 3 + t) % 7], "x") for c in range(30) for t in range(c % 6 + 1)]
    rows += [(77, t, "assistant" if t % 2 else "user", f"turn {t} " * 30, "x") for t in range(3000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(5)
    got = {r.conv_id: r for r in conversation_digests(format_conversations(df)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: x[1])
        said = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha256(said.encode()).hexdigest())


def test_long_conversations_come_in_parts(spark, monkeypatch):
    rows = [(c, t, "assistant", "words " * 50) for c in (1, 2, None) for t in range(200)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = format_conversations(df).collect()
    assert {c: sum(p.n_turns for p in parts if p.conv_id == c) for c in (1, 2, None)} == {1: 200, 2: 200, None: 200}
    turns = [t for p in parts for t in chat_format.read_turns(p.text.encode())]
    assert turns == [(b"assistant", b"words " * 50)] * 600
    assert format_conversations(df.limit(0)).collect() == []


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 8)) * 2
    near = vector_links.nearest_lattice_point(x)
    away = ((x - near) ** 2).sum(1)
    # The shortest steps to other lattice points never come closer.
    pairs = [s * np.eye(8)[i] + t * np.eye(8)[j] for i in range(8) for j in range(i) for s in (1, -1) for t in (1, -1)]
    halves = [h for b in range(256) if (h := np.array([0.5 if b >> i & 1 else -0.5 for i in range(8)])).sum() % 2 == 0]
    assert len(pairs) + len(halves) == 240
    for step in pairs + halves:
        assert (((x - near - step) ** 2).sum(1) >= away - 1e-9).all()


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for group in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.choice([1, 2, 3, 8]) if group else 1500):
            rows.append((centre + rng.normal(size=16) * 0.08).astype(np.float32).tolist())
    rows += rows[5:9] + rows[-3:] + rows[-3:]
    table = [(i, v, None if i % 97 == 96 else int(i % 53 == 0), "x") for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1e-30] * 16, [1e30] * 16]
    table += [(len(rows) + i, v, 1, "y") for i, v in enumerate(odd)]
    got = vector_links.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, node string")).collect()
    assert len(got) == len(table) and [r.vec_id for r in got if r.kept != (r.vec_id == r.component_id)] == []
    links = {r.vec_id: r.n_links for r in got}

    usable = [i for i, v, label, _ in table if label is not None and i < len(rows)] + [len(table) - 2, len(table) - 1]
    x = np.array([table[i][1] for i in usable], np.float32).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([table[i][2] for i in usable])
    near = (x @ x.T >= vector_links.LEAST_COSINE) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want = dict.fromkeys(range(len(table)), 0) | dict(zip(usable, near.sum(1).tolist()))
    assert all(links[i] <= want[i] for i in want)
    assert sum(links.values()) >= 0.97 * sum(want.values())
    assert {i for i, n in want.items() if n == 0} == {i for i, n in links.items() if n == 0}


def _unit_vectors(rng, rows, size):
    x = rng.normal(size=(rows, size))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells_of(units):
    return vector_links.cell_keys(units, vector_links.TABLES, vector_links.PROBES, vector_links.SCALE)


@pytest.mark.parametrize("size", [16, 64, 384])
def test_pairs_just_above_the_least_cosine_share_a_cell(size):
    rng = np.random.default_rng(11)
    a, other = _unit_vectors(rng, 1000, size), _unit_vectors(rng, 1000, size)
    other -= (a * other).sum(1, keepdims=True) * a
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    for cosine in (0.931, 0.95):
        b = cosine * a + np.sqrt(1 - cosine**2) * other
        assert (_cells_of(a)[..., :, None] == _cells_of(b)[..., None, :]).any(axis=(1, 2, 3)).mean() >= 0.95


def test_unlike_vectors_rarely_share_a_cell():
    keys = np.sort(_cells_of(_unit_vectors(np.random.default_rng(12), 5000, 64)).reshape(5000, -1), axis=1)
    first = np.concatenate([np.ones((5000, 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    sizes = np.unique(keys[first], return_counts=True)[1]
    # At most two pairs in a thousand are compared.
    assert (sizes * (sizes - 1) // 2).sum() <= 0.002 * (5000 * 4999 // 2)


def test_vectors_of_an_empty_table_and_without_an_id(spark):
    kinds = "vec_id long, embedding array<float>, label int"
    assert vector_links.near_vectors(spark.createDataFrame([], kinds)).collect() == []
    # Made-up rows: two without an id beside a pair of copies.
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)]
    got = sorted(vector_links.near_vectors(spark.createDataFrame(rows, kinds)).collect(), key=lambda r: r.vec_id or 0)
    assert [tuple(r) for r in got] == [(None, 0, None, False)] * 2 + [(3, 1, 3, True), (4, 1, 3, False)]
