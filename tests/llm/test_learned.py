"""Toxicity scores and benchmark passages. All sentences here are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from warestar.llm import decontaminate, toxicity
from warestar.sources.tables import read_table


def test_nearest_examples_match_all_cosines():
    rng = random.Random(4)
    vocabulary = [f"t{i}" for i in range(60)]
    draw = lambda: {t: rng.randint(1, 4) for t in rng.sample(vocabulary, rng.randint(0, 6))}
    examples = [(i, rng.randint(0, 1), draw()) for i in range(700)]
    model = toxicity.NearestExamples(examples, {t: 1 + rng.random() for t in vocabulary}, neighbours=9)

    def unit(counts):
        v = np.zeros(60)
        at, weight = model._vector(counts)
        v[at] = weight
        return v

    table = np.array([unit(c) for _, _, c in examples])
    for _ in range(50):
        query = draw() or {"t1": 1}
        _, near = model.nearest(*model._vector(query))
        assert np.allclose(near, np.sort(table @ unit(query))[::-1][: len(near)])
        assert len(near) == min(9, int((table @ unit(query) > 0).sum()))


def test_skipped_blocks_hold_no_near_example(monkeypatch):
    """Examples about ten subjects: searches leave most blocks out and still find what all cosines find."""
    rng = np.random.default_rng(5)
    draw = lambda subject: {f"t{t}": 1 for t in [*subject * 40 + rng.integers(0, 40, 12), *rng.integers(400, 3000, 5)]}
    examples = [(i, i % 2, draw(i % 10)) for i in range(2000)]
    weights = {f"t{t}": 1.0 for t in range(3000)}
    model = toxicity.NearestExamples(examples, weights, neighbours=7)
    visits, complete = [], model._complete
    monkeypatch.setattr(model, "_complete", lambda scores, queries, visit: (visits.append(visit.mean()), complete(scores, queries, visit)))
    table = np.zeros((2000, 3000))
    for i, (_, _, counts) in enumerate(examples):
        at, weight = model._vector(counts)
        table[i, at] = weight
    queries = [model._vector(draw(i % 10)) for i in range(60)]
    for (at, weight), (_, near) in zip(queries, model.nearest_of_all(queries)):
        assert np.allclose(near, np.sort(table[:, at] @ weight)[::-1][:7], atol=1e-5)
    assert sum(visits) < 0.4


def test_held_out_labels_are_predicted(spark, data_root):
    scores = toxicity.toxicity_scores(spark, f"{data_root}/sf0.1")
    found = scores.join(read_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id").where("held_out").select("score", "predicted", "toxic").toPandas()
    assert (found.predicted == found.toxic).mean() > 0.95
    assert abs(found.score.mean() - found.toxic.mean()) < 0.03
    ranks = found.score.rank()
    positive = found.toxic == 1
    area = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert area > 0.9


def test_toxicity_of_odd_rows(spark, text_rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in text_rows] + [(100 + i, "you fool" if i % 3 == 0 else "kind words", "y") for i in range(90)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(100 + i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_examples(docs, labels)
    found = toxicity.score_documents(docs, model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.predicted} == {100 + i for i in range(0, 90, 3)}
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema and kept.count() == docs.count() - 30
    untaught = toxicity.fit_examples(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_documents(docs, untaught).collect()} == {0.5}
    assert toxicity.score_documents(docs.limit(0), model).collect() == []


def test_terms_of_few_toxic_examples_count(spark):
    """Made-up texts: each insult occurs in one to three of the examples."""
    rng = random.Random(6)
    filler = lambda: " ".join(rng.choices([f"word{i}" for i in range(300)], k=40))
    toxic = [f"{filler()} {insult} {filler()}" for insult in ["numbskull"] * 3 + ["nitwit"] * 3 + ["blockhead"]]
    rows = list(enumerate(toxic + [filler() for _ in range(60)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_examples(docs, spark.createDataFrame([(i, int(i < len(toxic))) for i, _ in rows], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert {i for i, r in found.items() if r.predicted} == set(range(len(toxic)))
    assert all(r.nearest[0] == i for i, r in found.items())


def test_alignment_matches_plain_table():
    rng = np.random.default_rng(2)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                step = decontaminate.MATCH if a[i] == b[j] else decontaminate.MISMATCH
                table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] + decontaminate.GAP, table[i + 1, j] + decontaminate.GAP)
        assert decontaminate.align(a, b)[0] == table.max()


def test_copies_of_test_items_are_found(spark, text_rows):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    draw = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(draw(30))) for i in range(20)] + [(50, None), (51, "one two"), (None, "w1 w2 w3 w4")]
    docs, want = [], set()
    for i, text in items[:20]:
        words = text.split()
        edited = [w if j % 9 else rng.choice(vocabulary) for j, w in enumerate(words) if j != 13]
        # The last one is in so many documents that all its seeds are common.
        for copy, passage in enumerate([words, edited, *[words] * (300 if i == 19 else 0)]):
            docs.append((doc := 1000 * (i + 1) + copy, " ".join(draw(80) + passage + draw(40)), "x"))
            want.add((doc, i))
    docs += [(9_000_000 + i, " ".join(draw(500)), "x") for i in range(200)] + [(i, t, "y") for i, t in text_rows]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_passages(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all((r.score == 1) == (r.doc_id % 1000 != 1) for r in found)
    kept = decontaminate.without_benchmark_passages(df, benchmark)
    assert kept.schema == df.schema and kept.count() == len(docs) - len(want)
    assert decontaminate.find_benchmark_passages(df, benchmark.limit(0)).collect() == []
    assert decontaminate.without_benchmark_passages(df, benchmark.where(F.lit(False))).count() == len(docs)


def test_search_equals_whole_alignment():
    """Made-up items with repeated phrases, edited and partial copies: as good as aligning everything."""
    rng = random.Random(12)
    new = lambda n: [f"n{rng.randrange(10**9)}" for _ in range(n)]
    items = []
    for i in range(30):
        item = new(40 if i % 3 else 300)
        item[30:33] = item[:3]
        items.append(item)
    docs = []
    for item in items:
        docs.append(new(50) + [w if j % 3 != 2 or j > 30 else new(1)[0] for j, w in enumerate(item)] + new(30))
        docs += [new(20) + item[at : at + size] + new(20) for at, size in ((5, 20), (0, 26), (100, 150), (30, 49), (30, 50))]
        docs.append(new(9) + item[20:] + new(90) + item[:20])
    block = decontaminate.TestItems([(i, " ".join(item)) for i, item in enumerate(items)])
    for doc in docs:
        got = {key: round(score, 9) for key, score, _ in block.passages(" ".join(doc))}
        ids, want = block.ids(" ".join(doc)), {}
        for i, item in enumerate(block.items):
            best = decontaminate.align(item, ids)[0]
            if best >= min(0.6 * 2 * len(item), 100):
                want[i] = round(best / (2 * len(item)), 9)
        assert got == want
