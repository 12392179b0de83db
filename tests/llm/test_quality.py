"""Line quality: probabilities against all labellings, and held-out accuracy."""

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from warestar.llm.quality import FEATURES, LineField, fit_quality, held_out, line_features, quality_scores, score_quality

# Made up for the test.
GOOD = "The harbour was quiet that morning, and the boats came in late.\nNobody on the pier had seen the storm.\nThey waited for an hour."
BAD = "home | shop | cart | login | help | home | shop | cart\n$$$ win %%% now ### win $$$ now\nbuy buy buy buy buy now now now now"


def random_field(seed):
    rng, field = np.random.default_rng(seed), LineField()
    field.weights, field.opening, field.moves = rng.normal(size=FEATURES) * 0.6, rng.normal(size=2), rng.normal(size=(2, 2))
    return field


def test_probabilities_equal_those_over_all_labellings():
    texts = [b"a\nB C!!\n\nword word word", b"", b"one line", b"x\n" * 6, b"| a | b\nA line of text.\n12 34"]
    features, lengths, first = line_features(texts)
    field = random_field(1)
    got = field.good_lines(features, first)
    scores = field.scores(texts)
    for i, (a, b) in enumerate(zip(first, [*first[1:], len(got)])):
        total, good = 0.0, np.zeros(b - a)
        for labels in product((0, 1), repeat=b - a):
            score = field.opening[labels[0]] + sum(field.moves[m, n] for m, n in zip(labels, labels[1:]))
            score += sum(field.weights[features[a + t]].sum() * (label - 0.5) for t, label in enumerate(labels))
            total, good = total + np.exp(score), good + np.exp(score) * np.array(labels)
        assert np.allclose(got[a:b], good / total)
        assert np.isclose(scores[i], np.average(good / total, weights=lengths[a:b]))


def test_long_texts_and_their_neighbours_do_not_mix():
    field = random_field(2)
    texts = [b"short", b"a b\nC!\n" * 5_000, b"", b"end\n| | |"]
    together = field.scores(texts)
    assert np.isfinite(together).all()
    assert np.allclose(together, [field.scores([t])[0] for t in texts])


def test_odd_rows_and_labels(spark, text_rows):
    schema = "doc_id long, text string, score string, lang string"
    train = spark.createDataFrame([(i, GOOD if i % 2 else BAD, "x", None) for i in range(40)], schema)
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (None, 1), (3, None), (5, 7), (999, 1)], "doc_id long, quality int")
    field = fit_quality(train, labels)
    docs = train.unionByName(spark.createDataFrame([(100 + (i or 0), t, "x", "en") for i, t in text_rows] + [(None, BAD, "x", "en")], schema))
    rows = score_quality(docs, field).collect()
    assert len(rows) == 40 + len(text_rows) + 1
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].predicted == i % 2 for i in range(40)) and by_id[None].predicted == 0
    assert by_id[101].score == by_id[102].score
    assert score_quality(docs.limit(0), field).collect() == []
    unlearned = fit_quality(train, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlearned).collect()} == {0.5}


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where(held_out() & F.col("quality").isNotNull())
    rows = quality_scores(spark, folder).join(labels.select("doc_id", "quality"), "doc_id").collect()
    assert len(rows) > 50 and all(r.held_out for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
