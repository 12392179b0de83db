"""Document quality from its lines, each judged good or bad together with its neighbours.

A linear-chain conditional random field labels the lines of a text. It sees what a line looks
like (length, letters, symbols, repeated words and so on) and what the lines before and after it
look like. The probability that a line is good comes from the forward-backward algorithm, and a
document's score is the mean of its lines' probabilities, weighted by their lengths.

The lines of many documents are computed together. A line is a 2 x 2 matrix that takes the
weights of the two labels from the line before to this one, and products of neighbouring matrices
are doubled until they span the longest document. A document's first line forgets what came
before it, so the products need no borders between documents.

Lines have no labels of their own: for learning, each takes that of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

#: Labelled documents taken as examples (those with the smallest hash of their id).
MAX_EXAMPLES = 4_000
#: Lines of examples that are learned from, in runs of :data:`RUN_LINES` (those with the smallest hash).
MAX_RUNS = 4_000
RUN_LINES = 32
#: Score from which a document counts as good.
LEAST_SCORE = 0.3

_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"
_STOPS = b".,;:?!'\"()-"
_SPACE = b" \t\r\v\f"
_SHARES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98])
_LENGTHS = 2.0 ** np.arange(1, 12)
_TRAITS = 9
_BINS = 13
#: A line's own traits, those of the line before and those of the line after.
FEATURES = 3 * _TRAITS * _BINS


def _line_traits(line: bytes) -> tuple[float, ...]:
    """Length, word length, and shares: capitals, digits, symbols, stops, different words, repeated words, symbols per word."""
    words = line.split()
    n, count = max(len(line), 1), max(len(words), 1)
    letters = len(line) - len(line.translate(None, _LETTERS))
    stops = len(line) - len(line.translate(None, _STOPS))
    digits = len(line) - len(line.translate(None, _DIGITS))
    capitals = len(line) - len(line.translate(None, _UPPER))
    symbols = len(line.translate(None, _LETTERS + _DIGITS + _STOPS + _SPACE))
    repeated = sum(map(eq, words, words[1:]))
    return len(line), len(line) / count, capitals / max(letters, 1), digits / n, symbols / n, stops / n, len(set(words)) / count, repeated / count, symbols / count


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, first)`` of the lines of all texts, one after the other.

    ``features`` has a row of feature numbers per line, ``lengths`` its bytes and the line break,
    and ``first`` the line with which each text begins. An empty text has one empty line.
    """
    lines = [text.split(b"\n") for text in texts]
    sizes = np.array([len(own) for own in lines])
    first = np.cumsum(sizes) - sizes
    traits = np.array([_line_traits(line) for own in lines for line in own])
    bins = np.empty(traits.shape, np.int16)
    for i in range(_TRAITS):
        bins[:, i] = np.searchsorted(_LENGTHS if i < 2 else _SHARES, traits[:, i], side="right")
    before, after = np.roll(bins, 1, axis=0), np.roll(bins, -1, axis=0)
    before[first] = after[first + sizes - 1] = _BINS - 1
    offsets = np.arange(3 * _TRAITS, dtype=np.int16) * _BINS
    return np.hstack([bins, before, after]) + offsets, traits[:, 0] + 1, first


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """For each line (the last axis) the product of the matrices up to it, over at least ``longest`` lines."""
    total, span = steps, 1
    while span < longest:
        left, right = total[..., :-span], total[..., span:]
        joined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        total = np.concatenate([total[..., :span], joined / joined.max(axis=(0, 1))], axis=2)
        span *= 2
    return total


class LineField:
    """The field over good (1) and bad (0) lines."""

    def __init__(self):
        self.weights = np.zeros(FEATURES)
        #: Weights of the label of a first line, and of a label after another.
        self.opening = np.zeros(2)
        self.moves = np.zeros((2, 2))

    def _chains(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each line's matrix, the label weights from before and after it, and its label probabilities."""
        good = np.clip(self.weights[features].sum(axis=1), -30, 30)
        label = np.exp(np.stack([-good, good]) / 2)
        steps = np.exp(self.moves)[:, :, None] * label
        steps[:, :, first] = np.exp(self.opening)[:, None] * label[:, first]
        longest = int(np.diff([*first, len(good)]).max())
        ahead = _products(steps, longest).sum(axis=0)
        # The same from the end: matrices reversed and transposed, and moved on by one line.
        onward = _products(steps[..., ::-1].transpose(1, 0, 2), longest + 1)[..., ::-1].sum(axis=0)
        behind = np.concatenate([onward[:, 1:], np.ones((2, 1))], axis=1)
        chance = ahead * behind
        return steps, ahead, behind, chance / chance.sum(axis=0)

    def good_lines(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each line to be good."""
        return self._chains(features, first)[3][1]

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.2, decay: float = 1e-7) -> LineField:
        """Maximise the likelihood of the lines' ``labels`` with Adam; deterministic."""
        inner = np.setdiff1d(np.arange(len(labels)), first)
        seen_moves = np.bincount(2 * labels[inner - 1] + labels[inner], minlength=4).reshape(2, 2)
        seen_opening = np.bincount(labels[first], minlength=2)
        values = [self.weights, self.opening, self.moves]
        mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for turn in range(1, rounds + 1):
            steps, ahead, behind, chance = self._chains(features, first)
            pairs = ahead[:, None, inner - 1] * steps[..., inner] * behind[:, inner]
            off = np.repeat(chance[1] - labels, features.shape[1])
            grads = [
                np.bincount(features.ravel(), off, FEATURES),
                chance[:, first].sum(axis=1) - seen_opening,
                (pairs / pairs.sum(axis=(0, 1))).sum(axis=2) - seen_moves,
            ]
            for value, grad, m, v in zip(values, grads, mean, spread):
                grad = grad / len(labels) + decay * value
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                value -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The length-weighted share of good lines of each text."""
        features, lengths, first = line_features(texts)
        good = self.good_lines(features, first)
        return np.clip(np.add.reduceat(good * lengths, first) / np.add.reduceat(lengths, first), 0.0, 1.0)


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_runs: int = MAX_RUNS) -> LineField:
    """Learn from ``labels(doc_id, quality)``; rows without an id or with another label than 0 or 1 teach nothing.

    At most ``max_examples`` labelled documents are read, spread evenly over the ids by a hash, and
    at most ``max_runs`` runs of their lines learned from. Without any usable label every text
    scores one half.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, label in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
                features = line_features([text.as_py() or b""])[0].astype("<i2")
                own = [features[at : at + RUN_LINES].tobytes() for at in range(0, len(features), RUN_LINES)]
                columns = [pa.array([v.as_py()] * len(own), v.type) for v in (doc_id, label)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(range(len(own)), pa.int64()), pa.array(own, pa.binary())], ["doc_id", "quality", "run", "features"])

    found = texts.mapInArrow(runs, "doc_id long, quality int, run long, features binary")
    rows = found.orderBy(F.xxhash64("doc_id", "run"), "doc_id", "run", "quality", "features").limit(max_runs).collect()
    field = LineField()
    if rows:
        own = [np.frombuffer(r["features"], "<i2").reshape(-1, 3 * _TRAITS) for r in rows]
        sizes = np.array([len(f) for f in own])
        field.fit(np.concatenate(own), np.cumsum(sizes) - sizes, np.repeat([r["quality"] for r in rows], sizes))
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``score`` goes from 0 (bad) to 1 (good). Null and empty texts score like one empty line. Only
    ``text`` decides; rows with the same text score alike, and other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                scores = field.scores([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= LEAST_SCORE).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, predicted int")


def held_out() -> F.Column:
    """Whether a document's labels are kept for measuring: one in five, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of the learning."""
    docs = read_table(spark, data_dir, "documents")
    field = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(docs, field).select("doc_id", held_out().alias("held_out"), "score", "predicted")
