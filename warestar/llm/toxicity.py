"""Toxicity scores by the nearest labelled examples.

A bounded sample of labelled documents forms the examples. All their terms span the TF-IDF
space. A term weighs more the better it tells the two labels apart (chi-squared over document
counts), but none is left out: a word of a single example still finds that example. Each text
takes the exact ``neighbours`` nearest examples by cosine and their labels vote, near copies
with by far the most weight. That gives a score between 0 and 1 and the examples that speak
for it. Texts without any known term take the overall share of positive labels.

The weights are not plain TF-IDF: in long texts the many words that say nothing about the label
would decide which examples are near, and most insults would go unseen.

The examples are searched through a block-max inverted index. Examples that share their weightiest
term stand together in blocks, and the index keeps the highest weight of each frequent term in each
block. That bounds the similarity of a whole block, so blocks that cannot hold one of the nearest
examples are skipped. The index is bounded by ``max_examples`` and goes to the executors once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

#: Labelled documents taken as examples (those with the smallest hash of their id).
MAX_EXAMPLES = 12_000
NEIGHBOURS = 32
#: Chi-squared value (against the label, over document counts) at which a term has half its full weight.
HALF_CHI2 = 30.0
#: Votes of the overall share of label 1, which keep a few weak neighbours from deciding alone.
PRIOR_VOTES = 0.1
#: Terms in more than one in so many examples are frequent: they are bounded block by block.
FREQUENT_SHARE = 12
#: Examples of a block.
BLOCK = 64
#: What rounding may add to a similarity.
_ROUNDING = 1e-5
#: Texts compared at a time.
_TOGETHER = 256
_WORDS = re.compile(r"\w+")


def terms(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


class NearestExamples:
    """Exact nearest labelled examples by weighted cosine, with the vote of their labels."""

    def __init__(self, examples: Iterable[tuple[int, int, dict[str, int]]], weights: dict[str, float], neighbours: int = NEIGHBOURS):
        """``examples`` holds ``(id, label 0 or 1, term counts)``, ``weights`` a positive weight per term."""
        self.term_ids = {t: i for i, t in enumerate(sorted(weights))}
        self.term_weights = np.array([weights[t] for t in self.term_ids])
        self.neighbours = neighbours
        listed = [(key, label, *self._vector(counts)) for key, label, counts in examples]
        # Examples of a block should be alike, or its bounds say little: those that share a weighty term come together.
        shared = np.bincount(np.concatenate([np.zeros(0, np.int64), *(e[2] for e in listed)]), minlength=len(weights)) - 1
        listed.sort(key=lambda e: int(e[2][(e[3] ** 2 * shared[e[2]]).argmax()]) if len(e[2]) else -1)
        self.ids, self.labels = np.array([e[0] for e in listed], np.int64), np.array([e[1] for e in listed], float)
        self.prior = (self.labels.sum() + 1) / (len(listed) + 2)
        term = np.concatenate([np.zeros(0, np.int64), *(e[2] for e in listed)])
        order = np.argsort(term, kind="stable")
        self.rows = np.repeat(np.arange(len(listed), dtype=np.int32), [len(e[2]) for e in listed])[order]
        self.weights = np.concatenate([np.zeros(0), *(e[3] for e in listed)]).astype(np.float32)[order]
        # Where the postings of each term begin.
        self.starts = np.searchsorted(term[order], np.arange(len(self.term_ids) + 1))
        often = np.flatnonzero(np.diff(self.starts) * FREQUENT_SHARE > len(listed))
        self.frequent = np.full(len(self.term_ids), -1)
        self.frequent[often] = np.arange(len(often))
        # Weights of the frequent terms by block, term and example, and their highest by term and block.
        self.blocks = np.zeros((-(-len(listed) // BLOCK), len(often), BLOCK), np.float32)
        for row, t in enumerate(often):
            own = slice(self.starts[t], self.starts[t + 1])
            self.blocks[self.rows[own] // BLOCK, row, self.rows[own] % BLOCK] = self.weights[own]
        self.highest = np.ascontiguousarray(self.blocks.max(axis=2).T)

    def _vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        known = sorted((self.term_ids[t], n) for t, n in counts.items() if t in self.term_ids)
        return self._weighted(np.array([i for i, _ in known], np.int64), np.array([n for _, n in known], float))

    def _weighted(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(counts)) * self.term_weights[at]
        return at, weight / np.linalg.norm(weight) if len(at) else weight

    def _text_vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        own = Counter(terms(text))
        found, counts = np.fromiter(map(self.term_ids.get, own, repeat(-1)), np.int64, len(own)), np.fromiter(own.values(), np.int64, len(own))
        known = found >= 0
        return self._weighted(found[known], counts[known])

    def _rare_scores(self, at: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What the rare terms of a vector add to its similarity with each example."""
        rare = self.frequent[at] < 0
        begin, size = self.starts[at[rare]], self.starts[at[rare] + 1] - self.starts[at[rare]]
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.rows[place], np.repeat(weight[rare], size) * self.weights[place], len(self.blocks) * BLOCK)

    def nearest_of_all(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector ``(rows, similarities)`` of the nearest examples, most similar first."""
        queries = np.zeros((len(vectors), len(self.highest)), np.float32)
        for query, (at, weight) in zip(queries, vectors):
            row = self.frequent[at]
            query[row[row >= 0]] = weight[row >= 0]
        # Sums over the rare terms so far: never above the similarity, as no weight is negative.
        scores = np.empty((len(vectors), len(self.blocks), BLOCK), np.float32)
        for own, vector in zip(scores, vectors):
            own.reshape(-1)[:] = self._rare_scores(*vector)
        bounds = queries @ self.highest + scores.max(axis=2, initial=0)
        # The most promising blocks come first; what they hold rules out most others.
        first = np.argsort(-bounds, axis=1)[:, : -(-2 * self.neighbours // BLOCK)]
        visit = np.zeros(bounds.shape, bool)
        np.put_along_axis(visit, first, True, axis=1)
        self._complete(scores, queries, visit)
        held = np.take_along_axis(scores, first[:, :, None], axis=1).reshape(len(vectors), -1)
        least = np.partition(held, -self.neighbours, axis=1)[:, -self.neighbours] if held.shape[1] >= self.neighbours else np.zeros(len(vectors))
        self._complete(scores, queries, ~visit & (bounds + _ROUNDING >= least[:, None]))
        for own, enough in zip(scores.reshape(len(vectors), -1), least):
            found = np.flatnonzero(own >= enough if enough > 0 else own > 0)
            if len(found) > 2 * self.neighbours:
                near = own[found]
                found = found[near >= np.partition(near, -self.neighbours)[-self.neighbours]]
            found = found[np.lexsort((self.ids[found], -own[found]))][: self.neighbours]
            yield found, own[found].astype(float)

    def _complete(self, scores: np.ndarray, queries: np.ndarray, visit: np.ndarray) -> None:
        """Add the frequent terms to the scores of the blocks that each query visits."""
        for block in np.flatnonzero(visit.any(axis=0)):
            own = np.flatnonzero(visit[:, block])
            scores[own, block] += queries[own] @ self.blocks[block]

    def nearest(self, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return next(self.nearest_of_all([(at, weight)]))

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text the share of votes for label 1, and the ids of the nearest examples."""
        texts = iter(texts)
        while part := list(islice(texts, _TOGETHER)):
            for found, near in self.nearest_of_all([self._text_vector(t) for t in part]):
                # The closer to a copy, the more an example outweighs all others.
                votes = near / (1.01 - np.minimum(near, 1.0))
                yield float((votes @ self.labels[found] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES)), self.ids[found[:5]].tolist()


def term_weights(docs: np.ndarray, toxic_docs: np.ndarray, n: int, toxic: int) -> np.ndarray:
    """Inverse document frequency times how much a term tells about the label, above zero for every term.

    ``docs`` and ``toxic_docs`` count the examples with a term, ``n`` and ``toxic`` all examples.
    """
    idf = 1 + np.log((1 + n) / (1 + docs))
    if not 0 < toxic < n:
        return idf
    expected = docs * (toxic / n)
    chi2 = (toxic_docs - expected) ** 2 * n / np.maximum(expected * (1 - toxic / n) * (n - docs), 1e-9)
    return idf * (chi2 + 0.1) / (chi2 + HALF_CHI2)


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, neighbours: int = NEIGHBOURS) -> NearestExamples:
    """Learn from ``labels(doc_id, toxic)``; rows without an id or a label teach nothing.

    At most ``max_examples`` labelled documents are read, spread evenly over the ids by a hash.
    Without any usable label every text scores one half.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(terms(t.as_py())) for t in batch.column(1)]
            columns = [pa.array([list(c) for c in counts], pa.list_(pa.string())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["doc_id", "toxic", "terms", "counts"])

    # At most max_examples documents.
    rows = texts.mapInArrow(counted, "doc_id long, toxic int, terms array<string>, counts array<int>").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    n, label = rows.num_rows, rows["toxic"].to_numpy().astype(np.int64)
    term = pc.list_flatten(rows["terms"]).combine_chunks().dictionary_encode()
    number, sizes = pc.list_flatten(rows["counts"]).to_numpy(), pc.list_value_length(rows["terms"]).to_numpy()
    names, slots = term.dictionary.to_pylist(), term.indices.to_numpy()
    ids = rows["doc_id"].to_pylist()
    del rows, term
    seen, toxic_seen = np.bincount(slots, minlength=len(names)), np.bincount(slots, np.repeat(label, sizes), len(names))
    weights = dict(zip(names, term_weights(seen, toxic_seen, n, int(label.sum())).tolist()))
    ends = np.cumsum(sizes)
    examples = ((key, toxic, {names[t]: c for t, c in zip(slots[e - k : e].tolist(), number[e - k : e].tolist())}) for key, toxic, e, k in zip(ids, label.tolist(), ends.tolist(), sizes.tolist()))
    return NearestExamples(examples, weights, neighbours)


def score_documents(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """``(doc_id, score, predicted, nearest)`` for every row of ``docs(doc_id, text)``.

    ``nearest`` lists the ids of up to five examples that the score rests on. Null and empty
    texts score like texts without known terms. Only ``text`` decides the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.scores(t.as_py() for t in batch.column(1)))
            score = np.array([s for s, _ in found], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array([ids for _, ids in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "predicted", "nearest"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double, predicted int, nearest array<long>")


def without_toxic(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score < 0.5 for score, _ in shared.value.scores(t.as_py() for t in batch.column(text_at))], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def held_out() -> F.Column:
    """Whether a document's labels are kept for measuring: one in five, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> NearestExamples:
    """A model from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    return fit_examples(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out of the learning."""
    scores = score_documents(read_table(spark, data_dir, "documents"), learn_toxicity(spark, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "nearest")
