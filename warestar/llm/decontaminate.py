"""Benchmark passages inside training documents, edited copies included.

Three-word seeds of each test item are looked up in every document. Seeds that are common in
the corpus say little, so their occurrences are counted over all documents first and only an
item's rare ones are kept. Around each seed that a document shares with an item, a
Smith-Waterman alignment over words scores how much of the item the document holds, whatever
was replaced, dropped or inserted.

The test items form a query set that is compared with all documents in blocks of at most
``BLOCK_ITEMS`` items. A block's seeds are what the executors receive, so texts are never
shuffled and the block size bounds what is sent.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.sources.tables import read_table

SEED_WORDS = 3
BLOCK_ITEMS = 20_000
#: Share of an item's best possible alignment score from which a document counts as holding it.
LEAST_SCORE = 0.6
#: Words of an unchanged passage that count as a copy, however long the whole item is.
LONG_PASSAGE = 50
#: A seed is rare up to this share of all words, or up to four times its item's median count.
RARE_SHARE = 1e-6
MATCH, MISMATCH, GAP = 2, -1, -1
_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word-id arrays and the passage position where it ends."""
    steps = np.arange(len(passage) + 1) * -GAP
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + steps) - steps
        if (top := int(above.max())) > best:
            best, end = top, int(above.argmax())
    return best, end


class TestItems:
    """The seeds and words of one block of test items."""

    __test__ = False

    def __init__(self, items: list[tuple[int, str | None]]):
        texts = [(key, w) for key, text in items if len(w := words(text)) >= SEED_WORDS]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, ws in texts for w in ws}), 1)}
        self.keys = [key for key, _ in texts]
        self.items = [np.array([self.vocabulary[w] for w in ws], np.int64) for _, ws in texts]
        places = defaultdict(list)
        for i, ids in enumerate(self.items):
            for at, seed in enumerate(self._seeds(ids)):
                places[int(seed)].append((i, at))
        self.seeds = np.array(sorted(places), np.int64)
        self.places = [places[s] for s in self.seeds.tolist()]

    def _seeds(self, ids: np.ndarray) -> np.ndarray:
        """One number per run of seed words; -1 where a word is in no test item."""
        if len(ids) < SEED_WORDS:
            return np.zeros(0, np.int64)
        size = len(self.vocabulary) + 1
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, -1)

    def hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document where a seed begins, and which seed it is."""
        found = self._seeds(ids)
        at = np.flatnonzero(found >= 0)
        slot = np.searchsorted(self.seeds, found[at])
        same = self.seeds[np.minimum(slot, len(self.seeds) - 1)] == found[at]
        return at[same], slot[same]

    def ids(self, text: str | None) -> np.ndarray:
        get = self.vocabulary.get
        return np.array([get(w, 0) for w in words(text)], np.int64)

    def keep_rare(self, counts: np.ndarray, total_words: int) -> None:
        """Forget the places of seeds that are common in the corpus."""
        own = defaultdict(list)
        for slot, places in enumerate(self.places):
            for i, _ in places:
                own[i].append(counts[slot])
        most = {i: max(4 * float(np.median(c)), RARE_SHARE * total_words) for i, c in own.items()}
        self.places = [[(i, at) for i, at in places if counts[slot] <= most[i]] for slot, places in enumerate(self.places)]

    def passages(self, text: str | None) -> list[tuple[int, float, int]]:
        """``(item key, score, last word)`` for each item that the text holds."""
        ids = self.ids(text)
        windows = defaultdict(list)
        for at, slot in zip(*(x.tolist() for x in self.hits(ids))):
            for i, offset in self.places[slot]:
                size = len(self.items[i])
                windows[i].append((max(at - offset - size // 2, 0), at - offset + size + size // 2))
        found = []
        for i, parts in windows.items():
            most = MATCH * len(self.items[i])
            score, last = max((s, begin + e) for begin, end in _joined(parts) for s, e in [align(self.items[i], ids[begin:end])])
            if score >= min(LEAST_SCORE * most, MATCH * LONG_PASSAGE):
                found.append((self.keys[i], score / most, last))
        return found


def _joined(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The windows with those that touch or overlap made one."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted(windows):
        if joined and begin <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((begin, end))
    return joined


def _count_seeds(docs: DataFrame, block: TestItems) -> tuple[np.ndarray, int]:
    """How often each seed occurs in all texts, and the number of words in them."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.seeds) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                ids = shared.value.ids(text.as_py())
                counts[-1] += len(ids)
                np.add.at(counts, shared.value.hits(ids)[1], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])

    totals = np.zeros(len(block.seeds) + 1, np.int64)
    texts = docs.select(F.col("text").cast("string").alias("text"))
    for row in texts.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        totals[row["slot"]] = row["n"]
    return totals[:-1], int(totals[-1])


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[TestItems]:
    """The test items block by block, with the seeds that are rare in ``docs``."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    parts = -(-items.count() // BLOCK_ITEMS)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        block = TestItems([(r["item_id"], r["text"]) for r in own.orderBy("item_id", "text").collect()])
        if block.items:
            block.keep_rare(*_count_seeds(docs, block))
            yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, last_word)``: a row for each test item that a document holds.

    ``score`` is the share of the best possible alignment score (1: a whole, unchanged copy)
    and ``last_word`` the number of words up to the end of the passage. Documents that hold no
    test item have no row. Null and empty texts, and test items of fewer than three words,
    match nothing. A part of a long item counts from :data:`LONG_PASSAGE` words. Repeated rows are reported as often as they occur.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, last_word long"

    def searched(block: TestItems) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc.as_py(), *hit) for doc, text in zip(*batch.columns) for hit in shared.value.passages(text.as_py())]
                columns = zip(*hits) if hits else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.int64()])], ["doc_id", "item_id", "score", "last_word"])

        return rows.mapInArrow(found, schema)

    parts = [searched(block) for block in _blocks(docs, benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def _without(docs: DataFrame, block: TestItems) -> DataFrame:
    shared, text_at = docs.sparkSession.sparkContext.broadcast(block), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not shared.value.passages(t.as_py()) for t in batch.column(text_at)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns."""
    return reduce(_without, list(_blocks(docs, benchmark)), docs)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in the documents, with their alignment scores."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
