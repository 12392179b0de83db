"""Personal data in texts: e-mail and IP addresses, payment card and phone numbers.

Fixed patterns find the well-formed cases. A linear-chain conditional random field over word
shapes adds those that the patterns miss, such as a phone number without a country code or a
card number that runs on from a phone number. It is trained from a small labelled table.

Only words with a digit or ``@`` can be personal data of these kinds. All others are fixed to
"other", which splits the chain exactly there: a text's sequences are its runs of such words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.crf import ChainField
from warestar.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Label 0 is "other"; each kind has a label for its first word and one for the words after it.
_BEGIN = {k: 1 + 2 * i for i, k in enumerate(KINDS)}

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a digit string carries a valid payment card checksum."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = _DIGITS.sub("", text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return "@" in text.strip("@")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the well-formed cases, by kind and then start.

    Matches run from left to right without overlap within a kind; one that fails its check
    (range, length or checksum) is dropped whole.
    """
    spans = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


# Labelled sentences: invented, with the personal data in braces behind its kind.
SENTENCES = """
Write to {email} today
Contact {email} or call {phone} before noon
Our office answers at {phone} , {phone} and {email} .
Log in from {ip} was refused
Servers {ip} and {ip} replied
Charge card {card} for the order
Paid with {card} , receipt sent to {email}
{phone} {card}
{email} {phone} {card}
{card} {phone}
{ip} {email} {card}
Call {phone} {email} now
Version {other} of the tool
Released under licence {other} {other}
password={other} was stored
In {other} about {other} people came
Part {other} {other} {other} of the list
The hash {other} is published
Meet at {other} on {other}
"""


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices("0123456789", k=n))


def _sample(kind: str, rng: random.Random) -> str:
    """An invented value of a kind, in one of its usual spellings."""
    name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    if kind == "email":
        return rng.choice([f"{name}.{_digits(rng, 2)}@mail{_digits(rng, 1)}.example.com", f"{name}@example.org", f"{name}_{name}@{name}.example", f"<{name}@example.net>"])
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        body = "4" + _digits(rng, 14)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", "", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
        return rng.choice([f"+1 ({a}) {b}-{c}", f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"+44 20 {c} {_digits(rng, 4)}", f"{a}-{b}-{c}", f"+{_digits(rng, 2)} {a} {b} {c}"])
    return rng.choice([
        f"{rng.randint(0, 9)}.{rng.randint(0, 9)}", f"{rng.randint(1, 30)}.", _digits(rng, 2), _digits(rng, 4), f"{_digits(rng, 2)}:{_digits(rng, 2)}", f"{_digits(rng, 4)}-{_digits(rng, 2)}-{_digits(rng, 2)}",
        f"{rng.getrandbits(160):040x}", f"{rng.getrandbits(72):018x}", f"AK{name.upper()}{_digits(rng, 3)}", _digits(rng, rng.randint(5, 18)), f"{name}{_digits(rng, 2)}", f"@{name}", f"{_digits(rng, 3)}.{_digits(rng, 2)}",
    ])


def labelled_examples(per_sentence: int = 16, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """The small labelled table: each sentence with several invented values."""
    rng, rows = random.Random(seed), []
    for sentence in SENTENCES.strip().splitlines():
        for _ in range(per_sentence):
            text, spans = "", []
            for part in re.split(r"(\{\w+\})", sentence):
                kind = part[1:-1] if part.startswith("{") else ""
                value = _sample(kind, rng) if kind else part
                if kind in KINDS:
                    spans.append((kind, len(text), len(text) + len(value)))
                text += value
            rows.append((text, spans))
    return rows


@lru_cache(maxsize=1 << 16)
def _shape(word: str) -> tuple[str, ...]:
    """What the model sees of a word: its shape, a coarser shape, its digits and the checks it passes."""
    core = word.strip(".,;:!?\"'<>[]")
    fine = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", core[:64]))
    coarse = re.sub(r"9+", "9", fine)
    digits = _DIGITS.sub("", core)
    size = "long" if len(digits) > 19 else str(len(digits))
    passed = "+".join(k for k in KINDS if k != "phone" and valid(k, core))
    return f"f{fine}", f"c{coarse}", f"n{size}", f"v{passed}", f"x{passed}/{size}"


_OUTSIDE = ("", "c-")


class PersonalDataModel:
    """Finds personal data by patterns and by the trained field."""

    def __init__(self, examples: Iterable[tuple[str, list[Span]]]):
        """``examples`` holds ``(text, spans)``; spans cover whole words."""
        self.numbers: dict[str, int] = {}
        rows, labels = [], []
        for text, spans in examples:
            for run in self._runs(text):
                rows.append(self._features([w for w, _, _ in run], grow=True))
                labels.append([next((_BEGIN[k] + (a > s) for k, s, e in spans if s <= a < e), 0) for _, a, _ in run])
        self.field = ChainField(len(self.numbers), 1 + 2 * len(KINDS))
        if rows:
            x, lengths = self._padded(rows)
            y = np.zeros(x.shape[:2], np.int64)
            for i, own in enumerate(labels):
                y[i, : len(own)] = own
            self.field.fit(x, y, lengths)

    @staticmethod
    def _runs(text: str) -> list[list[tuple[str, int, int]]]:
        """Runs of neighbouring words with a digit or ``@``, as ``(word, start, end)``."""
        runs, joined = [], False
        if _MARKED.search(text):
            for m in _WORD.finditer(text):
                if marked := _MARKED.search(m[0]):
                    runs += [] if joined else [[]]
                    runs[-1].append((m[0], *m.span()))
                joined = bool(marked)
        return runs

    def _features(self, run: list[str], grow: bool = False) -> list[list[int]]:
        shapes = [_OUTSIDE, *map(_shape, run), _OUTSIDE]
        named = [[*shapes[i], f"<{shapes[i - 1][1]}", f">{shapes[i + 1][1]}"] for i in range(1, len(shapes) - 1)]
        if grow:
            return [[self.numbers.setdefault(f, len(self.numbers)) for f in word] for word in named]
        return [[self.numbers.get(f, -1) for f in word] for word in named]

    @staticmethod
    def _padded(rows: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(r) for r in rows])
        x = np.full((len(rows), lengths.max(), 7), -1)
        for i, row in enumerate(rows):
            x[i, : len(row)] = row
        return x, lengths

    def added_spans(self, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
        """What the field finds beside the known spans of each text."""
        runs = [(i, run) for i, text in enumerate(texts) for run in self._runs(text)]
        runs.sort(key=lambda r: len(r[1]))
        added: list[list[Span]] = [[] for _ in texts]
        at = 0
        while at < len(runs):
            # Batches of like length, so that padding stays small whatever the longest run.
            size = max(1, 100_000 // len(runs[min(at + 1000, len(runs) - 1)][1]))
            part, at = runs[at : at + min(size, 1000)], at + min(size, 1000)
            best = self.field.decode(*self._padded([self._features([w for w, _, _ in run]) for _, run in part]))
            for (i, run), labels in zip(part, best.tolist()):
                added[i] += self._spans(texts[i], run, labels[: len(run)], known[i])
        return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in added]

    @staticmethod
    def _spans(text: str, run: list[tuple[str, int, int]], labels: list[int], known: list[Span]) -> list[Span]:
        found: list[list] = []
        for (_, start, end), label in zip(run, labels):
            kind = KINDS[(label - 1) // 2] if label else ""
            if label and label % 2 == 0 and found and found[-1][0] == kind and found[-1][3]:
                found[-1][2] = end
            elif label:
                found.append([kind, start, end, True])
            if not label and found:
                found[-1][3] = False
        spans = []
        for kind, start, end, _ in found:
            value = text[start:end]
            start, end = start + len(value) - len(value.lstrip("\"'<[,;:.")), end - len(value) + len(value.rstrip(".,;:!?\"'>]"))
            if start < end and valid(kind, text[start:end]) and all(end <= s or e <= start for _, s, e in known):
                spans.append((kind, start, end))
        return spans

    def find(self, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Per text the pattern spans, and the spans that the field adds to them."""
        base = [pattern_spans(t) if _MARKED.search(t) else [] for t in texts]
        return base, self.added_spans(texts, base)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Counts and spans of personal data for every row of ``docs(doc_id, text)``.

    ``n_<kind>`` and ``base_sha256`` describe the pattern spans, ``spans`` lists those and the
    added ones as ``kind:start:end`` in code points. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = shared.value.find([t or "" for t in batch.column(1).to_pylist()])
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
            digests = pa.array([sha256(_joined(spans).encode()).hexdigest() for spans in base], pa.string())
            every = pa.array([_joined(a + b) for a, b in zip(base, added)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, every], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(found, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; null texts and other columns stay."""
    shared, text_at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            base, added = shared.value.find([t or "" for t in texts])
            new = [t and masked(t, a + b) for t, a, b in zip(texts, base, added)]
            yield batch.set_column(text_at, batch.schema.field(text_at), pa.array(new, batch.schema.field(text_at).type))

    return docs.mapInArrow(cleaned, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"), PersonalDataModel(labelled_examples()))
