import random
import re

import xxhash

from warestar.llm import simhash


def plain_fingerprint(text, size=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=4):
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= most:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_odd_texts_match_plain_version(spark, text_rows):
    df = spark.createDataFrame([(i, t, "x") for i, t in text_rows], "doc_id long, text string, bits string")
    rows = simhash.near_duplicate_groups(df).collect()
    prints = {i: plain_fingerprint(t) for i, t in text_rows}
    assert len(rows) == len(text_rows)
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups({i: p for i, p in prints.items() if i is not None}) | {None: None}


def test_edited_copies_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(900)]
    texts, n = {}, 0
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(3, 400))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[n := n + 1] = " ".join(copy)
    got = simhash.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = plain_groups({i: plain_fingerprint(t) for i, t in texts.items()})
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want)


def test_first_of_each_group_stays_with_its_columns(spark):
    rows = [(3, "same text here", "a"), (1, "same text here", "b"), (2, "other words entirely", "c"), (None, "same text here", "d")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert {r.component_id for r in kept.collect()} == {"b", "c"}


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark):
    same, other, third = "same text here", "other words entirely", "a third text of its own"
    rows = [(7, same, "a"), (7, same, "a"), (3, other, "b"), (7, other, "c"), (9, third, "d"), (7, third, "e"), (8, "only here and nowhere else", "f"), (8, same, "g")]
    rows += [(None, "no id and twice", "h"), (None, "no id and twice", "h"), (None, same, "i")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert sorted(r.key for r in kept.collect()) == ["a", "b", "e", "f", "h"]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_copies_of_a_fingerprint_stay_few():
    """Up to some ten million fingerprints need 11 region bits; far more of both add few copies."""
    assert [len(simhash.reached_regions(bits, 4)) for bits in (6, 11, 16)] == [22, 67, 137]
    variants = 14_000_000 * len(simhash._flips(2))
    assert (variants // simhash.VARIANTS_PER_REGION).bit_length() == 11
