"""SimHash groups against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelwash.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def some_texts() -> dict[int, str | None]:
    rng = random.Random(11)
    base = [f"w{rng.randint(0, 500)}" for _ in range(300)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one two", 4: "ONE\ntwo", 5: "one two", 6: "É è É è é", 7: "x " * 50}
    for i in range(10, 200):
        own = list(base) if i % 3 else [f"k{rng.randint(0, 90)}" for _ in range(rng.randint(1, 40))]
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = f"new{rng.random()}"
        texts[i] = " ".join(own)
    texts[300] = texts[11].upper()
    return texts


@pytest.mark.parametrize("pair_keys", [simhash.PAIR_KEYS, 3])
def test_groups_equal_brute_force(spark, pair_keys):
    """Also when nodes of the trie are opened step by step."""
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id bigint, text string, id string, fingerprint int")
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    assert prints[0] == prints[1] == prints[2] == 0
    groups = plain_groups(prints)
    assert 20 < len(set(groups.values())) < len(groups) - 50
    got = simhash.simhash_groups(docs, pair_keys=pair_keys).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_trie_join_finds_all_near_fingerprints(spark):
    """Chains of fingerprints that differ in up to four bits, spread over all positions."""
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            prints.add(value)
            for bit in rng.sample(range(64), rng.randint(3, 6)):
                value ^= 1 << bit
    prints = dict(enumerate(prints))
    rows = [(i, value - (1 << 64) if value >> 63 else value) for i, value in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "id bigint, fingerprint bigint")).collect()
    group = {i: i for i in prints}
    for _ in prints:
        for src, dst in links:
            group[src] = group[dst] = min(group[src], group[dst])
    assert group == plain_groups(prints)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = some_texts()[10].encode()
    whole = np.concatenate(list(simhash.shingle_hashes(text, 4)))
    monkeypatch.setattr(simhash, "PIECE_BYTES", 7)
    assert np.array_equal(whole, np.concatenate(list(simhash.shingle_hashes(text, 4))))


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, None), (4, "a b c d e"), (4, "other words")], "doc_id bigint, text string")
    rows = simhash.simhash_groups(docs).orderBy(F.col("component_id").asc_nulls_first()).collect()
    assert [r["component_id"] for r in rows] == [None, None, 4, 4]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
