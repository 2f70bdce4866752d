import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from retailpulse.llm import simhash
from retailpulse.llm.components import components
from tests.llm.helpers import by_id, documents


def groups(n, pairs):
    """Smallest member reachable from each of n nodes."""
    root = list(range(n))

    def top(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return [top(k) for k in range(n)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  three\tfour five SIX seven"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(4)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text) % 2**64 == wanted
    assert simhash.fingerprint("a b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_bit_planes_link_what_pairwise_distances_link():
    rng = np.random.default_rng(1)
    for _ in range(100):
        n, radius = int(rng.integers(1, 90)), int(rng.integers(1, 8))
        values = rng.integers(0, 2**63, 5).astype(np.uint64)[rng.integers(0, 5, n)]
        for _ in range(int(rng.integers(0, 7))):
            values = values ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        bucket = np.sort(rng.integers(0, int(rng.integers(1, 8)), n))
        near = [(a, b) for a in range(n) for b in range(a + 1, n)
                if bucket[a] == bucket[b] and int(values[a] ^ values[b]).bit_count() <= radius]
        assert simhash.link_rows(values, bucket, radius).tolist() == groups(n, near)


@pytest.mark.parametrize("part_rows", [4096, 7])
def test_all_links_are_found_between_buckets_and_cells(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    values = list(dict.fromkeys(values))
    rows = [(v - 2**64 if v >= 2**63 else v, k) for k, v in enumerate(values)]
    found = components(simhash.near_links(spark.createDataFrame(rows, "simhash long, id long")))
    got = {r["node"]: r["component"] for r in found.collect()}
    near = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    assert [got.get(k, k) for k in range(len(values))] == groups(len(values), near)


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (3, None)]
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {(r["node"], r["component"]) for r in found} == {(k, 0) for k in range(1, 21)} | {
        (k, 100) for k in range(101, 130)}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    long = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(4)]
    texts = [long[0], long[1], long[0], long[1].replace("a b c", "a b d", 1), long[2], None, "", "alone", long[3]]
    df = documents(spark, texts, extra="component_id")
    repeated = df.unionByName(df.where("doc_id = 4")).unionByName(
        spark.createDataFrame([(None, long[0], "x")], df.schema))
    found = by_id(simhash.group_near_duplicates(repeated))
    assert found[2]["component_id"] == found[None]["component_id"] == 0
    assert found[5]["component_id"] == found[6]["component_id"] == 5
    kept = simhash.drop_near_duplicates(repeated)
    assert kept.columns == df.columns
    sizes = defaultdict(int)
    for row in found.values():
        sizes[row["component_id"]] += 1
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(sizes)
    assert kept.where("doc_id is null").count() == 0  # a copy of the first document
    assert simhash.drop_near_duplicates(df.where("false")).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_their_text(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(4))
    near = b.replace("a b", "a c", 1)
    rows = [(None, a), (None, a), (None, b), (None, near), (7, c), (7, d), (7, d), (8, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    texts = {r["text"]: r["doc_id"] for r in kept}
    assert (texts[a], texts[c], texts[d]) == (None, 7, 7) and (b in texts) != (near in texts)
