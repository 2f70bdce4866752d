import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from retailpulse.llm import importance_resampling as resampling

from .helpers import LOWER, by_id, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def stated(texts: dict, target: list, percent: int, least: int) -> dict:
    """Every figure of the draw, computed plainly over all texts."""
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def totals(all_texts):
        counts = [0] * resampling.BUCKETS
        for text in all_texts:
            for feature in features(text)[1]:
                counts[crc32(feature.encode()) % len(counts)] += 1
        return counts

    s, t = totals(texts.values()), totals(target)
    size = resampling.BUCKETS
    out, order = {}, []
    for key, text in texts.items():
        n_words, found = features(text)
        gains = []
        for feature in found:
            b = crc32(feature.encode()) % size
            gains.append(math.floor(1000 * math.log((t[b] + 1) * (sum(s) + size) / ((s[b] + 1) * (sum(t) + size)))))
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if n_words >= least:
            order.append((-score, key))
    for rank, (_, key) in enumerate(sorted(order)[: len(order) * percent // 100], 1):
        out[key][3] = rank
    return out


@pytest.mark.parametrize("sorted_rows", [10_000, 3])
def test_matches_a_plain_computation(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(resampling, "SORTED_ROWS", sorted_rows)
    rng = random.Random(4)
    words = ["Alpha", "beta", "Ünder", "x1", "delta,", "--", "épsilon", "ZETA"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 12))) for _ in range(150)] + [None, "", "a" * 50_000, "beta " * 30_000]
    target = ["alpha beta x1", None, "", "alpha beta"]
    found = by_id(resampling.resample(documents(spark, texts, "Score"), documents(spark, target), percent=40, least_words=4))
    assert "more" not in found[0].asDict() and "text" in found[0].asDict()
    expected = stated(dict(enumerate(texts)), target, 40, 4)
    assert {k: [r["n_features"], r["weight"], r["score"], r["rank"]] for k, r in found.items()} == expected


def test_rows_without_or_with_repeated_ids_are_drawn_exactly(spark):
    text = "one two three"
    df = spark.createDataFrame([(k % 3 if k % 4 else None, text) for k in range(40)], "doc_id long, text string")
    rows = resampling.resample(df, df.limit(0), percent=50, least_words=1).collect()
    assert len(rows) == 40
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 21))
    ranked = sorted((r["rank"], -r["score"]) for r in rows if r["rank"])
    assert [s for _, s in ranked] == sorted(s for _, s in ranked)
    assert ranked[-1][1] <= min(-r["score"] for r in rows if not r["rank"])


def test_empty_table(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert resampling.resample(empty, empty).collect() == []


def test_finds_any_place_in_a_skewed_column(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 5)
    values = [7] * 300 + list(range(-50, 50)) + [2**62, 2**62 + 1, 2**62 + 2] * 3
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 50, 57, 200, 400, 401, 405, len(values)):
        found, below = resampling.kth_smallest(df, "v", k)
        assert found == sorted(values)[k - 1] and below == sum(v < found for v in values)
