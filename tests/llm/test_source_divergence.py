import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from retailpulse.llm import source_divergence as divergence

from .helpers import LOWER

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, TERM string"


def stated(rows) -> set:
    """The whole audit, computed plainly."""
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        texts[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang, source in counts:
        kept = [t for t, n in texts[lang].items() if n >= 10]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        own, whole = shares(counts[lang, source]), shares(sum((counts[lang, s] for s in sources), Counter()))
        pairs = []
        for other in sources:
            if other != source:
                q = shares(counts[lang, other])
                pairs.append((-sum(f(own[t], q[t]) for t in kept), other.encode()))
        marks = [(-f(own[t], whole[t]), t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:10])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_matches_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 40)
    monkeypatch.setattr(divergence, "TABLE_CELLS", 30)
    rng = random.Random(3)
    words = ["the", "Of", "über", "x" * 9, "y" * 16, "z" * 17, "Z" * 40, "日本語日本語", "don't", "a1b", "abcdefgh", "É"]
    words += ["".join(rng.choices("abc", k=3)) for _ in range(30)]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]))
            for _ in range(200)]
    rows += [(None, "en", "bare"), ("rare", "la", "one"), ("", "la", "two"), ("word " * 50_000 + "q" * 100_000, "en", "s1")] + rows[:5]
    found = divergence.audit_sources(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == stated(rows)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_huge_counts(spark):
    n, size = 10**15 + 1, 3 * 10**15 + 7
    df = spark.createDataFrame([(n, size)], "n long, size long")
    found = df.select(divergence.smoothed_share(F.col("n"), F.col("size"))).first()[0]
    assert found == 1 + 10**9 * (n + 2) // size


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(40), rng.integers(0, 1 << 63, 500).astype(np.uint64) & np.uint64(3 << 15)]
    assert divergence.radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()
