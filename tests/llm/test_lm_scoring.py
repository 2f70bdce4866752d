import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from retailpulse.llm import lm_scoring
from tests.llm.helpers import LOWER, by_id, documents


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["\n"]


def corpus(n=300):
    """Texts in which every word depends on the one before."""
    rng = random.Random(1)
    texts = [None, "", "A b c\x1cd", "unseen words"]
    for _ in range(n):
        word, out = 0, []
        for _ in range(rng.randint(1, 80)):
            word = (word * 3 + rng.choice([1, 1, 1, 2])) % 200
            out.append(f"w{word}")
        texts.append(" ".join(out))
    return texts


def test_scores_by_corpus_frequency_are_exact(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "STEPS", 20)
    texts = corpus()
    df = documents(spark, texts, extra="score").unionByName(documents(spark, texts[:9], extra="score"))
    found = by_id(lm_scoring.score_texts(df.repartition(5), F.col("doc_id") % 10 != 3))
    counts = Counter(t for k, text in [*enumerate(texts), *enumerate(texts[:9])] if k % 10 != 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for k, text in enumerate(texts):
        own = tokens(text)
        wanted = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(row["base_score"], wanted, rel_tol=1e-9)


def test_model_beats_frequencies_on_held_out_texts(spark):
    df = documents(spark, corpus(1500))
    held_out = lm_scoring.score_texts(df, F.col("doc_id") % 5 != 0).where("not train")
    row = held_out.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert row["model"] > 0.85 * row["base"]


def test_probabilities_after_each_context_add_up_to_one():
    rng = np.random.default_rng(1)
    units = np.minimum(rng.geometric(0.05, 5000), 99)
    model = lm_scoring.LogBilinearModel(np.bincount(units, minlength=100)).fit(units, np.array([2000, 1, 2999]), 30, rng)
    two, one, word = (a.ravel() for a in np.meshgrid([0, 5, 99], [1, 60], np.arange(100), indexing="ij"))
    found = 10 ** model.log_probabilities(two, one, word)
    assert np.allclose(found.reshape(-1, 100).sum(1), 1, atol=1e-4)


def test_every_training_token_is_learned_from():
    rng = np.random.default_rng(1)
    units = rng.permutation(60_000)
    model = lm_scoring.LogBilinearModel(np.ones(60_000)).fit(units, np.array([60_000]), 1, rng)
    # The squared steps of a unit's own row begin at 1e-6; noise alone reaches few rows.
    assert (model.squares[1][:60_000] > 1.01e-6).all()


def test_units_are_counted_in_all_training_texts(spark):
    texts = ["a b a", "a c", None, "b a\na"]
    chunks = lm_scoring.chunk_texts(documents(spark, texts).repartition(4), "text", "doc_id", F.col("doc_id") != 1)
    assert lm_scoring.unit_counts(chunks, {lm_scoring.END_WORD: 0, b"a": 2}).tolist() == [3, 2, 4]


def test_texts_begin_after_two_ends():
    two, one = lm_scoring.words_before(np.array([5, 6, 7, 0, 0, 8, 0]), np.array([4, 1, 2]))
    assert two.tolist() == [0, 0, 5, 6, 0, 0, 0] and one.tolist() == [0, 5, 6, 7, 0, 0, 8]


def test_models_are_averaged_by_their_tokens(spark):
    models = [(k, k + 1, np.full(3, k, np.float32).tobytes()) for k in range(40)]
    found = lm_scoring.averaged(spark.createDataFrame(models, "part long, tokens long, packed binary"), 40).collect()
    assert len(found) == 1
    assert np.allclose(np.frombuffer(found[0]["packed"], np.float32), sum(k * (k + 1) for k in range(40)) / 820)


def test_empty_table_and_no_training_rows(spark):
    df = documents(spark, ["a b", None])
    assert lm_scoring.score_texts(df.where("false"), F.lit(True)).count() == 0
    found = by_id(lm_scoring.score_texts(df, F.lit(None).cast("boolean")))
    assert (found[0]["n_known"], found[0]["train_tokens"], found[1]["n_tokens"]) == (0, 0, 1)
    assert all(math.isfinite(r["score"]) and math.isfinite(r["base_score"]) for r in found.values())
