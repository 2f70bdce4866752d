import random

import numpy as np
import pytest

from retailpulse.llm import language_id
from tests.llm.helpers import by_id

#: Syllables of two invented languages that share some.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su", "la"], "bb": ["ksch", "lur", "gath", "ren", "orf", "la"]}


def text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    texts = [(text(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(60)]
    return language_id.LanguageModel(sorted(SYLLABLES)).fit(*map(list, zip(*texts)))


def test_messages_equal_a_plain_forward_pass():
    rng = np.random.default_rng(1)
    evidence, transfer = rng.random((57, 3)) + 0.01, rng.random((3, 3)) + 0.01
    resets = rng.random(57) < 0.2
    resets[0] = True
    found, message = language_id.run_messages(evidence, transfer, resets), None
    for k in range(57):
        message = evidence[k] * (1 if resets[k] else message @ transfer)
        message = message / message.sum()
        assert np.allclose(found[k], message, atol=1e-5)


def test_held_out_accuracy(model):
    rng = random.Random(2)
    truth = [rng.choice(["aa", "bb"]) for _ in range(300)]
    names, scores, _ = model.identify([text(rng, t, rng.randint(3, 50)) for t in truth])
    assert sum(a == b for a, b in zip(names, truth)) >= 0.97 * len(truth)
    assert all(0 <= s <= 1 for s in scores)


def test_switching_texts_are_labelled_word_by_word(model):
    rng = random.Random(3)
    shares, _ = model.label_words([text(rng, "aa", 40) + " " + text(rng, "bb", 60)])
    assert (shares[:38].argmax(1) == 0).mean() > 0.95 and (shares[42:].argmax(1) == 1).mean() > 0.95


def test_documents(spark, model):
    rng = random.Random(4)
    rows = [(k, text(rng, lang, 40), lang) for k, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, None), (101, "", None), (102, "12 !? …", "aa"), (103, text(rng, "bb", 20_000), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumnRenamed("lang", "LANG")
    trained = language_id.train(df, lang_col="LANG")
    found = by_id(language_id.identify_languages(df, trained))
    assert [found[k]["lang_pred"] for k in (100, 101, 102, 103)] == ["und", "und", "und", "bb"]
    assert sum(found[k]["lang_pred"] == ["aa", "bb"][k % 2] for k in range(60)) >= 58
    nothing = language_id.train(df.where("false"), lang_col="LANG")
    assert {r["lang_pred"] for r in language_id.identify_languages(df, nothing).collect()} == {"und"}


def test_rows_without_an_id_are_learned_from(spark):
    rng = random.Random(5)
    rows = [(None, text(rng, "aa", 20), "aa") for _ in range(400)] + [(k, text(rng, "bb", 20), "bb") for k in range(400)]
    rows += [(None, rows[0][1], "aa")] * 2000  # copies count once
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = language_id.training_sample(df, "text", "lang", "doc_id").collect()
    assert sorted(r["lang"] for r in drawn) == ["aa"] * 300 + ["bb"] * 300
    assert len({r["text"] for r in drawn}) == 600
    assert language_id.train(df).labels == ["aa", "bb"]
