import random
import re

import numpy as np
import pytest

from retailpulse.llm import personal_data
from retailpulse.llm.personal_examples import made_up_documents

from .helpers import by_id, documents

# All names, addresses and numbers in these tests are made up.
STATED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def stated(text: str) -> list:
    """The fixed patterns, matched plainly."""
    out = []
    for kind, pattern in STATED.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return out


@pytest.fixture(scope="module")
def model():
    return personal_data.train()


def test_patterns_match_their_definition():
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices(["1", "2", "0", "45", ".", "@", "a", "b.c", "-", " ", "+", "(", "_", "%", "é", "255", "\n"], k=rng.randrange(40)))
        assert personal_data.pattern_spans(text) == stated(text), text
    assert [s[0] for s in personal_data.pattern_spans("5105 1051-0510 5100 x@y.de 10.0.0.255 +1 (377) 555-0271")] == ["email", "ip", "card", "phone"]


def test_long_texts_take_time_in_proportion(model):
    for unit in ("a", "1", "1.", "+1 ", "A ", "a@", "é\n", "Ab "):
        text = unit * (400_000 // len(unit))
        assert len(model.find([text])) == 1


def test_marginals_equal_those_of_all_labellings(model):
    """On texts whose links form no loop, messages give exact beliefs."""
    tokens = personal_data.Tokens()
    tokens.add(0, "Mrs Weber sat. then weber and Paul met Weber 12 times", [])
    assert tokens.chain and tokens.skips
    own = model.weights[np.array(tokens.features)].sum(axis=1)
    n, labels = own.shape
    totals = np.zeros((n, labels))
    for labelling in np.ndindex(*[labels] * n):
        score = sum(own[k, label] for k, label in enumerate(labelling))
        score += sum(model.beside[labelling[a], labelling[b]] for a, b in tokens.chain)
        score += sum(model.repeat[labelling[a], labelling[b]] for a, b in tokens.skips)
        totals[np.arange(n), labelling] += np.exp(score)
    assert np.allclose(model.infer(tokens)[0], totals / totals.sum(axis=1, keepdims=True), atol=0.01)


def test_outlines_and_words_beside_are_read_once_per_word():
    def plain(word):
        signs = ["9" if c.isdecimal() else "X" if c.isupper() else "x" if c.isalpha() else c for c in word[:40]]
        return "".join(c for k, c in enumerate(signs) if k == 0 or signs[k - 1] != c)

    rng = random.Random(4)
    for _ in range(4000):
        word = "".join(rng.choices("aabcXY19.-éÉǅß漢٣", k=rng.choice([0, 1, 2, 3, 8, 50])))
        assert personal_data._form(word) == plain(word), word
    personal_data._neighbour.cache_clear()
    tokens = personal_data.Tokens()
    tokens.add(0, "Ab Cd " * 50, [])
    assert {len(f) for f in tokens.features} == {personal_data.WORD_FEATURES}
    assert personal_data._neighbour.cache_info().misses == 3


def test_finds_unseen_persons_and_repeats_help(model):
    held_out = made_up_documents(300, seed=77)

    def score():
        found = [{s[:3] for s in spans} for spans in model.find([text for text, _ in held_out])]
        right = sum(len(f & set(spans)) for f, (_, spans) in zip(found, held_out))
        return right / sum(map(len, found)), right / sum(len(spans) for _, spans in held_out)

    precision, recall = score()
    assert precision > 0.9 and recall > 0.83
    learned, model.repeat = model.repeat, np.zeros_like(model.repeat)
    assert score()[1] < recall - 0.1
    model.repeat = learned


def test_adds_what_patterns_miss(spark, model):
    texts = ["Dear Mr Zorvath, thank you. She said that Zorvath agreed.", "Call 377-555-0271 now.", None, "", "no data here",
             "Phone +1 (377) 555-0271"]
    found = by_id(personal_data.find_personal_data(documents(spark, texts, "Personal_Data"), model))
    spans = [[(s["kind"], texts[k][s["start"]:s["end"]], s["by_pattern"]) for s in found[k]["personal_data"]] for k in range(len(texts))]
    assert spans == [[("person", "Zorvath", False)] * 2, [("phone", "377-555-0271", False)], [], [], [],
                     [("phone", "+1 (377) 555-0271", True)]]
    assert "text" in found[0].asDict()


def test_digests_count_patterns_only_and_tables_may_be_empty(spark, model):
    df = documents(spark, ["Call 377-555-0271 or +1 377-555-0271, a@b.de"] * 2)
    rows = personal_data.personal_data_digests(personal_data.find_personal_data(df, model)).collect()
    assert [(r["n_email"], r["n_phone"], r["spans"]) for r in rows] == [(1, 1, "email:38:44,phone:5:17,phone:21:36")] * 2
    assert personal_data.find_personal_data(df.limit(0), model).collect() == []
