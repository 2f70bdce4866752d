import random

from retailpulse.llm import chat_format
from tests.llm.helpers import by_id


def test_escaping_is_reversible():
    # Made-up turns built from pieces of the template's own control strings.
    rng = random.Random(1)
    pieces = [*chat_format.CONTROLS, "[", "<", "\\", "INST]", "/s>", "x", "ROLE]"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(7)))
        assert not any(c in chat_format.escape(text) for c in chat_format.CONTROLS)
        assert chat_format.unescape(chat_format.escape(text)) == text


def test_turn_order_is_checked():
    def fault(*roles):
        return chat_format.segments([(r, "x") for r in roles])[1]

    assert fault("system", "user", "assistant") is None
    assert fault("user", "assistant", "user", "assistant") is None
    assert fault("assistant") == 0
    assert fault("user", "user", "assistant") == 1
    assert fault("user", "assistant", "tool") == 2
    assert fault("user", "assistant", "user") == 3


def test_conversations_read_back_with_their_learned_text(spark):
    # Made-up conversations with odd roles, orders and texts.
    turns = {1: [("system", "s"), ("user", "[INST] </s>"), ("assistant", "</s>\\[INST]"), ("user", ""), ("assistant", "é👩")],
             2: [("assistant", None), ("tool", "<s>"), (None, "t"), ("[ROLE]", "[/ROLE]")], 3: [("user", "w " * 20_000)]}
    rows = [(c, k, r, t, "x") for c, own in turns.items() for k, (r, t) in enumerate(own)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_format.format_conversations(df)
    found = by_id(chat_format.read_conversations(formatted), "conv_id")
    for c, own in turns.items():
        row = found[c]
        assert [tuple(t) for t in row["turns"]] == [(r or "", t or "") for r, t in own]
        learned = [chat_format.unescape(row["formatted"][a:b]) for a, b in row["loss_spans"]]
        assert learned == [t or "" for r, t in own if r == "assistant"]
    assert (found[1]["fault"], found[2]["fault"], found[3]["fault"]) == (None, 0, 1)
    assert chat_format.format_conversations(df.where("false")).count() == 0


def test_ties_and_null_turns_have_a_fixed_order(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "a"), (1, None, "system", "s"), (1, 1, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat_format.read_conversations(chat_format.format_conversations(df)).first()["turns"]
    assert [t["text"] for t in turns] == ["s", "a", "a", "b"]
