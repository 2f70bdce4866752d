import random
import re

from retailpulse.llm import decontamination
from tests.llm.helpers import LOWER, by_id, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def search(text, items, window):
    """Compare every window with every place."""
    words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in items:
        own = WORD.findall((passage or "").translate(LOWER))
        for s in range(max(1, len(own) - window + 1) if own else 0):
            part = own[s : s + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


def test_index_finds_what_a_plain_search_finds():
    rng = random.Random(3)
    for _ in range(200):
        letters = ["a", "B", "cé", "d1", "Zz"][: rng.randint(1, 5)]

        def text(most, letters=letters):
            return rng.choice([" ", ", ", "\n"]).join(rng.choices(letters, k=rng.randrange(most)))

        items = [(str(i), text(8)) for i in range(rng.randrange(6))]
        window, texts = rng.choice([1, 2, 3, 5, 10]), [text(30) for _ in range(5)] + [None, ""]
        counts, matches = decontamination.BenchmarkIndex(items, window).find(texts)
        for t, n, found in zip(texts, counts, matches):
            hit = {k for _, a, b in found for k in range(a, b)}
            assert (n, len(hit), sorted({i for i, _, _ in found})) == search(t, items, window)


def test_documents_are_marked_with_any_number_of_blocks(spark, monkeypatch):
    words = [f"w{k}" for k in range(60)]
    items = [("1", " ".join(words[:20])), ("2", " ".join(words[15:40])), ("3", "Short one"), ("4", None), ("5", "!?")]
    texts = [" ".join(words), "so SHORT, one", " ".join(words[:9]), None, "", "x " * 50_000 + " ".join(words[20:32])]
    df = documents(spark, texts, extra="matches")
    for size in (10**9, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = by_id(decontamination.find_contamination(df, benchmark(spark, items)))
        for k, text in enumerate(texts):
            got = (found[k]["n_words"], found[k]["n_hit"], sorted({m["item_id"] for m in found[k]["matches"]}))
            assert got == search(text, items, 10)
    assert ("1", 0, 20) in [tuple(m) for m in found[0]["matches"]]


def test_removal_keeps_clean_documents_and_all_columns(spark):
    df = documents(spark, ["clean text", "a b c", None], extra="n_words")
    kept = decontamination.remove_contaminated(df, benchmark(spark, [("1", "A B")]))
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]
    assert decontamination.remove_contaminated(df, benchmark(spark, [("1", "q")]).where("false")).count() == 3
