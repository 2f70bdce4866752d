import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailpulse.llm import bpe
from tests.llm.helpers import by_id, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [
    None, "", "  \n\t", "The quick brown fox.", "DON'T we'LL I'd", "ΑΣ ΟΔΟΣ", "été İstanbul", "12 345",
    "a<|endoftext|>b <|startoftext|>", "x" * 700, "ab" * 3000, "日本語のテキスト" * 20, "👩‍👩‍👧 ok!!! ???", "word " * 500,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_encodes_and_decodes_as_the_library_does(spark, library):
    df = documents(spark, TEXTS, extra="Token_IDs")
    found = by_id(bpe.encode_texts(df, PATH, decoded=True))
    for k, text in enumerate(TEXTS):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert ids_of(found[k]["token_ids"]) == wanted
        assert found[k]["decoded_text"] == library.decode(wanted, skip_special_tokens=False)
        assert found[k]["text"] == text


def test_random_words_agree_with_the_library(library, vocabulary):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("etaoinshr'dlu.é7ß", k=rng.randint(1, 90))) for _ in range(8))
             for _ in range(300)]
    found = bpe.Encoder(vocabulary).encode(texts)
    assert [ids_of(p) for p in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_single_tree_and_forest_merge_alike(vocabulary):
    rng = random.Random(6)
    for leaves in (1, 2, 8, 32):
        low = leaves // 2 + 2 if leaves > 1 else 1
        words = ["".join(rng.choices("thein", k=rng.randint(low, leaves + 1))).encode() for _ in range(60)]
        assert bpe.TreeForest(vocabulary, words, leaves).merge() == [bpe.merge_long(vocabulary, w) for w in words]


def test_empty_table(spark):
    assert bpe.encode_texts(documents(spark, ["a"]).where("false"), PATH).count() == 0
