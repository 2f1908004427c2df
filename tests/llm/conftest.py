"""Small document sets that the tests of this folder share.  All texts are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wø xi zu".split()


def sentence(rng, words=12):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def texts():
    """Texts by id: plain, copied, edited, sharing passages, very long, repetitive, blank, empty and null."""
    rng = random.Random(5)
    plain = ["\n".join(sentence(rng, rng.randint(5, 25)) for _ in range(rng.randint(1, 15))) for _ in range(60)]
    shared = " ".join(sentence(rng) for _ in range(8))
    found = dict(enumerate(plain))
    for i in range(60, 75):
        found[i] = plain[i % 7]
    for i in range(75, 95):
        words = plain[i % 20].split(" ")
        for _ in range(max(len(words) // 40, 1)):
            words[rng.randrange(len(words))] = "edited"
        found[i] = " ".join(words)
    for i in range(95, 105):
        found[i] = f"{sentence(rng)} {shared}\t{sentence(rng)}"
    found |= {105: None, 106: "", 107: " \n\t ", 108: "word", 109: "Word", 110: "two words", 111: "a b " * 200,
              112: " ".join(sentence(rng) for _ in range(2500)), 113: "x" * 3000, 114: "x" * 3000, 115: "日本語のテキスト。" * 30,
              116: "<|endoftext|> it's  42 <|endoftext|>", 117: None, 118: "🙂" * 40, 119: "... --- !!!"}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if i % 11 == 0 else "ab"[i % 2], None if i % 10 == 3 else f"s{i % 10 % 4}", len(t or ""))
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
