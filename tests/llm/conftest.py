import os
import random

import pytest

WORDS = ("the river town bridge winter market road house letter song field stone évier Straße niño 42 light paper "
         "garden night school water mountain glass horse wheel candle forest island").split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def texts():
    """Made-up documents by id: prose, exact and near copies, repeated lines, odd white space, empty and NULL texts."""
    long = prose(1, 3000)
    near = long.split(" ")
    near[40] = "changed"
    shared = "This line stands in many documents."
    made = {i: f"{prose(i, 60)}\n{shared if i % 2 else prose(i + 500, 8)}\n{prose(i + 900, 30)}" for i in range(10, 70)}
    return made | {1: long, 2: long.replace(" ", "\t\n ", 5), 3: " ".join(near), 4: None, 5: "", 6: " \n ", 7: "one", 8: "One", 9: "a b\n\n  a B ",
                   80: "İΣ ﬁ ① x́ <|endoftext|> ▁▁ 👩‍👩‍👧 \x85 \x1c\x00 it's", 81: "x" * 5000, 82: made[11], 83: f"  {shared.upper()}\t", 84: "  double  spaces "}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names operators also use for their results."""
    rows = [(i, t, "src0", 0.5, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, shard int").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
