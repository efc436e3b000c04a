import os
import random

import pytest

# Tasks run in processes of their own, which find the library by this variable.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, os.environ.get("PYTHONPATH", "")])

#: Invented passage that several rows share.
PASSAGE = " ".join(f"shared{i} word{i * 7 % 13}" for i in range(40))


def invented_rows() -> list[tuple]:
    """Texts made up for the tests: null, empty, repeated, very long, without letters, with odd characters."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 8))) for _ in range(200)]
    prose = [" ".join(rng.choices(words, k=rng.randint(3, 120))) + ".\nEnd of it." for _ in range(30)]
    odd = [None, "", " ", "\n\n", "12 34", "é世\U0001f600 \x1c  x", "a" * 700, "<|endoftext|> 's it's", "\x00b"]
    shared = [p + " " + PASSAGE + " é" + p[::-1] for p in prose[:4]]
    long = " ".join(rng.choices(words, k=30_000))
    texts = [*prose, *odd, *shared, prose[0], prose[0], long, long + " more"]
    rows = [(i, t, ["en", "de", None][i % 3], "clash", i) for i, t in enumerate(texts)]
    return [*rows, (None, prose[1], "en", "clash", 0), rows[3]]


@pytest.fixture(scope="session")
def texts(spark):
    """The invented rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame(invented_rows(), "doc_id long, text string, lang string, hash string, n long").cache()


@pytest.fixture(scope="session")
def rows():
    return invented_rows()


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
