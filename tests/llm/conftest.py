import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of tokenizer files, from TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture()
def odd_docs(spark):
    """A small table with NULLs, empty, repeated and long texts and a column of a clashing name."""
    words = " ".join(f"word{i % 97} item{i}" for i in range(4000))
    rows = [(5, "same text over and over again here", "en"), (1, "same text over and over again here", None), (2, None, "en"),
            (3, "", None), (4, words, "en"), (9, words + " end", "de"), (7, "  \n\t ", "en"), (8, "Ünïcödé 你好 👋 ß", None)]
    return spark.createDataFrame([(i, t, lang, 1, "x") for i, t, lang in rows], "doc_id long, text string, lang string, start int, piece string")
