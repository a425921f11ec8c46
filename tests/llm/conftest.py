"""Small tables built by the tests of the text operators."""

from __future__ import annotations

import os

import pytest

#: Invented texts with odd ones among them: null, empty, blank, repeated, mixed script, long.
LINE = "this line stands in many documents and is long enough"
TEXTS = [
    None, "", " \n\t ", "one", "one", "Two words", "a\n\nb", "été à la plage, İstanbul 中文。 x&&& don't <|endoftext|>.",
    *[f"intro {i}\n {LINE.upper() if i % 2 else LINE}\t\nend {i}\n{LINE}" for i in range(6)],
    "word " * 3000 + "end", "the same eight words come twice in here " * 2 + "and then it ends with some more words that differ",
]


@pytest.fixture()
def docs(spark):
    """Documents with a source that holds most rows, and columns whose names operators use themselves."""
    rows = [(i, text, [None, "en", "fr"][i % 3], "big" if i % 4 else None, len(text or ""), i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Copy int")


@pytest.fixture()
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
