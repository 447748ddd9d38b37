import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyfold.llm.token_counts import TokenCounter, token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Pieces made up to meet every rule of the tokenizer's split.
PIECES = ["It's", " Größe", "  ", " ", "\n", "\n\n", " \n ", "42nd", "...", "'re", "漢字かな", "🙂🙂", " ", " x", "\x1c!", "<|endoftext|>", "<|endof", "text|>", "é", "\t", "a b c", "!?"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def random_texts(n, longest):
    rng = np.random.default_rng(5)
    return ["".join(rng.choice(PIECES, int(k))) for k in rng.integers(0, longest, n)]


def test_counts_of_short_texts(plain):
    counter = TokenCounter(TOKENIZER)
    for text in random_texts(3000, 12):
        assert counter.count(text) == plain(text), text


@pytest.mark.parametrize("step, overlap", [(40, 30), (200, 64)])
def test_chunks_give_the_counts_of_whole_texts(spark, plain, step, overlap):
    texts = random_texts(300, 400) + [None, "", " ", "x" * 5000, " " * 3000, "a" * 700 + " b" * 700, "漢字" * 900, "<|endoftext|>" * 60]
    rows = [(None if i == 3 else i // 2, text, 1) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in token_counts(df, TOKENIZER, step, overlap).collect())
    assert got == sorted((str(i), len((t or "").encode()), plain(t)) for i, t, _ in rows)


def test_no_rows(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
