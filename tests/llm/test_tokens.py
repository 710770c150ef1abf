import os

import numpy as np
import pytest
from odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from termgrove.llm import tokens
from termgrove.llm.bpe import encoder

TEXTS = [t or "" for t in ODD_TEXTS] + [
    "It's the miller's   boat,\n\n  isn't it?  ",
    "don't 12345 v2.0 __init__ (see: [x])",
    "tabs\tand\r\nbreaks   ",
    "Größe ñandú œuvre ½ Ω שלום",
    "supercalifragilisticexpialidocious" * 4,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer(make_docs, path):
    tokenizer = Tokenizer.from_file(path)
    rows = tokens.count_tokens(make_docs([None, *TEXTS]), path, 20, keep_steps=True).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = [None, *TEXTS][r["doc_id"]] or ""
        assert r["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert r["n_bytes"] == len(text.encode())
        assert len(r["token_steps"]) == len(text)
        assert len(tokenizer.encode(text[: r["fit_chars"]], add_special_tokens=False).ids) <= 20


def test_every_prefix_has_its_exact_count(path):
    tokenizer = Tokenizer.from_file(path)
    for text in TEXTS:
        if len(text) > 1000 or "</s>" in text:
            continue
        counts = np.cumsum(encoder(path).prefix_steps(text), dtype=int)
        assert counts.tolist() == [len(tokenizer.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)], text


def test_long_pieces_have_exact_prefix_counts(path):
    tokenizer = Tokenizer.from_file(path)
    piece = "".join(chr(97 + i * i * 7 % 26) for i in range(300)) + "é" * 50
    counts = np.cumsum(encoder(path).prefix_steps(piece), dtype=int)
    assert counts.tolist() == [len(tokenizer.encode(piece[:n], add_special_tokens=False).ids) for n in range(1, len(piece) + 1)]
    word = "x" * 200_000
    assert encoder(path).prefix_steps(word).sum(dtype=int) == len(tokenizer.encode(word, add_special_tokens=False).ids)


def test_encoded_ids_equal_the_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    for text in TEXTS:
        ids = np.frombuffer(encoder(path).encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(make_docs, path):
    assert tokens.count_tokens(make_docs([]), path, 20).count() == 0
