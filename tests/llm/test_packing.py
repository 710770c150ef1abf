import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from termgrove.llm import packing


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_is_valid_and_never_below_the_bound(lengths):
    lengths = np.array(lengths)
    sequence, offset, free = packing.best_fit(lengths, 20)
    for s in range(len(free)):
        inside = np.flatnonzero(sequence == s)
        order = inside[np.argsort(offset[inside])]
        assert offset[order].tolist() == [0, *np.cumsum(lengths[order])[:-1].tolist()]
        assert lengths[order].sum() + free[s] == 20
    assert -(-lengths.sum() // 20) <= packing.lower_bound(lengths, 20) <= len(free)


def test_packed_documents_hold_all_tokens(make_docs, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = prose(300, 90) + ODD_TEXTS
    rows = packing.pack(packing.token_pieces(make_docs(texts), path, 128), 128, group_pieces=60).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert by_doc.keys() == set(range(len(texts)))
    for doc, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        pieces.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 128)))
        assert all(r["length"] == 128 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        assert sum(r["length"] for r in pieces) == len(ids)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1].tolist()]
        assert sum(r["length"] for r in pieces) <= 128
    assert len(by_sequence) <= 1.03 * packing.lower_bound(np.array([r["length"] for r in rows]), 128)


def test_empty_table(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(packing.token_pieces(make_docs([]), path)).count() == 0
