"""Exact token counts at every prefix of every text.

For each text the operator stores one signed byte per character: how much that
character changes the token count.  The sum of the first ``n`` bytes is the exact
count of the text's first ``n`` characters, so truncation and budget questions need
no second encoding.  The steps come from a dynamic program over the prefixes of each
distinct piece (see :mod:`termgrove.llm.bpe`).

Null texts count as empty: no bytes, no tokens.  Repeated rows are counted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.bpe import encoder
from termgrove.llm.words import whole_text


def longest_prefix(steps: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int, keep_steps: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_tokens, and fit_chars: the longest prefix within ``budget`` tokens.

    With ``keep_steps`` the per-character steps are stored as ``token_steps`` (binary).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens, fits, kept = [], [], []
            for text in texts:
                steps = bpe.prefix_steps(text)
                tokens.append(int(steps.sum(dtype=np.int64)))
                fits.append(len(text) if tokens[-1] <= budget else longest_prefix(steps, budget))
                if keep_steps:
                    kept.append(steps.tobytes())
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()), pa.array(fits, pa.int64())]
            names = ["doc_id", "n_bytes", "n_tokens", "fit_chars"]
            if keep_steps:
                columns.append(pa.array(kept, pa.binary()))
                names.append("token_steps")
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, n_tokens bigint, fit_chars bigint"
    return rows.mapInArrow(count, schema + (", token_steps binary" if keep_steps else ""))
