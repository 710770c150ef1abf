"""Byte-level BPE over cached pieces, with exact token counts at every character prefix.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its leading
space, a number, a run of punctuation) and then encodes each piece on its own.  Pieces
recur all the time, so each worker encodes a piece once and joins the stored ids.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

# Characters for which Python's classes agree with the tokenizer's own letter, number
# and space classes.  A text with any other character is cut by the tokenizer itself.
UNSAFE = re.compile(r"[^\t-\r -~À-ɏ‐-‧€]")
PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
CONTRACTION = re.compile(r"'(?:[stmd]|re|ve|ll)")
SPACE_RUN = re.compile(r"\s{2,}(?=\S)")
CACHE_PIECES = 250_000
SHORT_PIECE = 64
# Signed changes of a count as single bytes.
STEPS = {n: bytes([n & 255]) for n in range(-128, 128)}


class BpeEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self.specials = set(specials)
        self._ids: dict[str, bytes] = {}
        self._steps: dict[str, bytes] = {}
        self._prefixes: dict[str, tuple[bytes, int, str]] = {"": (b"", 0, "")}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._vocabulary = self.tokenizer.get_vocab()
        self._longest = max(map(len, self._vocabulary))

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens; joined they give the text."""
        if not UNSAFE.search(text):
            return PIECE.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _looked_up(self, cache: dict[str, bytes], pieces: list[str], fill) -> bytes:
        found = list(map(cache.get, pieces))
        if None in found:
            missing = list(dict.fromkeys([p for p, x in zip(pieces, found, strict=True) if x is None]))
            new = dict(zip(missing, fill(missing), strict=True))
            if len(cache) < CACHE_PIECES:  # common pieces come early; later rare ones are not kept
                cache.update(new)
            found = [new[p] if x is None else x for p, x in zip(pieces, found, strict=True)]
        return b"".join(found)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(_mapped(p))] for p in pieces]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        return b"".join(
            struct.pack("<I", self.tokenizer.token_to_id(p)) if p in self.specials else self._looked_up(self._ids, self.pieces(p), self._encode_pieces)
            for p in parts
        )

    # Counts at every prefix.

    def _fits(self, left: str, right: str) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) > 2 * CACHE_PIECES:
                self._pairs.clear()
            known = [t.value for t in self.tokenizer.model.tokenize(left + right)] == [left, right]
            self._pairs[left, right] = known
        return known

    def _short_steps(self, mapped: str) -> bytes:
        """Per byte of a piece, the change of its token count.

        The last token of an encoding is the longest suffix that BPE keeps apart from the
        last token of what precedes it.  Words share many prefixes, so each one's steps,
        count and last token are kept.
        """
        known = self._prefixes
        end = len(mapped)
        while (found := known.get(mapped[:end])) is None:
            end -= 1
        steps, count, last = found
        for end in range(end + 1, len(mapped) + 1):
            for start in range(end):
                last = mapped[start:end]
                if last in self._vocabulary:
                    before = known[mapped[:start]]
                    if not start or self._fits(before[2], last):
                        break
            steps += STEPS[before[1] + 1 - count]
            count = before[1] + 1
            known[mapped[:end]] = steps, count, last
        return steps

    def _long_steps(self, mapped: str) -> bytes:
        """The same for a long piece, in memory that grows with its length only."""
        counts, lasts = [0], [""]
        for end in range(1, len(mapped) + 1):
            for start in range(max(0, end - self._longest), end):
                token = mapped[start:end]
                if token in self._vocabulary and (not start or self._fits(lasts[start], token)):
                    break
            counts.append(counts[start] + 1)
            lasts.append(token)
        return b"".join(STEPS[after - before] for before, after in zip(counts, counts[1:], strict=False))

    def _piece_steps(self, pieces: list[str]) -> list[bytes]:
        if len(self._prefixes) > 2 * CACHE_PIECES:
            self._prefixes = {"": (b"", 0, "")}
        out = []
        for piece in pieces:
            if piece[0] == "'" and CONTRACTION.fullmatch(piece):  # a cut contraction is no longer one piece
                counts = [0, *(self.count(piece[:i]) for i in range(1, len(piece) + 1))]
                out.append(b"".join(STEPS[after - before] for before, after in zip(counts, counts[1:], strict=False)))
                continue
            mapped = _mapped(piece)
            steps = self._short_steps(mapped) if len(mapped) <= SHORT_PIECE else self._long_steps(mapped)
            if len(steps) > len(piece):  # add up the bytes of each character
                ends = [0, *accumulate(len(c.encode()) for c in piece)]
                steps = bytes([sum(steps[a:b]) & 255 for a, b in zip(ends, ends[1:], strict=False)])
            out.append(steps)
        return out

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def prefix_steps(self, text: str) -> np.ndarray:
        """Per character, by how much it changes the token count: the sum of the first
        ``n`` steps is the exact token count of ``text[:n]``.

        A cut inside a special token's string counts as a cut before it.
        """
        parts = self.special.split(text) if self.special and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.specials:
                steps = np.zeros(len(part), np.int8)
                steps[-1] = 1
            else:
                steps = np.frombuffer(self._looked_up(self._steps, self.pieces(part), self._piece_steps), np.int8)
                runs = [m.span() for m in SPACE_RUN.finditer(part)]
                if runs:
                    steps = steps.copy()
                for a, b in runs:  # cut right after a run of spaces, the run is one piece
                    run = int(np.frombuffer(self._looked_up(self._steps, [part[a:b]], self._piece_steps), np.int8).sum())
                    change = run - int(steps[a:b].sum())
                    steps[b - 1] += change
                    steps[b] -= change
            out.append(steps)
        return np.concatenate(out) if len(out) != 1 else out[0]


def _byte_chars() -> dict[int, str]:
    """The printable character that byte-level BPE vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(spare)) for b in range(256)}


BYTE_CHARS = _byte_chars()


def _mapped(piece: str) -> str:
    """A piece as the vocabulary spells it, one character for each byte."""
    return piece.encode().decode("latin-1").translate(BYTE_CHARS)


@lru_cache(maxsize=2)
def encoder(path: str) -> BpeEncoder:
    """One encoder per worker process and tokenizer file."""
    return BpeEncoder(path)
