"""String helpers: lenient UTF-8 decoding, white-space splitting and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode White_Space plus the four
# ASCII information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"[\s\x1c-\x1f]"
_WS_RUN = r"(?U)" + WHITE_SPACE_CLASS + "+"
_WS_EDGES = r"(?U)^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace_all(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode_utf8_lenient(content) -> Column:
    """Decode bytes as UTF-8, dropping every invalid byte sequence; null reads as ''.

    Everything else is kept, a genuine U+FFFD or a leading byte-order mark included.
    Repairing marks each ill-formed subsequence with U+FFFD, so genuine ones are spelled
    as two private characters meanwhile.
    """
    raw = col_of(content).cast("string")
    hidden = _replace_all(raw, ("\ue000", "\ue000\ue001"), ("\ufffd", "\ue000\ue002"))
    repaired = _replace_all(
        F.make_valid_utf8(hidden), ("\ufffd", ""), ("\ue000\ue002", "\ufffd"), ("\ue000\ue001", "\ue000"))
    return (
        F.when(raw.isNull(), F.lit(""))
        .when(F.is_valid_utf8(raw), raw)
        .otherwise(repaired)
    )


def split_white_space(text) -> Column:
    """Array of the pieces of ``text`` between runs of white space (no empty pieces)."""
    parts = F.split(col_of(text), _WS_RUN)
    return F.filter(parts, lambda p: p != F.lit(""))


def strip_white_space(text) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(col_of(text), _WS_EDGES, "")


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def parent_folder(path) -> Column:
    """The part of a path before its last '/' ('' when there is none)."""
    return F.regexp_extract(col_of(path), r"(?s)^(.*)/", 1)


def segment_after(path, prefix: str) -> Column:
    """The path segment right after ``prefix`` (for example the dataset below a corpus root)."""
    p = col_of(path)
    rest = F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))
    return F.substring_index(rest, "/", 1)
