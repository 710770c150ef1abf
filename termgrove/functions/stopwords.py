"""Built-in stop lists.

``CORE_STOP_WORDS`` is the 123-word list used by the default (stemmed) profile and
by every query analysis.  ``EXTENDED_STOP_WORDS`` is the 150-word list of the
sequential (filtered) profile: the core list plus contraction fragments and a few
modal verbs.
"""

from __future__ import annotations

# The 123 core stop words, in alphabetical order.
CORE_STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about above after again against all am an and any are as at be because been before being
    below between both but by could did do does doing down during each few for from further had has
    have having he her here hers herself him himself his how i if in into is it its itself just me
    more most my myself no nor not now of off on once only or other our ours ourselves out over own
    same she should so some such than that the their theirs them themselves then there these they
    this those through to too under until up very was we were what when where which while who whom
    why with you your yours yourself yourselves
    """.split()
)

# The 27 words that the extended list adds to the core list, in alphabetical order.
EXTENDED_EXTRA_WORDS: tuple[str, ...] = tuple(
    """
    aren can cannot couldn d didn doesn don hadn hasn haven isn ll m ma o re s shouldn t ve wasn
    weren will won wouldn y
    """.split()
)

EXTENDED_STOP_WORDS: tuple[str, ...] = tuple(sorted(set(CORE_STOP_WORDS) | set(EXTENDED_EXTRA_WORDS)))

STOP_LISTS: dict[str, tuple[str, ...]] = {
    "core": CORE_STOP_WORDS,
    "extended": EXTENDED_STOP_WORDS,
    "none": (),
}


def stop_list(name_or_words) -> tuple[str, ...]:
    """Resolve a preset name (``core``, ``extended``, ``none``) or pass a word collection through."""
    if name_or_words is None:
        return ()
    if isinstance(name_or_words, str):
        try:
            return STOP_LISTS[name_or_words]
        except KeyError:
            raise ValueError(f"unknown stop list {name_or_words!r}; use one of {sorted(STOP_LISTS)}") from None
    return tuple(name_or_words)
