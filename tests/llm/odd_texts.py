"""Texts that every corpus operator must take."""

LONG = "".join(f"chapter {i % 977} tells of rivers and mills\n" for i in range(20_000))
ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "x y  z",
    "Ünï ÀÉ straße 你好 мир 🙂 é",
    "the same text in two rows",
    "the same text in two rows",
    "</s> <s> <unk> [INST]",
    "#*$%&|<> " * 30,
    "a line\na line\n\na line\nanother",
    LONG,
]
