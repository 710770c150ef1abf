import re

from odd_texts import ODD_TEXTS

from termgrove.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    "Released under the MIT License.",
    "under\nthe (MIT) license; Apache License, Version 2.0 and CC-BY-NC, under the mit license",
    "under the mit licenses",
    "xunder the mit license",
    "cc by nc cc by nc",
    "apache license version 22",
    "éunder the mit license",
]


def phrases(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, name) for p, name in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({name for _, name in found}))


def test_phrases_equal_a_plain_search(make_docs):
    texts = TEXTS + ODD_TEXTS
    rows = licenses.detect_licenses(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == phrases(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])


def test_signatures_and_suppression(make_docs):
    expected = {
        "Licensed under the GNU Lesser General Public License v3.0": "lgpl-3",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "This file is distributed under the Mozilla Public License, version 2.0": "mpl-2",
        "Published under Creative Commons Attribution-ShareAlike": "cc-by-sa",
        "the license of our hearts is love": "",
        "He admitted it": "",
    }
    rows = licenses.detect_licenses(make_docs(list(expected))).collect()
    assert {list(expected)[r["doc_id"]]: r["labels"] for r in rows} == expected


def test_empty_table(make_docs):
    assert licenses.detect_licenses(make_docs([])).count() == 0


def labels(make_docs, texts):
    return {texts[r["doc_id"]]: r["labels"] for r in licenses.detect_licenses(make_docs(texts)).collect()}


def test_statements_across_lines_and_in_every_grant_form(make_docs):
    expected = {
        "licensed under the GNU\nGeneral Public License, version 3": "gpl-3",
        " * licensed under the GNU Lesser\n * General Public License, version 3": "lgpl-3",
        "provided freely under the GPL v3": "gpl-3",
        "covered under the MPL 2.0": "mpl-2",
        "published under Creative\nCommons Attribution-NonCommercial": "cc-by-nc",
        "MIT license: BSD": "bsd,mit",
    }
    assert labels(make_docs, list(expected)) == expected


def test_common_identifiers(make_docs):
    expected = {
        "Apache-2.0": "apache-2",
        "MIT": "mit",
        "ISC": "isc",
        "BSD-2-Clause": "bsd-2-clause",
        "BSD-3-Clause": "bsd-3-clause",
        "GPL-2.0-only": "gpl-2",
        "GPL-3.0": "gpl-3",
        "GPL-3.0-or-later": "gpl-3",
        "LGPL-2.1": "lgpl-2.1",
        "AGPL-3.0": "agpl-3",
        "MPL-2.0": "mpl-2",
        "EPL-2.0": "epl-2",
        "BSL-1.0": "boost",
        "CC0-1.0": "cc0",
        "CC-BY-4.0": "cc-by",
        "CC-BY-SA-4.0": "cc-by-sa",
        "Unlicense": "unlicense",
        "Zlib": "zlib",
    }
    texts = {f"{before}: {name}": label for name, label in expected.items() for before in ("SPDX-License-Identifier", "License")}
    assert labels(make_docs, list(texts)) == texts


def test_license_texts_and_headers(make_docs):
    expected = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software": "boost",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that": "isc",
        "Licensed under the Apache License, Version 2.0 (the \"License\")": "apache-2",
        "# redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or": "gpl-3",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991": "gpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "mpl-2",
        "made available under the terms of the Eclipse Public License 2.0": "epl-2",
        "This is free and unencumbered software released into the public domain.": "public-domain,unlicense",
        "Altered source versions must be plainly marked as such": "zlib",
        "permission to leave is hereby granted to all": "",
    }
    assert labels(make_docs, list(expected)) == expected


def test_plain_prose_lists_and_expressions(make_docs):
    expected = {
        "a paper published by MIT researchers": "",
        "published in MIT Technology Review": "",
        "provided by ISC West": "",
        "distributed by Artistic Productions": "",
        "released by the team under the MIT License": "mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: (GPL-2.0 OR MIT)": "gpl-2,mit",
        "SPDX-License-Identifier: (MIT AND (LGPL-2.1 OR BSD-3-Clause))": "bsd-3-clause,lgpl-2.1,mit",
        "Dual licensed under the MIT and GPL licenses": "gpl,mit",
        "under the terms of version 2 of the GNU General Public License": "",
        "licensed under the terms of version 2 of the GNU General Public License": "gpl-2",
        '"license": "Apache-2.0"': "apache-2",
        "released in the public domain": "public-domain",
    }
    assert labels(make_docs, list(expected)) == expected
