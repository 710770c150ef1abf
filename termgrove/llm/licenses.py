"""License detection by ordered signature rules.

A few fixed phrases are counted by word position in the whole text.  Statements of a
license are then cut out of the whole text, across line ends and comment marks: any
license name in one of the forms in which texts state a license, and passages that only the
text, the header or the address of a license has.  The signatures, one for each spelling of
a name and one for each passage, say which licenses a statement means; each runs only where
its keyword occurs, and once for statements that are repeated word for word.

Finds in a statement may overlap.  One that lies within another of higher priority, or
within a longer one of equal priority, is dropped: "GNU Lesser General Public License" also
holds the words of the general license, and counts as the lesser one only.

Null texts are empty: no words, no labels, score 0.  Repeated rows are judged row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.words import let, whole_text

WORD_CHARS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
LICENSE_WORD = f"[{WORD_CHARS}]+"

# Phrases whose words must stand consecutively, with the label that each one states.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# In all patterns below, a blank stands for a gap between words (GAP).
V = r",?(?: |-)?\(?(?:version|v\.?)?(?: |-)?"
GNU = r"(?:,? as published by the free software foundation)?[,;:]?(?: |-)?\(?(?:either )?(?:version|v\.?)?(?: |-)?"
S = r"(?: |-)"
CC = rf"(?:creative commons|cc){S}"
BY = r"(?:attribution|by)"
NC = rf"{S}(?:non-?commercial|nc)"
SA = rf"{S}(?:share-? ?alike|sa)"
ND = rf"{S}(?:no-? ?deriv(?:ative)?s?|nd)"
PORT = rf"(?:{S}[1-4]\.\d)?(?: (?:international|unported|generic))?"

# Names of licenses: label, keyword that must occur (lower case), pattern.  Where one name
# begins with another, the longer one stands first.
NAMES = (
    ("agpl-3", "version", r"version 3(?:\.0)? of the (?:gnu )?(?:affero general public licen[cs]e|agpl)"),
    ("lgpl-2.1", "version", r"version 2\.1 of the (?:gnu )?(?:lesser general public licen[cs]e|lgpl)"),
    ("lgpl-2", "version", r"version 2(?:\.0)? of the (?:gnu )?(?:library general public licen[cs]e|lgpl)"),
    ("lgpl-3", "version", r"version 3(?:\.0)? of the (?:gnu )?(?:lesser general public licen[cs]e|lgpl)"),
    ("gpl-1", "version", r"version 1(?:\.0)? of the (?:gnu )?(?:general public licen[cs]e|gpl)"),
    ("gpl-2", "version", r"version 2(?:\.0)? of the (?:gnu )?(?:general public licen[cs]e|gpl)"),
    ("gpl-3", "version", r"version 3(?:\.0)? of the (?:gnu )?(?:general public licen[cs]e|gpl)"),
    ("apache-2", "version", r"version 2(?:\.0)? of the apache(?: software)? licen[cs]e"),
    ("mpl-2", "version", r"version 2(?:\.0)? of the mozilla public licen[cs]e"),
    ("mit-0", "mit", r"mit(?:-0| no attribution)"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("isc", "internet", r"internet (?:systems|software) consortium"),
    ("apache-1.0", "apache", rf"apache(?: software)?(?: licen[cs]e)?{V}1\.0"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: licen[cs]e)?{V}1\.1"),
    ("apache-2", "apache", rf"apache(?: software)?(?: licen[cs]e)?{V}2(?:\.0)?"),
    ("apache-2", "asl", rf"asl{V}2(?:\.0)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero", rf"(?:bsd{S}zero{S}clause|zero{S}clause{S}bsd)"),
    ("bsd-2-clause", "bsd", rf"bsd{S}(?:2|two){S}clause"),
    ("bsd-2-clause", "bsd", rf"(?:simplified|freebsd|(?:2|two){S}clause) bsd"),
    ("bsd-3-clause", "bsd", rf"bsd{S}(?:3|three){S}clause"),
    ("bsd-3-clause", "bsd", rf"(?:new|revised|modified|(?:3|three){S}clause) bsd"),
    ("bsd-4-clause", "bsd", rf"bsd{S}(?:4|four){S}clause"),
    ("bsd-4-clause", "bsd", rf"(?:original|(?:4|four){S}clause) bsd"),
    ("bsd", "bsd", r"bsd"),
    ("bsd", "berkeley", r"berkeley software distribution"),
    ("agpl-3", "agpl", rf"(?:gnu )?agpl{GNU}3(?:\.0)?"),
    ("agpl-3", "affero", rf"(?:gnu )?affero general public licen[cs]e{GNU}3(?:\.0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{GNU}2\.1"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public licen[cs]e{GNU}2\.1"),
    ("lgpl-2", "lgpl", rf"(?:gnu )?lgpl{GNU}2(?:\.0)?"),
    ("lgpl-2", "library", rf"(?:gnu )?library general public licen[cs]e{GNU}2(?:\.0)?"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl{GNU}3(?:\.0)?"),
    ("lgpl-3", "lesser", rf"(?:gnu )?lesser general public licen[cs]e{GNU}3(?:\.0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("gpl-1", "gpl", rf"(?:gnu )?gpl{GNU}1(?:\.0)?"),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl{GNU}2(?:\.0)?"),
    ("gpl-2", "general", rf"(?:gnu )?general public licen[cs]e{GNU}2(?:\.0)?"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl{GNU}3(?:\.0)?"),
    ("gpl-3", "general", rf"(?:gnu )?general public licen[cs]e{GNU}3(?:\.0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e"),
    ("gfdl", "gfdl", rf"(?:gnu )?gfdl(?:{V}1\.[1-3])?"),
    ("gfdl", "documentation", rf"(?:gnu )?free documentation licen[cs]e(?:{GNU}1\.[1-3])?"),
    ("mpl-1.1", "mpl", rf"mpl{V}1\.1"),
    ("mpl-1.1", "mozilla", rf"mozilla public licen[cs]e{V}1\.1"),
    ("mpl-2", "mpl", rf"mpl{V}2(?:\.0)?"),
    ("mpl-2", "mozilla", rf"mozilla public licen[cs]e{V}2(?:\.0)?"),
    ("mpl", "mpl", r"mpl"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-1", "epl", rf"epl{V}1(?:\.0)?"),
    ("epl-1", "eclipse", rf"eclipse public licen[cs]e(?: -)?{V}1(?:\.0)?"),
    ("epl-2", "epl", rf"epl{V}2(?:\.0)?"),
    ("epl-2", "eclipse", rf"eclipse public licen[cs]e(?: -)?{V}2(?:\.0)?"),
    ("epl", "epl", r"epl"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl", "cddl", rf"cddl(?:{V}1\.[01])?"),
    ("cddl", "common", r"common development and distribution licen[cs]e"),
    ("cpl", "cpl-1.0", r"cpl-1\.0"),
    ("cpl", "common", r"common public licen[cs]e"),
    ("eupl", "eupl", rf"eupl(?:{V}1\.[0-2])?"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("artistic-2", "artistic", rf"artistic(?: licen[cs]e)?{V}2(?:\.0)?"),
    ("artistic", "artistic", r"artistic"),
    ("boost", "bsl-1.0", r"bsl-1\.0"),
    ("boost", "boost", r"boost software"),
    ("busl", "busl-1.1", r"busl-1\.1"),
    ("busl", "business", r"business source licen[cs]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("libpng", "libpng", r"libpng(?:-2\.0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python", "psf", r"psf(?:-2\.0)?"),
    ("python", "python", r"python software foundation"),
    ("python", "python-2.0", r"python-2\.0"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ofl", "ofl", rf"ofl(?:{V}1\.[01])?"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e"),
    ("odbl", "odbl", r"odbl(?:-1\.0)?"),
    ("odbl", "database", r"open database licen[cs]e"),
    ("odc-by", "odc-by", r"odc-by(?:-1\.0)?"),
    ("pddl", "pddl", r"pddl(?:-1\.0)?"),
    ("ms-pl", "ms-pl", r"ms-pl"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "ms-rl", r"ms-rl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("afl", "afl-", r"afl-[1-3]\.\d"),
    ("afl", "academic", r"academic free licen[cs]e"),
    ("osl", "osl-", r"osl-[1-3]\.\d"),
    ("osl", "open", r"open software licen[cs]e"),
    ("upl", "upl-1.0", r"upl-1\.0"),
    ("upl", "universal", r"universal permissive licen[cs]e"),
    ("ncsa", "ncsa", r"ncsa"),
    ("ncsa", "illinois", r"university of illinois"),
    ("mulan", "mulan", r"mulan(?: ?psl-?| permissive software licen[cs]e)(?:,? ?v?2(?:\.0)?)?"),
    ("sspl", "sspl-1.0", r"sspl-1\.0"),
    ("sspl", "server", r"server side public licen[cs]e"),
    ("elastic", "elastic", rf"elastic(?: licen[cs]e)?{V}2\.0"),
    ("blueoak", "blue", rf"blue ?oak(?: model licen[cs]e)?(?:{V}1\.0\.0)?"),
    ("hpnd", "hpnd", r"hpnd"),
    ("ntp", "ntp", r"ntp"),
    ("cecill", "cecill", r"cecill(?:-[bc])?(?:-[12]\.[01])?"),
    ("php", "php", r"php(?:-3\.01?| licen[cs]e)"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("apsl", "apsl-", r"apsl-[12]\.\d"),
    ("apsl", "apple", r"apple public source licen[cs]e"),
    ("cpal", "cpal-1.0", r"cpal-1\.0"),
    ("cpal", "attribution", r"common public attribution licen[cs]e"),
    ("ecl-2", "ecl-2.0", r"ecl-2\.0"),
    ("ecl-2", "educational", r"educational community licen[cs]e"),
    ("lppl", "lppl", r"lppl(?:-1\.[0-3][ac]?)?"),
    ("lppl", "latex", r"latex project public licen[cs]e"),
    ("qpl", "qpl-1.0", r"qpl-1\.0"),
    ("qpl", "public", r"q public licen[cs]e"),
    ("ipl", "ipl-1.0", r"ipl-1\.0"),
    ("ipl", "ibm", r"ibm public licen[cs]e"),
    ("rpl", "rpl-1.", r"rpl-1\.[15]"),
    ("rpl", "reciprocal", r"reciprocal public licen[cs]e"),
    ("zpl", "zpl-", r"zpl-[12]\.[01]"),
    ("zpl", "zope", r"zope public licen[cs]e"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("curl", "curl", r"curl licen[cs]e"),
    ("freetype", "ftl", r"ftl"),
    ("freetype", "freetype", r"freetype(?: project)? licen[cs]e"),
    ("ijg", "ijg", r"ijg"),
    ("unicode", "unicode-", r"unicode-(?:dfs-201[56]|3\.0|tou)"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("beerware", "beer", r"beer-?ware"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?open-?rail(?:-?\+?\+?-?m)?"),
    ("llama", "llama", r"llama(?: ?[234](?:\.\d)?)? community licen[cs]e"),
    ("polyform", "polyform", r"polyform(?: |-)(?:noncommercial|small(?: |-)business|shield|strict)"),
    ("cc0", "cc0", rf"cc0(?:{S}1\.0)?"),
    ("cc0", "zero", rf"creative commons zero(?:{S}1\.0)?"),
    ("cc-by-nc-sa", "c", rf"{CC}{BY}{NC}{SA}{PORT}"),
    ("cc-by-nc-nd", "c", rf"{CC}{BY}{NC}{ND}{PORT}"),
    ("cc-by-nc", "c", rf"{CC}{BY}{NC}{PORT}"),
    ("cc-by-sa", "c", rf"{CC}{BY}{SA}{PORT}"),
    ("cc-by-nd", "c", rf"{CC}{BY}{ND}{PORT}"),
    ("cc-by", "c", rf"{CC}{BY}{PORT}"),
    ("public-domain", "domain", r"public domain"),
    ("proprietary", "proprietary", r"proprietary"),
)

FREE = r"permission is hereby granted, free of charge"
USE = r"permission to use, copy, modify,? (?:and/or|and) distribute this software"
TITLE = r"general public licen[cs]e,? version"

# Passages that only the text, the standard header or the address of a license has:
# label, keyword that must occur (lower case), pattern.
TEXTS = (
    ("boost", "organization", rf"{FREE},? to any person or organization obtaining a copy"),
    ("ofl", "font", rf"{FREE},? to any person obtaining a copy of the font software"),
    ("mit", "granted", FREE),
    ("upl", "granted", r"permission is hereby granted to any person obtaining a copy of this software, associated documentation and/or data"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software"),
    ("postgresql", "agreement", rf"{USE} and its documentation for any purpose, without fee, and without a written agreement"),
    ("hpnd", "documentation", rf"{USE} and its documentation for any purpose"),
    ("isc", "provided", rf"{USE} for any purpose with or without fee is hereby granted, provided"),
    ("0bsd", "granted", rf"{USE} for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "neither", r"neither the names? of (?:\S+ ){1,15}?(?:nor|or) the names of (?:its|any|other|the) (?:\w+ )?contributors"),
    ("bsd-3-clause", "endorse", r"the name of the author may not be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("apache-2", "apache", r"apache license,? version 2\.0, january 2004"),
    ("apache-2", "apache", r"apache\.org/licenses/license-2\.0"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("agpl-3", "affero", rf"gnu affero {TITLE} 3, 19 november 2007"),
    ("lgpl-2", "library", rf"gnu library {TITLE} 2, june 1991"),
    ("lgpl-2.1", "lesser", rf"gnu lesser {TITLE} 2\.1, february 1999"),
    ("lgpl-3", "lesser", rf"gnu lesser {TITLE} 3, 29 june 2007"),
    ("gpl-1", "1989", rf"gnu {TITLE} 1, february 1989"),
    ("gpl-2", "1991", rf"gnu {TITLE} 2, june 1991"),
    ("gpl-3", "2007", rf"gnu {TITLE} 3, 29 june 2007"),
    ("gfdl", "documentation", r"gnu free documentation licen[cs]e,? version 1\.[1-3], \d*"),
    ("agpl-3", "gnu.org", r"gnu\.org/licenses/agpl-3\.0"),
    ("lgpl-2.1", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3", "gnu.org", r"gnu\.org/licenses/lgpl-3\.0"),
    ("gpl-2", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3", "gnu.org", r"gnu\.org/licenses/gpl-3\.0"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e,? version 2\.0 (?:=+ )?1\. definitions"),
    ("mpl-1.1", "mozilla", r"mozilla\.org/mpl/mpl-1\.1"),
    ("mpl-2", "mozilla", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e - v 1\.0"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e - v 2\.0"),
    ("epl-1", "eclipse", r"eclipse\.org/legal/epl-v10"),
    ("epl-2", "eclipse", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("artistic", "intent", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", "establishes", r"this license establishes the terms under which a given free software package may be copied"),
    ("python", "python", r"this license agreement is between the python software foundation"),
    ("wtfpl", "what", r"do what the fuck you want to(?: public licen[cs]e)?"),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("json", "evil", r"the software shall be used for good, not evil"),
    ("ms-pl", "governs", r"this license governs use of the accompanying software"),
    ("boost", "boost", r"boost\.org/license_1_0"),
    ("mit", "opensource", r"opensource\.org/licenses?/mit"),
    ("isc", "opensource", r"opensource\.org/licenses?/isc"),
    ("bsd-2-clause", "opensource", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "opensource", r"opensource\.org/licenses?/bsd-3-clause"),
    ("ofl", "sil.org", r"scripts\.sil\.org/ofl"),
    ("cc0", "dedicated", r"dedicated all copyright and related and neighbou?ring rights"),
    ("cc0", "jurisdictions", r"the laws of most jurisdictions throughout the world automatically confer exclusive copyright"),
    ("cc0", "creativecommons", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc", "creativecommons", r"creativecommons\.org/licenses/by-nc"),
    ("cc-by-sa", "creativecommons", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by-nd", "creativecommons", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by", "creativecommons", r"creativecommons\.org/licenses/by"),
    ("proprietary", "copying", r"unauthorized copying of this file,? via any medium,? is strictly prohibited"),
)

GRANT = (
    r"(?:(?:licen[cs]ed|released|distributed|published|available|provided|covered|modify it) (?:\w+ ){0,2}?(?:under|into|in(?= the public domain))|subject to) "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:an? )?"
)

# What texts put before a license's name, and the confidence that gives.
FORMS = (
    (r"spdx-license-identifier:\s*", 1.0),
    (GRANT, 0.95),
    (r"licen[cs]e[\"']?\s*[:=]\s*\W?", 0.9),
    (r"licen[cs]e (?:is|was) (?:the )?", 0.7),
)
# Or they name the license and then call it one.
CALLED_LICENSE = r"(?=(?:[\s-]+style)? licen[cs]e\b)"
CALLED_CONFIDENCE = 0.8

# What stands between the names of an expression or a list; the first one may be in parentheses too.
LINK = r"\)*(?:,? (?:and/or|and|or)(?: the)?|,|/) ?\(*"

# What a blank in a pattern stands for: white space, with the comment mark of a new line.
GAP = r"(?:\s+(?:(?:[*#;%>|!/]+|--)\s*)?)"


def _regex(pattern: str) -> str:
    return rf"(?i)\b(?:{pattern})\b(?!\.\d)".replace(" ", GAP)


def _signatures() -> Column:
    """The signatures as an array of (label, keyword, pattern, priority)."""
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"),
                F.lit(_regex(pattern)).alias("pattern"),
                F.lit(priority).alias("priority"),
            )
            for priority, signatures in ((1, NAMES), (2, TEXTS))
            for label, keyword, pattern in signatures
        ]
    )


def _statements(text: Column) -> Column:
    """The distinct statements of a license in a text, with the confidence of their form."""
    names = f"(?:{'|'.join(name for _, _, name in NAMES)})"
    named = rf"(?:{'|'.join(before for before, _ in FORMS)})\(*{names}(?:{LINK}{names})*|{names}{CALLED_LICENSE}"

    def hits(pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(_regex(pattern)), F.lit(0))

    def confidence(hit: Column) -> Column:
        known = [F.when(hit.rlike("^" + _regex(rf"{before}\(*{names}")), F.lit(value)) for before, value in FORMS]
        return F.coalesce(*known, F.lit(CALLED_CONFIDENCE))

    # Every form holds the word license or is a grant.
    possible = text.rlike(f"(?i)licen[cs]e|{GRANT}".replace(" ", GAP))
    found = F.array_distinct(F.when(possible, hits(named)).otherwise(F.array().cast("array<string>")))
    stated = F.transform(found, lambda hit: F.struct(hit.alias("text"), confidence(hit).alias("confidence")))
    passages = F.array_distinct(hits("|".join(passage for _, _, passage in TEXTS)))
    return F.concat(stated, F.transform(passages, lambda hit: F.struct(hit.alias("text"), F.lit(1.0).alias("confidence"))))


def _phrase_pattern() -> str:
    gap = f"[^{WORD_CHARS}]+"
    phrases = "|".join(gap.join(words.split()) for words, _ in PHRASES)
    return f"(?<![{WORD_CHARS}])(?i:{phrases})(?![{WORD_CHARS}])"


def _count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(LICENSE_WORD)).cast("long")


def _phrases(text: Column) -> Column:
    """Number of phrase places, word positions of the first and last one, and their labels."""
    pattern = F.lit(_phrase_pattern())

    def label(hit: Column) -> Column:
        starts = [(F.startswith(F.lower(hit), F.lit(words.split()[0])), F.lit(name)) for words, name in PHRASES]
        return F.coalesce(*[F.when(*start) for start in starts])

    def places(found: Column) -> Column:
        hits, gaps = found["hits"], found["gaps"]
        rest = _count_words(F.element_at(gaps, -1)) + _count_words(F.element_at(hits, -1))
        some = F.size(hits) > 0
        return F.struct(
            F.size(hits).cast("long").alias("n"),
            F.when(some, _count_words(F.get(gaps, F.lit(0)))).alias("first"),
            F.when(some, _count_words(text) - rest).alias("last"),
            F.array_distinct(F.transform(hits, label)).alias("labels"),
        )

    none = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("long").alias("first"),
        F.lit(None).cast("long").alias("last"),
        F.array().cast("array<string>").alias("labels"),
    )
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"), F.split(text, _phrase_pattern(), -1).alias("gaps"))
    return F.when(text.rlike(_phrase_pattern()), let(found, places)).otherwise(none)


def _finds(statement: Column, signatures: Column) -> Column:
    """All signature matches in one statement, with their character ranges."""
    text = statement["text"]

    def spans(rule: Column) -> Column:
        def at(found: Column) -> Column:
            def span(hit: Column, i: Column) -> Column:
                before = F.concat(F.slice(found["gaps"], 1, i + 1), F.slice(found["hits"], 1, i))
                start = F.length(F.array_join(before, ""))
                return F.struct(
                    rule["label"].alias("label"),
                    start.alias("start"),
                    (start + F.length(hit)).alias("end"),
                    rule["priority"].alias("priority"),
                    statement["confidence"].alias("confidence"),
                    hit.alias("found"),
                )

            return F.transform(found["hits"], span)

        matches = F.struct(
            F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("hits"), F.split(text, rule["pattern"], -1).alias("gaps")
        )
        return let(matches, at)

    active = F.filter(signatures, lambda r: F.contains(F.lower(text), r["keyword"]) & F.regexp_like(text, r["pattern"]))
    return F.flatten(F.transform(active, spans))


def _unsuppressed(detections: Column) -> Column:
    """Detections not contained in one of higher priority, nor in a longer one of equal priority."""

    def stronger(a: Column, b: Column) -> Column:
        contains = (a["start"] <= b["start"]) & (a["end"] >= b["end"])
        longer = a["end"] - a["start"] > b["end"] - b["start"]
        return contains & ((a["priority"] > b["priority"]) | ((a["priority"] == b["priority"]) & longer))

    return F.filter(detections, lambda d: ~F.exists(detections, lambda other: stronger(other, d)))


def detect_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: word count, phrase places, labels, score and the detections themselves."""
    text = F.col("text")
    detections = F.flatten(F.transform(_statements(text), lambda statement: let(_finds(statement, F.col("signatures")), _unsuppressed)))
    found = (
        docs.select("doc_id", whole_text().alias("text"))
        .select("doc_id", _count_words(text).alias("n_words"), _phrases(text).alias("base"), "text", _signatures().alias("signatures"))
        .select("doc_id", "n_words", "base", detections.alias("detections"))
    )
    return found.select(
        "doc_id",
        "n_words",
        F.col("base.n").alias("n_base"),
        F.col("base.first").alias("first_word"),
        F.col("base.last").alias("last_word"),
        F.array_join(F.sort_array("base.labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base.labels", "detections.label")), ",").alias("labels"),
        F.greatest(
            F.when(F.col("base.n") > 0, F.lit(0.95)).otherwise(0.0), F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
        ).alias("score"),
        "detections",
    )
