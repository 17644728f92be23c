"""Reference data for licence detection: equivalent phrases, known sentence patterns and matching rules.

Sentences are normalised before matching: text is lowercased and punctuation is replaced with single spaces, except for
full stops inside version numbers. Licences are named by their SPDX identifiers where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """Maps a regex over sentence identifiers, each written as ``<ID>``, to a licence."""

    sentences: str
    license: str


# Stems that mark a sentence as licence-related. An unrecognised sentence containing one interrupts a rule's sequence.
LEGAL_STEMS = ("licens", "licenc", "copyright", "redistribut", "warrant")

# Additional stems that cover every known sentence without a legal stem. These are also common in non-legal text.
FURTHER_STEMS = (
    "©",
    "rights",
    "permission",
    "software",
    "liable",
    "domain",
    "under",
    "terms",
)

# (pattern, replacement) pairs that rewrite equivalent phrases to the canonical form used for matching.
EQUIVALENTS = (
    (r"licenc", "licens"),
    (r"\b(a?l?gpl)v(?=\d)", "$1 "),
    (r"\b(?:version |ver |v ?)(?=\d)", ""),
    (r"\b(?:gnu )?(?:affero general public license|agpl)\b", "agpl"),
    (r"\b(?:gnu )?(?:(?:lesser|library) general public license|lgpl)\b", "lgpl"),
    (r"\b(?:gnu )?(?:general public license|gpl)\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bcreative commons zero\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
    (
        r"\b(?:licensed|released|distributed|published|available|provided|modify it|redistribute it) under"
        r"(?: the terms(?: and conditions)? of)?(?: the| an?)?\b",
        "licensed under",
    ),
    (r"\b(?:subject to the terms of the|spdx license identifier)\b", "licensed under"),
    (r"gpl (\d)\b(?!\.)", "gpl $1.0"),
)

# (identifier, distinguishing pattern) pairs for known sentences, tried in order. $1 is a captured name or version.
SENTENCES = (
    ("DENIAL", r"(?:not|never|no longer) licensed under"),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        r"the above copyright notice and this permission notice shall be included in all copies",
    ),
    ("GOOD_NOT_EVIL", r"the software shall be used for good not evil"),
    (
        "ISC_GRANT",
        r"permission to use copy modify and(?: or)? distribute this software for any purpose",
    ),
    (
        "ISC_NOTICE",
        r"provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    ("AS_IS", r"software is provided (?:by [a-z0-9 ]{1,80} )?as is"),
    ("NO_LIABILITY", r"in no event shall [a-z0-9 ]{1,80} be liable"),
    (
        "UNLICENSE",
        r"this is free and unencumbered software released into the public domain|licensed under unlicense",
    ),
    (
        "DEDICATION",
        r"(?:dedicated to|released into|placed in|work is in) the public domain",
    ),
    ("CC0", r"licensed under cc0"),
    ("CC $1", r"licensed under cc (by(?: nc)?(?: sa| nd)?(?: \d\.\d)?)"),
    ("GNU $1", r"licensed under ([al]?gpl(?: \d\.\d)?)"),
    ("OR_LATER", r"or (?:at your option )?(?:any later version|later)"),
    ("APACHE$1", r"licensed under apache(?: software)?(?: license)?((?: \d\.\d)?)"),
    ("NAMED $1", r"licensed under (mit|isc|bsd(?: [234] clause)?|[me]pl(?: \d\.\d)?)"),
    ("RESERVED", r"all rights reserved"),
    ("COPYRIGHT", r"(?:copyright(?: c)?|©) (?:© )?\d{4}"),
)

# Rules are tried in order and consume the sentences they match, so longer BSD variants must precede shorter ones.
RULES = (
    Rule("<MIT_GRANT><MIT_NOTICE><GOOD_NOT_EVIL>", "JSON"),
    Rule("<MIT_GRANT><MIT_NOTICE>", "MIT"),
    Rule("<MIT_GRANT><AS_IS>", "MIT-0"),
    Rule("<ISC_GRANT><ISC_NOTICE>", "ISC"),
    Rule("<ISC_GRANT><AS_IS>", "0BSD"),
    Rule(
        "<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ADVERTISING><BSD_ENDORSEMENT>",
        "BSD-4-Clause",
    ),
    Rule("<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ENDORSEMENT>", "BSD-3-Clause"),
    Rule("<BSD_GRANT><BSD_SOURCE><BSD_BINARY>", "BSD-2-Clause"),
    Rule("<GNU ([^<>]+)><OR_LATER>", "$1-or-later"),
    Rule(r"<GNU ([^<>]+\d)>", "$1-only"),
    Rule("<APACHE([^<>]*)>", "Apache$1"),
    Rule("<CC ([^<>]+)>", "CC-$1"),
    Rule("<CC0>", "CC0-1.0"),
    Rule("<UNLICENSE>", "Unlicense"),
    Rule("<DEDICATION>", "LicenseRef-public-domain"),
    Rule(r"<NAMED BSD (\d) CLAUSE>", "BSD-$1-Clause"),
    Rule("<(?:NAMED|GNU) ([^<>]+)>", "$1"),
    # Ignore "all rights reserved" directly before a licence, where it is boilerplate in the copyright line.
    Rule(
        r"<RESERVED>(?!(?:<COPYRIGHT>|<RESERVED>){0,64}\[)",
        "LicenseRef-all-rights-reserved",
    ),
)

# (category, licence name pattern) pairs, ordered from most to least restrictive.
CATEGORIES = (
    ("proprietary", "all-rights-reserved"),
    ("restricted_use", "-NC|-ND|^JSON"),
    ("copyleft", "^A?GPL|-SA"),
    ("weak_copyleft", "^LGPL|^MPL|^EPL"),
    ("permissive", "^MIT|^ISC|BSD|^Apache|^CC-BY"),
    ("public_domain", "^CC0|^Unlicense|public-domain"),
)
