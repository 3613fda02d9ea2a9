"""Sentence patterns from the standard notices of common licences, and rules giving their order in each licence.

Each pattern is a regular expression over normalised text: lowercased, with every run of punctuation and
whitespace collapsed to one space, so ``Version 2.0`` becomes ``version 2 0``. ``...`` is a wildcard for any
number of project-specific words, such as names; it must not be used inside a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES


class LicenseRule(NamedTuple):
    """A licence (its SPDX identifier, if any), its category and the ordered sentence ids that identify it."""

    license: str
    category: str
    sentences: Sequence[str]


class LicenseCatalog(NamedTuple):
    """Sentence patterns by id, and rules ordered most specific first. Every sentence contains a keyword in ``cues``.

    ``frames`` are sentence templates whose ``<names>`` placeholder matches one or more of ``names``; a match
    yields the id of each name. A template that does not end in ``$`` allows any trailing clause.
    """

    sentences: Mapping[str, str]
    frames: Sequence[str]
    names: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]


_CUE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "public",
    "software",
    "under",
    "cc0",
)

_LONG_FORM_SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy ... following conditions",
    "mit-condition": "the above copyright notice and this permission notice ... portions of the software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose ... in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification ... are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice ... following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice ... with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display ... \\w+",
    "bsd-endorsement": "(?:neither )?the names? of ... be used to endorse or promote ... prior written permission",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:this \\w+ (?:is|has been) )?(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "rights-reserved": "all rights reserved",
    "copyright-reserved": "(?:copyright|c|\\d{4}) ... all rights reserved",
}
_RIGHTS_RESERVED_IDS = ("rights-reserved", "copyright-reserved")

_BSD_CLAUSES = ["bsd-grant", "bsd-source", "bsd-binary"]
_LONG_FORM_RULES = [
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        [*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"],
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, [*_BSD_CLAUSES, "bsd-endorsement"]),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD_CLAUSES),
    LicenseRule("MIT", PERMISSIVE, ["mit-grant", "mit-condition"]),
    LicenseRule("ISC", PERMISSIVE, ["isc-grant"]),
    LicenseRule("Apache-2.0", PERMISSIVE, ["names:Apache-2.0", "apache-compliance"]),
    LicenseRule("MPL-2.0", COPYLEFT, ["mpl-terms"]),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ["unlicense-release"]),
]

# Templates for sentences that name licences: a grant with any subject and trailing clause, a tag, or a licence title.
_ANY_WORDS = "[^\\n]+?"
_SENTENCE_TEMPLATES = (
    f"(?:(?:{_ANY_WORDS} (?:is|are|was|were|ha(?:s|ve) been)(?: also| hereby| now)? )?"
    "(?:(?:dual )?licensed|released|distributed|published|(?:made )?available)"
    f"|{_ANY_WORDS} is free software you can redistribute it and or modify it"
    f"|(?:{_ANY_WORDS} )?licenses this file to you)"
    " under(?: the terms of)?(?: either(?: of)?)? <names>",
    "spdx license identifier(?: [^\\n]*?(?:and|or))?? <names>[^\\n]*",
    "license <names>$",
    "<names> (?:\\d\\d? )?(?:january|february|june|august|november) (?:\\d\\dth )?\\d{4}$",
    "(?=(?:mozilla|eclipse) public license v|cc0 1 0 universal|creative commons [^\\n]* public license$)<names>$",
)

_VERSION = (
    "(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = "(?:gnu )?(?:gpl|general public license)"
_LGPL = "(?:gnu )?(?:lgpl|lesser general public license)"
_AGPL = "(?:gnu )?(?:agpl|affero general public license)"
_NAME_SUFFIX = (
    "(?: international| unported)?(?:(?: of)?(?: the)?(?: public)? licenses?)?"
    "(?: only| or(?: at your option)?(?: any)? later(?: version)?)?"
)

_LICENSE_NAME_PATTERNS = {
    ("MIT", PERMISSIVE): "mit",
    ("ISC", PERMISSIVE): "isc",
    ("Apache-2.0", PERMISSIVE): f"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?",
    ("BSD-2-Clause", PERMISSIVE): "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    ("BSD-3-Clause", PERMISSIVE): "(?:bsd 3 clause|3 clause bsd|new bsd)",
    ("BSL-1.0", PERMISSIVE): f"(?:bsl|boost software license){_VERSION}1 0",
    ("MPL-2.0", COPYLEFT): f"(?:mpl|mozilla public license){_VERSION}2 0",
    ("EPL-2.0", COPYLEFT): f"(?:epl|eclipse public license){_VERSION}2 0",
    ("GPL-2.0", COPYLEFT): f"{_GPL}{_VERSION}2(?: 0)?",
    ("GPL-3.0", COPYLEFT): f"{_GPL}{_VERSION}3(?: 0)?",
    ("LGPL-2.1", COPYLEFT): f"{_LGPL}{_VERSION}2 1",
    ("LGPL-3.0", COPYLEFT): f"{_LGPL}{_VERSION}3(?: 0)?",
    ("AGPL-3.0", COPYLEFT): f"{_AGPL}{_VERSION}3(?: 0)?",
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
    ): "(?:cc0|creative commons (?:zero|cc0))(?: v?1 0)?(?: universal)?",
    ("Unlicense", PUBLIC_DOMAIN): "unlicense",
}

# Creative Commons licences are combinations of these terms, each abbreviated or spelled out.
_CC_TERMS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv\\w+",
}
_CC_KINDS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}


def _build_standard_catalog() -> LicenseCatalog:
    name_patterns = dict(_LICENSE_NAME_PATTERNS)
    for kind, category in _CC_KINDS.items():
        terms = " ".join(f"(?:{_CC_TERMS[term]})" for term in kind.split("-"))
        for version in (3, 4):
            name_patterns[f"CC-{kind}-{version}.0", category] = (
                f"(?:cc|creative commons) {terms} {version} 0"
            )
    rules = [
        # An "all rights reserved" notice followed by a licence grant counts only as that licence.
        *(
            rule._replace(sentences=[prefix, *rule.sentences])
            for rule in _LONG_FORM_RULES
            for prefix in _RIGHTS_RESERVED_IDS
        ),
        *_LONG_FORM_RULES,
        *(
            LicenseRule(spdx, category, [f"names:{spdx}"])
            for spdx, category in name_patterns
        ),
        LicenseRule("Public-Domain", PUBLIC_DOMAIN, ["public-domain"]),
        *(
            LicenseRule("All-Rights-Reserved", RESERVED, [sentence_id])
            for sentence_id in _RIGHTS_RESERVED_IDS
        ),
    ]
    patterns_by_id = {
        f"names:{spdx}": pattern + _NAME_SUFFIX
        for (spdx, _), pattern in name_patterns.items()
    }
    return LicenseCatalog(
        _LONG_FORM_SENTENCES, _SENTENCE_TEMPLATES, patterns_by_id, rules, _CUE_KEYWORDS
    )


STANDARD_CATALOG = _build_standard_catalog()
