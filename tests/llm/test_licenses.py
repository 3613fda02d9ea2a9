from __future__ import annotations

import random

from shelfindex.llm.license_catalog import STANDARD_CATALOG
from shelfindex.llm.licenses import scan_licenses
from shelfindex.llm.queries import document_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)

# Standard license notices; the project and its owner are fictional.
BSD_OPENING = """Copyright (c) 2020 Example Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_BINARY = """2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """3. Neither the name of Example Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""
MIT = """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
"""
GPL = """# Widget is free software: you can redistribute it and/or modify\r
# it under the terms of the GNU General Public\r
# License as published by the Free Software Foundation, either version 3 of the License, or\r
# (at your option) any later version.\r
"""
APACHE = """Copyright 2020 Example. All Rights Reserved.
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
"""
ONE_LINE_NOTICES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "All rights reserved.": ("All-Rights-Reserved", "reserved"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ("LGPL-2.1", "copyleft"),
    "Distributed under CC0.": ("CC0-1.0", "public-domain"),
    "LICENCE: GPLv2": ("GPL-2.0", "copyleft"),
    "Available under a Creative Commons Attribution-ShareAlike 4.0 International License": (
        "CC-BY-SA-4.0",
        "copyleft",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "This work has been dedicated to the public domain.": (
        "Public-Domain",
        "public-domain",
    ),
}


def test_detects_notices_by_sentence_order(spark):
    cases = [
        (
            BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT,
            ["BSD-3-Clause"],
            "permissive",
        ),
        (
            BSD_OPENING + BSD_SOURCE + "One aside. Another. " + BSD_BINARY,
            ["BSD-2-Clause"],
            "permissive",
        ),
        (
            BSD_OPENING + BSD_SOURCE + "One. Two. Three. " + BSD_BINARY,
            ["All-Rights-Reserved"],
            "reserved",
        ),
        (BSD_OPENING + BSD_BINARY + BSD_SOURCE, ["All-Rights-Reserved"], "reserved"),
        (APACHE, ["Apache-2.0"], "permissive"),
        (f"{GPL}\n{MIT}\n{GPL}", ["GPL-3.0", "MIT"], "copyleft"),
        (
            f"{generate_text(1, 100_000)}\nReleased under the MIT License.",
            ["MIT"],
            "permissive",
        ),
        ("license " * 100_000, [], None),
        (
            "It was not released under the MIT License. Are all rights reserved? We like the GPL, version 3.",
            [],
            None,
        ),
        *(
            (f"a line without a stop\n{line}\nmore", [name], category)
            for line, (name, category) in ONE_LINE_NOTICES.items()
        ),
        *((text, [], None) for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for text, *_ in cases)))
    assert_rows_equal(
        result_df.drop("sentence_ids"),
        [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)],
    )


def test_handles_phrasing_variants_spdx_expressions_titles_and_long_texts(spark):
    cases = {
        "Foo is licensed under the MIT License.": ["MIT"],
        "Licensed under the MIT license, see LICENSE for details.": ["MIT"],
        "It was released under the ISC license, unlike its GPLv3 ancestor.": ["ISC"],
        "Bar is dual-licensed under the MIT license or the Apache License, Version 2.0.": [
            "MIT",
            "Apache-2.0",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": ["GPL-2.0"],
        "SPDX-License-Identifier: (Zlib AND LGPL-3.0+ WITH x-exception) OR BSD-3-Clause": [
            "LGPL-3.0",
            "BSD-3-Clause",
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": [
            "CC0-1.0"
        ],
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Everyone may copy it.": [
            "LGPL-3.0"
        ],
        f"Copyright 2020 {'Made-up Name, ' * 40_000}All rights reserved.": [
            "All-Rights-Reserved"
        ],
        "2020 a copyright line\n" * 30_000: [],
        "License MIT students to drive. Foo is not licensed under the MIT License. Licensed under mitigation.": [],
    }
    result_df = scan_licenses(documents(spark, enumerate(cases)))
    assert_rows_equal(result_df.select("doc_id", "licenses"), enumerate(cases.values()))


def test_random_sentence_sequences_match_reference(spark):
    sentences = {
        "rights-reserved": "All rights reserved.",
        "bsd-grant": BSD_OPENING.partition("\n\n")[2],
        "bsd-source": BSD_SOURCE,
        "bsd-binary": BSD_BINARY,
        "bsd-endorsement": BSD_ENDORSEMENT,
        **dict(zip(("mit-grant", "mit-condition"), MIT.split(" *\n"))),
        **dict(zip(("names:Apache-2.0", "apache-compliance"), APACHE.splitlines()[1:])),
        "names:GPL-3.0": GPL,
    }

    def find_match_end(sequence: list, start: int, pattern: list[str]) -> int | None:
        if sequence[start : start + 1] != pattern[:1]:
            return None
        gap = next(
            n
            for n, sentence_id in enumerate([*sequence[start + 1 :], "end"])
            if sentence_id
        )
        return (
            start + 1
            if len(pattern) == 1
            else (
                find_match_end(sequence, start + 1 + gap, pattern[1:])
                if gap <= 2
                else None
            )
        )

    def match_licenses(sequence: list) -> list[str]:
        for rule in STANDARD_CATALOG.rules:
            for start in range(len(sequence)):
                if end := find_match_end(sequence, start, list(rule.sentences)):
                    sequence = [*sequence[:start], rule, *sequence[end:]]
        return list(
            dict.fromkeys(
                entry.license for entry in sequence if isinstance(entry, tuple)
            )
        )

    rng = random.Random(1)
    sequences = [
        [
            entry
            for sentence_id in [*sentences] * 2
            for entry in rng.choice(
                [[sentence_id]] * 4 + [[], [sentence_id, *[None] * (n % 4)]]
            )
        ]
        for n in range(200)
    ]
    texts = (
        "\n\n".join(
            sentences.get(sentence_id, "An aside on software.")
            for sentence_id in sequence
        )
        for sequence in sequences
    )
    result_df = scan_licenses(documents(spark, enumerate(texts))).drop("category")
    assert_rows_equal(
        result_df,
        [
            (doc_id, match_licenses(sequence), list(filter(None, sequence)))
            for doc_id, sequence in enumerate(sequences)
        ],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    expected = (None, ["MIT"], "permissive", ["mit-grant", "mit-condition"])
    assert_rows_equal(
        scan_licenses(documents(spark, [(None, MIT)] * 2)), [expected] * 2
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_sample_corpus_notices_without_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = document_licenses(spark, sample_dir)
    expected = [
        (
            doc_id,
            sorted(
                name
                for notice, (name, _) in ONE_LINE_NOTICES.items()
                if notice in " ".join(text.split())
            ),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        [
            (row.doc_id, sorted(filter(None, row.licenses.split(","))))
            for row in result_df.collect()
        ],
        expected,
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
