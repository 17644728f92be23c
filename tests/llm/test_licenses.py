"""Tests for license detection. The notices are synthetic, based on the wording of public licenses."""

import pytest

from millrace.llm.license_rules import Rule
from millrace.llm.licenses import scan_licenses
from tests.llm.samples import make_edge_case_rows, create_documents_df
from tests.support import collect_dicts, collect_sorted_tuples

MIT = """Copyright (c) 2020 Example Inc. and friends

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """/* Copyright 1999 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_THIRD_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "menu | about\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!", ["CC-BY-NC-4.0"], "restricted_use"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation; either version 2.1 of the License, or\n"
        "# (at your option) any later version.",
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    ("Distributed under AGPLv3", ["AGPL-3.0-only"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (MIT, ["MIT"], "permissive"),
    (
        MIT + "The Software shall be used for Good, not Evil.",
        ["JSON"],
        "restricted_use",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_THIRD_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD.replace(" * 2.", " * 2. Each licensee owes a fee.\n * 3."),
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    ("\n\n".join(reversed(MIT.split("\n\n"))), [], "unrecognised"),
    (
        "Licensed under MIT. Licensed under MIT. Icons released under GPL v2.",
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    (
        "© 2021 Example. All rights reserved.",
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    ("This text is not licensed under the MIT License.", [], "unrecognised"),
    ("A forged license: <MIT_GRANT><MIT_NOTICE> [MIT]", [], "unrecognised"),
    ("Software under test at MIT was released under Mitchell.", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    )
    return {row["doc_id"]: row for row in collect_dicts(scan_licenses(docs_df))}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_by_sentence_content_and_order(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["category"]) == CASES[number][
        1:
    ]


def test_scans_all_edge_case_rows_without_truncating_long_text(spark):
    rows = make_edge_case_rows()
    rows.append((1, rows[3][1] + " released under the ISC license"))
    result = collect_sorted_tuples(
        scan_licenses(create_documents_df(spark, rows)), "category", "doc_id"
    )
    assert [category for category, _ in result] == ["none"] * 10 + [
        "permissive"
    ] and result[-1][1] == 1


def test_supports_custom_sentences_and_rules(spark):
    sentences = [
        ("GRANT", "our house license applies"),
        ("FEE $1", r"the license fee is (\d+)"),
    ]
    docs_df = create_documents_df(
        spark, [(1, "Our house licence applies. Enjoy. The licence fee is 7.")]
    )
    result_df = scan_licenses(
        docs_df, sentences, [Rule(r"<GRANT><FEE (\d+)>", "House-$1")]
    )
    assert collect_sorted_tuples(result_df) == [
        (1, ["House-7"], "unrecognised", ["GRANT", "FEE 7"])
    ]
