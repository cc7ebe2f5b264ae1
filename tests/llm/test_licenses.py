"""Test license detection on standard notices with fictitious copyright holders."""

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load_rows, get_physical_plan, collect_rows
from tillwork.llm import queries
from tillwork.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission. */"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This is free software; you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation; either version
# {} of the License, or (at your option) any later version."""
NOTICES = {
    BSD: ["BSD-2-Clause", "All-Rights-Reserved"],
    BSD + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause", "All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + MIT_DISCLAIMER: ["MIT"],
    MIT_GRANT + MIT_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    MIT_GRANT + "This license ends on Mondays. " + MIT_NOTICE: [],
    GNU_NOTICE_TEMPLATE.format("", "2"): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    "Distributed under the GPLv3+.": ["GPL-3.0-or-later"],
    "It is licenced under the GNU GPL.": ["GPL"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0-only"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License": [
        "CC-BY-SA-3.0"
    ],
    "License: CC BY-NC-ND": ["CC-BY-NC-ND"],
    "Released under CC0.": ["CC0-1.0"],
    "This is not licensed under the MIT License.": [],
    "They studied under MIT professors and read about the GPL.": [],
}
SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(scan_licenses(create_documents_df(spark, NOTICES)))


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_identifies_licenses_from_notices(scanned, number):
    assert scanned[number]["licenses"] == list(NOTICES.values())[number]


def test_sentences_are_listed_in_text_order(scanned):
    expected = [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
    ]
    assert (scanned[0]["sentence_ids"], scanned[0]["license"]) == (
        expected,
        "BSD-2-Clause",
    )
    expected = ["mit-permission", "unknown", "mit-notice"]
    assert (scanned[5]["sentence_ids"], scanned[5]["license"]) == (expected, "UNKNOWN")


def test_sample_licenses_match_substring_search(spark, sample_source):
    licenses_df = queries.document_licenses(spark, sample_source)
    results_by_id = collect_by_id(licenses_df)
    for row in load_rows(sample_source, "documents"):
        text = " ".join(row["text"].lower().split())
        expected = {
            license_id
            for line, license_id in SAMPLE_LINES.items()
            if line.lower() in text
        }
        assert set(results_by_id[row["doc_id"]]["licenses"]) >= expected
        assert (
            expected
            or "licen" in text
            or results_by_id[row["doc_id"]]["license"] == "NONE"
        )
    assert not any(
        operator in get_physical_plan(licenses_df)
        for operator in ("Exchange", "Python")
    )


def test_keyword_prefilter_retains_all_license_grants(spark):
    verbs = [
        "licensed",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
        "modify it",
    ]
    grants = [
        *(f"{verb} under" for verb in verbs),
        "governed by",
        "subject to",
        "License identifier:",
        "License:",
    ]
    license_ids = {
        "the terms of the GNU GPL v3": "GPL-3.0-only",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
    }
    expected = {
        f"{grant} {phrase}.": license_id
        for grant in grants
        for phrase, license_id in license_ids.items()
    }
    docs_df = create_documents_df(spark, [*expected, *NOTICES])
    results_by_id = collect_by_id(scan_licenses(docs_df))
    assert results_by_id == collect_by_id(scan_licenses(docs_df, keywords=[""]))
    assert [
        results_by_id[doc_id]["license"] for doc_id in range(len(expected))
    ] == list(expected.values())


def test_supports_custom_sentences_and_rules(spark):
    docs_df = create_documents_df(
        spark, ["Share it freely. Share the credit.", "Share the credit."]
    )
    sentence_patterns = {"free": " it freely ", "credit": " credit "}
    licenses_df = scan_licenses(
        docs_df, sentence_patterns, [("Own", ["free", "credit"])], ["share"]
    )
    assert [row["license"] for row in collect_rows(licenses_df)] == ["Own", "UNKNOWN"]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License"
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, notice),
        (4, f"{generate_text(100_000, 0)} {notice}"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert [row["license"] for row in collect_rows(scan_licenses(docs_df))] == [
        "NONE",
        "NONE",
        *["MIT"] * 4,
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_repetitive_text_does_not_overflow_regex_stack(spark):
    [row] = collect_rows(
        scan_licenses(
            create_documents_df(spark, ["licensed under " + "the " * 100_000])
        )
    )
    assert row["license"] == "UNKNOWN"
