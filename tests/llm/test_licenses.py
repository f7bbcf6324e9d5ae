"""Test license detection in synthetic text. The notices are test data and license nothing."""

import random
import re
import textwrap
from functools import partial

from lexiloom.llm import queries
from lexiloom.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from lexiloom.llm.licenses import scan_licenses
from tests.llm import corpus
from tests.llm.corpus import documents, prose

WRAPPED_HEADER = """
# This program is free software: you can redistribute it and/or modify it
# under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 3 of the License.
"""
EXPECTED_LICENSES = {
    "Released under the MIT License.": ["MIT"],
    "All rights reserved.": ["all-rights-reserved"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
}


def run_license_scan(spark, texts, **kwargs):
    result = scan_licenses(documents(spark, list(enumerate(texts))), **kwargs)
    return result.orderBy("doc_id").collect()


def test_detects_every_template_standalone_and_embedded(spark):
    rng = random.Random(1)
    cases = [
        (f"{prose(rng, num_words)} {template} {prose(rng, num_words)}", [name])
        for name, template in TEMPLATES
        for num_words in (0, 7, 90)
    ]
    rows = run_license_scan(spark, [text for text, _ in cases])
    assert [(row.text, row.licenses) for row in rows] == cases


def test_detects_shortest_notice_regardless_of_context(spark):
    # Exclude "n" so that no random word can spell a negation.
    filler = partial(prose, random.Random(4), letters="abcdefghijklmopqrstuvwxyz")
    texts = [f"{filler(n % 30)} under CC BY 4.0 {filler(n % 23)}" for n in range(200)]
    assert all(row.licenses == ["CC-BY-4.0"] for row in run_license_scan(spark, texts))


def test_distinguishes_similar_notices(spark):
    expected = EXPECTED_LICENSES | {
        WRAPPED_HEADER: ["LGPL-3.0"],
        "RELEASED!! UNDER!! THE!! MIT!! LICENCE": ["MIT"],
        "Available under the GPLv2, or under the MIT license": ["GPL-2.0", "MIT"],
        "Creative Commons Attribution-ShareAlike 3.0 Unported License": [
            "CC-BY-SA-3.0"
        ],
        "This is not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Some rights reserved. We reserved a table, with permission, and a driving license.": [],
    }
    assert {
        row.text: row.licenses for row in run_license_scan(spark, expected)
    } == expected


def test_detects_notice_wrapped_inside_its_only_key_phrase(spark):
    notices = {
        "This is free and unencumbered software released into the public{}domain.": [
            "Unlicense"
        ],
        "Available under CC{}BY-NC 4.0.": ["CC-BY-NC-4.0"],
    }
    separators = [
        " ",
        "-",
        "\n",
        "\r\n",
        "  ",
        "\t",
        "\u00a0",
        "\u2011",
        "_",
        "\n# ",
        "\n * ",
    ]
    expected = {
        text.format(sep): names for text, names in notices.items() for sep in separators
    }
    assert {
        row.text: row.licenses for row in run_license_scan(spark, expected)
    } == expected


def test_partial_match_reports_missing_words(spark):
    (row,) = run_license_scan(
        spark, ["It is subject to the terms of the Mozilla Public License, v. 1.1."]
    )
    (notice,) = row.notices
    assert (notice.license, notice.confirmed, notice.missing) == (
        "MPL-2.0",
        False,
        ["2"],
    )


def test_derives_keywords_from_custom_templates(spark):
    templates = [("house", "For internal circulation among members only")]
    rows = run_license_scan(
        spark,
        ["Note: for internal circulation among members only!"],
        templates=templates,
    )
    assert rows[0].licenses == ["house"]


def test_detects_full_licenses_in_comments_with_changed_bullets_and_holders(spark):
    rng, expected = random.Random(3), {}
    for name, license_text in LICENSE_TEXTS.items():
        adapted = re.sub(r"(?m)^\d\.", "*", license_text).replace(
            "the copyright holder", "Kalmira Ltd."
        )
        expected[
            f"{prose(rng, 900)}\n{textwrap.indent(adapted, '// ')}{prose(rng, 900)}"
        ] = name
    for row in run_license_scan(spark, expected):
        (notice,) = row.notices
        assert (
            row.licenses == [expected[row.text]] and len(notice.wording.split()) > 100
        )


def test_altered_license_reports_added_words(spark):
    altered = LICENSE_TEXTS["BSD-2-Clause"].replace(
        "are permitted", "are never permitted"
    )
    (row,) = run_license_scan(spark, [altered])
    assert row.licenses == []
    assert [(n.license, n.missing, n.added) for n in row.notices] == [
        ("BSD-2-Clause", [], ["never"])
    ]


def test_supports_multi_sentence_custom_templates(spark):
    terms = "Members may read this. They may print one copy. Redistribution needs our consent."
    rows = run_license_scan(
        spark, [f"Hello. {terms} Goodbye.", terms[-33:]], templates=[("club", terms)]
    )
    assert [row.licenses for row in rows] == [["club"], []]


def test_handles_edge_case_rows(spark):
    long_text = (
        prose(random.Random(2), 200_000).replace("a ", ". ") + ". All rights reserved"
    )
    rows = [(1, None), (2, ""), (None, long_text), (3, "license"), (3, "license")]
    result = scan_licenses(corpus.with_conflicting_columns(documents(spark, rows)))
    corpus.assert_conflicting_columns_preserved(result)
    actual = [row.licenses for row in result.orderBy("doc_id").collect()]
    assert actual == [["all-rights-reserved"], [], [], [], []]
    assert run_license_scan(spark, []) == []


def test_query_finds_exactly_the_stored_notices(spark, small_dir):
    expected = {
        doc_id: sorted(
            names[0] for line, names in EXPECTED_LICENSES.items() if line in text
        )
        for doc_id, text in corpus.read_stored_rows(small_dir)
    }
    actual = dict(queries.declared_licenses(spark, small_dir).drop("notices").collect())
    assert actual == expected and any(expected.values())
