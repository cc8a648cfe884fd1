import itertools
import random
import re

import pytest

from slatecraft.llm import licenses, queries
from slatecraft.llm.license_templates import TEMPLATES
from slatecraft.llm.licenses import NARROW, WIDE, plan_lsh_bands, scan_licenses
from tests.llm.support import (
    assert_passed_through,
    documents,
    replace_words,
    make_documents,
    generate_text,
)
from tests.support.compare import collect_rows


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").upper())


def extract_shingles(text: str | None) -> set[tuple]:
    words = extract_normalized_words(text)
    return set(zip(words, words[1:], words[2:]))


TEMPLATE_SHINGLES = {
    template: extract_shingles(template.text) for template in TEMPLATES
}


def brute_force_license_matches(text: str | None) -> dict[str, float]:
    doc_shingles = extract_shingles(text)
    containments = {
        template: len(doc_shingles & template_shingles) / len(template_shingles)
        for template, template_shingles in TEMPLATE_SHINGLES.items()
        if not any(
            shingle[-1].isdigit() for shingle in template_shingles - doc_shingles
        )
    }
    return {
        template.license: containment
        for template, containment in containments.items()
        if containment
        >= max(
            0.8, *(c for t, c in containments.items() if t.family == template.family)
        )
    }


def assert_license_matches(row: dict, text: str | None) -> None:
    expected = brute_force_license_matches(text)
    assert row["licenses"] == sorted(expected)
    assert {
        match["license"]: match["containment"] for match in row["matches"]
    } == expected


def test_query_matches_brute_force(spark, data_dir, given_rows):
    actual = {
        row["doc_id"]: row
        for row in collect_rows(queries.document_licenses(spark, data_dir))
    }
    assert any(row["licenses"] for row in actual.values())
    for row in given_rows:
        assert_license_matches(actual[row["doc_id"]], row["text"])


def test_detects_notices_at_any_offset_and_with_edits(spark):
    rng, texts = random.Random(0), []
    for template, offset in itertools.product(TEMPLATES, range(9)):
        words = extract_normalized_words(template.text)
        edit_positions = rng.sample(
            range(len(words)), offset % 3 * (1 + len(words) // 30)
        )
        notice = replace_words(" ".join(words), edit_positions)
        texts.append(
            f"{generate_text(0, offset)}\n{notice} {generate_text(1, offset % 2)}"
        )
    for row in collect_rows(scan_licenses(documents(spark, make_documents(texts)))):
        assert_license_matches(row, row["text"])
        template_index, offset = divmod(row["doc_id"], 9)
        if offset % 3 == 0:
            actual = [
                (match["license"], match["first_word"]) for match in row["matches"]
            ]
            assert actual == [(TEMPLATES[template_index].license, offset)]


def test_common_notices_match_expected_licenses_with_sharded_index(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", 6000)
    header = """This code is free software; you {} redistribute it and/or modify it under the terms
        of the GNU {} Public License as published by the Free Software Foundation; either version {}
        of the License, or (at your option) any later version."""
    prefix = f"Licensed under the GNU General Public License, version 3. {generate_text(0, 500)}"
    cases = {
        f"{prefix} {header.format('may', 'Lesser General', '2.1')}": [
            "GPL-3.0",
            "LGPL-2.1",
        ],
        header.format("can", "General", "1"): ["GPL-1.0"],
        header.format("can", "General", "7"): [],
        header.format("can", "Lesser General", "2"): ["LGPL-2.0"],
        """under the terms of the GNU Lesser General Public License as published by the Free
        Software Foundation; version 2.1.""": [
            "LGPL-2.1"
        ],
        "A copy is in `/usr/share/common-licenses/LGPL-2.1'.": ["LGPL-2.1"],
        "It is not compatible with the GNU General Public License, version 2.": [],
        """* modify it under the terms of the GNU General Public License version 2 as
        * published by the Free Software Foundation.""": [
            "GPL-2.0"
        ],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\nCopyright": [
            "LGPL-3.0"
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": [
            "CC0-1.0"
        ],
    }
    actual = scan_licenses(documents(spark, make_documents(cases))).select(
        "text", "licenses"
    )
    assert dict(actual.collect()) == cases


@pytest.mark.parametrize("scale", [NARROW, WIDE], ids=["narrow", "wide"])
@pytest.mark.parametrize("size", [1, 2, 3, 5, 9, 11, 16, 19])
def test_every_match_has_a_window_meeting_the_similarity_lower_bound(scale, size):
    width = scale.width
    lower_bound = scale.least_similarity(size, 0.8)
    template_windows = [
        set(range(size)[start : start + width])
        for start in range(max(size - width, 0) + 1)
    ]
    for offset, missing in itertools.product(
        range(scale.stride), itertools.combinations(range(size), size // 5)
    ):
        starts = range(offset - width, size, scale.stride)
        doc_windows = [
            {i + 1000 * (i in missing) for i in range(s, s + width)} for s in starts
        ]
        assert (
            max(len(a & b) / len(a | b) for a in doc_windows for b in template_windows)
            >= lower_bound
        )


def test_lsh_bands_bound_false_negative_rate():
    sizes = range(1, 300)
    scales, n_bands = plan_lsh_bands(sizes, 0.8, 1e-3)
    for size, scale in zip(sizes, scales):
        assert (1 - scale.least_similarity(size, 0.8) ** scale.rows) ** n_bands[
            scale
        ] <= 1e-3


def test_edge_case_rows_and_scattered_shingles(spark, odd_rows):
    notices = (
        "\nReleased under the MIT License. All rights reserved. All rights reserved."
    )
    rows = odd_rows + [
        row | dict(text=(row["text"] or "") + notices) for row in odd_rows
    ]
    scattered_text = generate_text(0, 100).join(
        ["released under the ", " under the mit ", " the mit license"]
    )
    actual = collect_rows(
        scan_licenses(documents(spark, [*rows, dict(text=scattered_text)]))
    )
    assert len(actual) == len(rows) + 1
    assert_passed_through(actual, "licenses")
    for row in actual:
        assert_license_matches(
            row, None if row["text"] == scattered_text else row["text"]
        )


def test_empty_input(no_docs):
    assert collect_rows(scan_licenses(no_docs)) == []
