import random
from pathlib import Path

import pytest

from plantilla.llm.license_templates import TEMPLATES
from plantilla.llm.licenses import scan_licenses
from plantilla.llm.queries import license_statements
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    sentence,
    split_terms,
)

# Location of the full license texts on Debian-based systems, and the expected SPDX identifier for each file.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
    "Artistic": None,
}


def scan(spark, texts: list[str], *options) -> list:
    return sorted(scan_licenses(documents(spark, numbered(texts)), *options).collect())


def test_detects_every_template_embedded_in_longer_text(spark):
    rng = random.Random(1)
    texts = [
        f"{sentence(rng, 30)}\n{template_text.upper()}\n{sentence(rng, 30)}"
        for _, template_text in TEMPLATES
    ]
    assert [(row.licenses, row.dice) for row in scan(spark, texts)] == [
        ([name], 1.0) for name, _ in TEMPLATES
    ]


def test_detects_fuzzy_matches_and_multiple_licenses_per_document(spark):
    mit = (
        dict(reversed(TEMPLATES))["MIT"]
        .replace("Software", "“Work”", 2)
        .replace(", ", ",\n * ")
    )
    texts = [
        f"Copyright 2020 Made Up.\n * {mit}",
        "This page is licenced under the GNU General Public Licence, version 3. Photos: all rights reserved.",
        "She applied for a fishing license under the old rules, and reserved all the seats.",
    ]
    fuzzy_match, multi_match, no_match = scan(spark, texts)
    assert fuzzy_match.license == "MIT" and 0.8 < fuzzy_match.dice < 1
    assert multi_match.licenses == ["GPL-3.0", "LicenseRef-All-Rights-Reserved"]
    assert [(match.start, match.end) for match in multi_match.matches] == [
        (3, 12),
        (13, 16),
    ]
    assert (no_match.license, no_match.dice, no_match.licenses, no_match.matches) == (
        None,
        None,
        [],
        [],
    )


def test_similar_notices_resolve_to_correct_license_or_none(spark):
    expected = {
        **{
            f"SPDX-License-Identifier: {name}": None
            for name in ("LicenseRef-Proprietary", "BUSL-1.1", "SSPL-1.0")
        },
        **{
            f"// SPDX-License-Identifier: {name}": name
            for name in ("EPL-2.0", "MIT", "MIT-0", "LGPL-2.1")
        },
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 3.0": None,
        "Licensed under CC BY-NC 3.0": "CC-BY-NC-3.0",
        "Licensed under CC BY-NC 1.0": None,
        "Distributed under the GNU Lesser General Public License, version 2.5.": None,
        "Released under the Made Up Public License, version 2.0": None,
        "Copyright Made Up. All rights reserved. "
        + dict(reversed(TEMPLATES))["BSD-2-Clause"]: "BSD-2-Clause",
    }
    assert (
        dict(zip(expected, (row.license for row in scan(spark, list(expected)))))
        == expected
    )


@pytest.mark.skipif(
    not all((SYSTEM_LICENSES / name).exists() for name in FULL_TEXT_LICENSES),
    reason="no licence texts",
)
def test_identifies_license_and_version_from_full_text(spark):
    result = scan(
        spark,
        [(SYSTEM_LICENSES / name).read_text("utf-8") for name in FULL_TEXT_LICENSES],
    )
    assert [row.license for row in result] == list(FULL_TEXT_LICENSES.values())


def test_job_detects_license_notices_in_sample_documents(spark, medium_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY": "CC-BY-NC-4.0",
    }
    notices["All rights reserved"] = "LicenseRef-All-Rights-Reserved"
    rows = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = {
        row.doc_id: sorted(
            name for phrase, name in notices.items() if phrase in row.text
        )
        for row in rows
    }
    assert (
        dict(
            license_statements(spark, medium_dir).select("doc_id", "licenses").collect()
        )
        == expected
    )
    assert any(expected.values())


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    templates = [
        (f"t{index}", " ".join(rng.choices("abcdef", k=rng.randrange(3, 12))))
        for index in range(8)
    ]
    texts = [
        " ".join(rng.choices(rng.choice(["abcdef", "aaaaaaaabc"]), k=rng.randrange(35)))
        for _ in range(150)
    ]

    def get_bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    template_bigrams = [
        get_bigrams(split_terms(template_text)) for _, template_text in templates
    ]
    for row, text in zip(scan(spark, texts, templates, threshold), texts):
        words = split_terms(text)
        passage_bigrams = [
            get_bigrams(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        pairs = {
            (2 * len(a & b) / (len(a) + len(b)), len(b))
            for a in passage_bigrams
            for b in template_bigrams
        }
        matches = [(dice * size, dice) for dice, size in pairs if dice >= threshold]
        best_scores = [
            pytest.approx(dice)
            for weighted_dice, dice in matches
            if weighted_dice > max(matches)[0] - 1e-9
        ]
        assert row.dice in (best_scores or [None])


def test_detects_notice_interrupted_by_repeated_word(spark):
    (row,) = scan(
        spark,
        ["a b c d e " + "x " * 200 + "f g h i j k l m"],
        [("long", "a b c d e f g h i j k l m")],
    )
    assert row.dice == pytest.approx(2 * 11 / (14 + 12))


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    rows = make_edge_case_rows()
    result_df = scan_licenses(documents(spark, rows))
    assert [row.license for row in result_df.collect()] == [None] * len(
        rows
    ) and "Exchange" not in get_physical_plan(result_df)
    assert scan(spark, ["same words"], [("b", "same words"), ("a", "Same, words")])[
        0
    ].licenses == ["a"]
    assert scan(spark, []) == []
    with pytest.raises(ValueError, match="two words"):
        scan(spark, [], [("short", "word")])
