"""Tests that the classifier assigns licence families to held-out notices and ignores other text."""

from itertools import permutations

import pytest

from staylake.llm.licence_notices import templates
from staylake.llm.licences import fit_licence_model, scan_licences
from staylake.llm.queries import licence_scan
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    uses_python_udf,
    read_document_texts,
)
from tests.support import collect_rows, collect_sorted_tuples

# Synthetic notices and sentences, none of which appear in the training templates.
HELD_OUT_NOTICES = [
    (
        "MIT",
        "This project is licensed under the MIT License - see the file for details.",
    ),
    ("MIT", "The code is released under the MIT licence."),
    (
        "Apache",
        "Copyright 2031 Example Ltd. Licensed under the Apache\nLicense, Version 2.0.",
    ),
    ("BSD", "This library is distributed under the terms of the BSD 2-Clause License."),
    ("MPL", "// SPDX-License-Identifier: MPL-1.1"),
    (
        "GPL",
        "The game is released under the GNU General Public License, version 2 or later.",
    ),
    ("LGPL", "LICENSED UNDER THE GNU LESSER GENERAL PUBLIC LICENSE."),
    ("AGPL", "Our server is licensed under the GNU Affero General Public License."),
    ("GFDL", "This manual is available under the GNU Free Documentation License."),
    ("CC-BY", "Photo by A. Nonymous, licensed under CC BY 2.0."),
    ("CC-BY-SA", "All text is available under CC BY-SA 3.0; further terms may apply."),
    ("CC-BY-NC", "This article is licensed under CC BY-NC-ND 3.0."),
    (
        "CC-BY-ND",
        "It is licensed under a Creative Commons Attribution-NoDerivatives licence.",
    ),
    ("public domain", "This map is dedicated to the public domain."),
    ("proprietary", "© 2031 Example Ltd. All Rights Reserved."),
    ("proprietary", f"{prose(1, 30_000)} Alle Rechte vorbehalten."),
]
NON_LICENCE_TEXTS = [
    "He lost his fishing license under the bridge.",
    "Researchers at MIT released a study of the general public.",
    "The table is reserved for all of us.",
    "Licensed under the Imaginary Source License.",
    "The software is free of bugs, in any version of the file.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        documents(
            spark,
            [(doc_id, prose(doc_id, 30)) for doc_id in range(50)] + EDGE_CASE_ROWS,
        )
    )


def test_classifies_held_out_notices_and_ignores_non_licence_text(spark, model):
    assert not set(HELD_OUT_NOTICES) & set(templates())
    texts = [text for _, text in HELD_OUT_NOTICES] + NON_LICENCE_TEXTS
    expected = [[family] for family, _ in HELD_OUT_NOTICES] + [[]] * len(
        NON_LICENCE_TEXTS
    )
    scanned_df = scan_licences(documents(spark, enumerate(texts)), model)
    assert collect_sorted_tuples(scanned_df, "doc_id", "licences") == list(
        enumerate(expected)
    )
    assert not uses_python_udf(scanned_df)


def test_findings_include_paragraph_index_and_require_template_confirmation(
    spark, model
):
    text = "A story.\nReleased under the MIT License.\nMore of it\n\nGNU Affero, AGPL, they said."
    [row] = collect_rows(scan_licences(documents(spark, [(1, text)]), model))
    notice, mention = row["findings"]
    assert row["licences"] == ["MIT"]
    assert (notice["paragraph"], notice["match"], notice["confirmed"]) == (1, 1, True)
    assert notice["probability"] > 0.9
    assert (mention["paragraph"], mention["family"], mention["confirmed"]) == (
        3,
        "AGPL",
        False,
    )


def test_detects_all_notices_in_paragraph_without_matching_related_families(
    spark, model
):
    # These notices and paragraphs are synthetic test data.
    notices = {
        "proprietary": "All rights reserved.",
        "Apache": "Licensed under the Apache License, Version 2.0.",
        "MIT": "This work is licensed under the MIT License.",
        "GPL": "Released under the GNU General Public License, version 3.",
        "LGPL": "Distributed under the terms of the GNU Lesser General Public License.",
        "CC-BY": "The photos are licensed under CC BY 2.0.",
        "CC-BY-NC": "The text is available under CC BY-NC 4.0.",
    }
    cases = {
        " ".join(map(notices.get, pair)): sorted(pair)
        for pair in permutations(notices, 2)
    }
    cases[f" {prose(1, 2000)} ".join(notices.values())] = sorted(notices)
    cases["Licensed under the MIT License or the Apache License, Version 2.0."] = [
        "Apache",
        "MIT",
    ]
    cases[f"{notices['MIT']} It was written at the Apache meeting."] = ["MIT"]
    scanned_df = scan_licences(documents(spark, enumerate(cases)), model)
    assert collect_sorted_tuples(scanned_df, "doc_id", "licences") == list(
        enumerate(cases.values())
    )


def test_each_template_produces_at_most_one_finding(spark, model):
    scanned_df = scan_licences(
        documents(spark, enumerate(text for _, text in templates())), model
    )
    assert max(len(row["findings"]) for row in collect_rows(scanned_df)) == 1


def test_preserves_edge_case_rows_and_scores_duplicates_independently(spark, model):
    notice = "All rights reserved."
    rows = [*EDGE_CASE_ROWS, (1, notice), (2, notice), (2, notice), (None, notice)]
    scanned_rows = collect_rows(scan_licences(documents(spark, rows), model))
    assert len(scanned_rows) == len(rows)
    probabilities = [
        finding["probability"] for row in scanned_rows for finding in row["findings"]
    ]
    assert probabilities == pytest.approx(probabilities[:1] * 4)


def test_empty_input_fits_model_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_sorted_tuples(scan_licences(empty_df, fit_licence_model(empty_df)))
        == []
    )


def test_detects_all_sample_notices_without_false_positives(spark, datasets):
    marker_phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        (doc_id, family)
        for doc_id, text in read_document_texts(datasets["sample"]).items()
        for family, phrase in marker_phrases.items()
        if phrase in text
    }
    scanned_rows = collect_rows(licence_scan(spark, datasets["sample"]))
    assert {
        (row["doc_id"], family) for row in scanned_rows for family in row["licences"]
    } == expected
