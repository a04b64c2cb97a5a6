"""Tests for licence detection on notices that the model was not trained on."""

import random
from importlib import metadata
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from railwatch.llm.licence_notices import notice_templates
from railwatch.llm.licences import (
    generate_notice_examples,
    scan_licences,
    train_licence_model,
)
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

# Synthetic headers and footers, mapped to their expected licence families.
NOTICES = {
    'Copyright 2020 Nobody. Licensed under the Apache License,\nVersion 2.0 (the "License"); see there.': [
        "apache"
    ],
    "This package is released under the MIT License, see the LICENSE file.": ["mit"],
    "You can redistribute it under the terms of the GNU General Public License as published.": [
        "gpl"
    ],
    "This library is distributed under the GNU Lesser General Public License.": [
        "lgpl"
    ],
    "Text is available under CC BY-SA 4.0; other terms may apply.": ["cc-by-sa"],
    "Photo licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Figures are licensed under CC BY 4.0.": ["cc-by"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "ALL RIGHTS RESERVED.\nParts are released under the MIT License.": ["mit"],
    "Copyright Nobody. All rights reserved. Licensed under the MIT licence.": ["mit"],
    "Proprietary and confidential.\nParts are released under GPLv3.": [
        "gpl",
        "proprietary",
    ],
    "Name: nothing\nLicense: MIT\nAuthor:": ["mit"],
    "Apache License, Version 2.0": ["apache"],
    "Licensed under CC BY-NC 3.0.": ["cc-by-nc"],
    "SPDX-License-Identifier: CC-BY-4.0": ["cc-by"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    "This code is not licensed under the MIT License.": [],
    "It isn't available under the GPL v2.0 but under the Apache License.": ["apache"],
    "Licensed under the Eclipse Public License.": [],
    "Licensed under the Nobody Corporation Terms.": [],
    "He lost his license and moved to MIT, where the public has rights.": [],
    "The Apache nation has a long history.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(generate_notice_examples(spark), notice_templates())


def test_detects_known_licence_families_and_ignores_other_text(spark, model):
    rng = random.Random(11)
    texts = [
        f"{generate_text(rng, 30)}.\n{notice} {generate_text(rng, 200)}.\n\n{generate_text(rng, 9)}"
        for notice in NOTICES
    ]
    rows = sorted(
        scan_licences(
            table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA), model
        ).collect()
    )
    assert dict(zip(NOTICES, (row.licences for row in rows), strict=True)) == NOTICES
    finding = rows[0].findings[0]
    assert (finding.paragraph_no, finding.similarity) == (
        1,
        1,
    ) and finding.probability >= model.min_probability


def test_detects_family_of_full_licence_texts_and_ignores_cited_licences(spark, model):
    # Use the licence texts installed on Debian-based systems, plus those of two existing test dependencies.
    families = {
        "Apache": ["apache"],
        "BSD": ["bsd"],
        "GPL": ["gpl"],
        "LGPL": ["lgpl"],
        "MPL": ["mpl"],
    }
    families |= {"CC0": ["public-domain"], "Artistic": [], "GFDL": []}
    licence_paths = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name.split("-")[0] in families
    ]
    cases = {
        path.name: (path.read_text(), families[path.name.split("-")[0]])
        for path in licence_paths
    }
    for package, family in (("pytest", "mit"), ("py4j", "bsd")):
        licence_file = next(
            file for file in metadata.files(package) if file.name.startswith("LICENSE")
        )
        cases[package] = (licence_file.read_text(), [family])
    docs_df = table(
        spark,
        [(name, text) for name, (text, _) in cases.items()],
        "name string, text string",
    )
    actual = dict(scan_licences(docs_df, model).select("name", "licences").collect())
    assert actual == {name: expected for name, (_, expected) in cases.items()}


def test_probability_matches_calibrated_softmax_of_ngram_weights(spark, model):
    terms = "this file is released under the mit license".split()
    ngrams = {*terms, *map(" ".join, pairwise(terms))} & model.linear.weights.keys()
    exp_logits = np.exp(
        np.sum(
            [model.linear.intercepts, *map(model.linear.weights.get, ngrams)], axis=0
        )
        / model.temperature
    )
    (finding,) = (
        scan_licences(table(spark, [(1, " ".join(terms))], DOCUMENT_SCHEMA), model)
        .first()
        .findings
    )
    assert finding.probability == pytest.approx(
        exp_logits[model.families.index("mit")] / exp_logits.sum()
    )
    assert 0.25 < model.temperature < 4 and 0 < model.min_probability < 1


def test_model_trained_on_empty_table_detects_no_licences(spark):
    empty_model = train_licence_model(
        table(spark, [], "family string, text string"), notice_templates()
    )
    assert (
        scan_licences(
            table(spark, [(1, "All rights reserved.")], DOCUMENT_SCHEMA), empty_model
        )
        .first()
        .licences
        == []
    )


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    row = scan_licences(
        table(
            spark,
            [(1, "Is the GNU Affero General Public License popular?")],
            DOCUMENT_SCHEMA,
        ),
        model,
    ).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ] and row.licences == []


def test_handles_edge_case_rows_and_notice_at_end_of_very_long_text(spark, model):
    docs = [
        *make_edge_case_rows(0),
        (9, generate_text(random.Random(12), 200_000) + " All rights reserved."),
    ]
    rows = scan_licences(
        with_clashing_columns(
            table(spark, docs, DOCUMENT_SCHEMA), "findings", "licences"
        ),
        model,
    ).collect()
    assert len(rows) == len(docs)
    assert all(
        (
            row.licences == ["proprietary"]
            if row.doc_id == 9
            else row.licences == row.findings == []
        )
        for row in rows
    )
    assert scan_licences(table(spark, [], DOCUMENT_SCHEMA), model).isEmpty()
