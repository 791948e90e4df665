import random

import pytest

from lakesluice.llm.licences import scan_licences, train_licence_model
from lakesluice.llm.licences.notices import standard_templates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

# Notices that are not among the templates; the copyright holders are fictional.
_HELD_OUT_LICENCE_TEXTS = {
    "This dataset is released under the MIT licence, as of May.": "MIT",
    "# Copyright 2019 Acme Ltd\n# Licensed under the Apache\n# License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    " * Frob is free software; you can redistribute it and/or\n"
    " * modify it under the terms of the GNU Lesser General Public\n"
    " * License as published by the Free Software Foundation.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "/* SPDX-License-Identifier: BSD-2-Clause */": "BSD",
    "Photo by A. Person, licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Text is available under CC BY-SA 3.0; other terms may apply.": "CC-BY-SA",
    "Maps are licensed under CC BY 4.0.": "CC-BY",
    "(c) 2020 Acme Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
_NO_LICENCE_TEXTS = [
    "She passed the test and got her driving license in March.",
    "Licensed under the Frobnicator Community Terms.",
    "Er kam mit dem Zug, und sie kam mit dem Rad.",
    "The Apache helicopter was shown to the general public.",
    "All tables are reserved, and the rights of guests are respected.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def scan_texts(spark, model, texts):
    return (
        scan_licences(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_held_out_notices_and_ignores_other_text(spark, model):
    rows = scan_texts(spark, model, [*_HELD_OUT_LICENCE_TEXTS, *_NO_LICENCE_TEXTS])
    assert [row.licences for row in rows] == [
        [f] for f in _HELD_OUT_LICENCE_TEXTS.values()
    ] + [[]] * len(_NO_LICENCE_TEXTS)


def test_classifies_each_template_as_its_own_family(spark, model):
    families, texts = zip(*standard_templates())
    assert [row.licences for row in scan_texts(spark, model, texts)] == [
        [f] for f in families
    ]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    (row,) = scan_texts(
        spark, model, ["We discussed the GNU Affero General Public License at lunch."]
    )
    (finding,) = row.findings
    assert (finding.family, finding.confirmed, row.licences) == ("AGPL", False, [])
    assert 0.5 < finding.probability <= 1 and 0 < finding.template_match < 0.8


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = generate_prose(random.Random(1), 5_000)
    notice = "Released under the MIT License"
    text = f"{notice}.\r\n{filler}\nAll rights reserved\n\n{notice}"
    (row,) = scan_texts(spark, model, [text])
    assert [(f.paragraph, f.family) for f in row.findings] == [
        (0, "MIT"),
        (5_001, "proprietary"),
        (5_002, "MIT"),
    ]
    assert row.licences == ["MIT", "proprietary"]


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved.")] * 2]
    result = scan_licences(documents(spark, rows, "Findings", "family"), model)
    assert result.columns == ["doc_id", "text", "family", "findings", "licences"]
    assert [r.licences for r in result.collect()] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["proprietary"]
    ] * 2
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "Arrow", "Exchange", "from_json")
    )
    assert scan_texts(spark, model, []) == []


def test_custom_templates_and_labelled_paragraphs_extend_model(spark):
    templates = [
        *standard_templates(),
        ("Frob", "Licensed under the Frobnicator Community Terms"),
    ]
    labelled_df = spark.createDataFrame(
        [(None, text) for text in [*_NO_LICENCE_TEXTS[2:], None]],
        "family string, text string",
    )
    model = train_licence_model(spark, templates, labelled=labelled_df)
    assert scan_texts(spark, model, [_NO_LICENCE_TEXTS[1]])[0].licences == ["Frob"]
