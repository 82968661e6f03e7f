import pytest

from castweave.llm.licences import scan_licences, train_licence_model
from tests.builders import multiset, rows
from tests.llm.builders import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

# Synthetic examples, all worded differently from the notices in the training data.
HELD_OUT = {
    "Our little parser is released under the MIT licence, so enjoy.": "mit",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': "apache",
    "You can redistribute it and/or modify\nit under the terms of the GNU General Public License.": "gpl",
    "The library comes under the GNU Lesser General Public License.": "lgpl",
    "SERVER CODE: GNU AFFERO GENERAL PUBLIC LICENSE": "agpl",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "cc-by-nc",
    "Text is available under the CC BY-SA 4.0 licence.": "cc-by-sa",
    "Figures are licensed under CC BY 4.0 by their authors.": "cc-by",
    "Copyright 2031 Example Press. All rights reserved.": "proprietary",
    "Licensed under the Frobnitz Community License, Version 7.": "unknown",
    "This work is licensed under the Moonbeam License.": "unknown",
    "He drove under the bridge without a license and lost all of his rights.": "none",
    "Sie kam mit dem Zug, the Apache helicopter was public.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    background_texts = [
        f"{generate_text(seed, 30)}\nThe rest of the work is in this file, mit a note."
        for seed in range(60)
    ]
    background_texts.append("Released under the MIT License.")
    return train_licence_model(
        documents(spark, [*enumerate(background_texts), *EDGE_CASE_ROWS])
    )


@pytest.mark.parametrize("text", HELD_OUT)
def test_predicts_licence_family_of_held_out_notice(model, text):
    (findings,) = model.findings(
        [f"{generate_text(1, 18)}\n{text}\nMore {generate_text(2, 20)}".encode()]
    )
    assert [finding[:2] for finding in findings] == [(1, HELD_OUT[text])] * (
        HELD_OUT[text] != "none"
    )


def test_assigns_most_likely_known_licence_to_each_row(spark, model):
    cases = {
        f"{LONG_TEXT}\nReleased under the MIT License.": ("mit", 1),
        f"{generate_text(3, 200)} Released under the MIT License. {generate_text(4, 200)}": (
            "mit",
            1,
        ),
        "Licensed under the Moonbeam License.\nAll rights reserved.": (
            "proprietary",
            2,
        ),
        "All rights reserved.\nAll rights reserved.": ("proprietary", 2),
    }
    scanned_df = scan_licences(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]), model
    )
    expected = [
        *((i, *result) for i, result in enumerate(cases.values())),
        *((i, "none", 0) for i, _ in EDGE_CASE_ROWS),
    ]
    assert rows(
        scanned_df.selectExpr("doc_id", "licence", "size(findings)")
    ) == multiset(*expected)


def test_empty_input_trains_usable_model_and_returns_no_rows(no_documents):
    model = train_licence_model(no_documents)
    assert scan_licences(no_documents, model).count() == 0
    assert [
        len(findings)
        for findings in model.findings([b"All rights reserved.", b"", b"Nothing here."])
    ] == [1, 0, 0]
