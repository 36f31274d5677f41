from __future__ import annotations

import textwrap

from arrears.llm import queries
from arrears.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    iter_license_texts,
)
from arrears.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    frame,
    generate_text,
)

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def scanned(spark, texts, catalog_df=None):
    result_df = scan_licenses(documents(spark, list(enumerate(texts)) * 2), catalog_df)
    assert_no_python_udfs(result_df)
    return result_df.orderBy("doc_id").collect()


def test_license_match_ignores_formatting_but_rejects_modified_terms(spark):
    # The copyright holders are fictional.
    expected = {
        f"The MIT Licence\n\nCopyright (c) 2031 Nobody & Sons\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill(MIT.upper(), 17), " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"# © Nobody\nAll rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
        BSD.replace("1. ", "(a) ")
        .replace("2. ", "* ")
        .replace("3. ", "c) "): "BSD-3-Clause",
        FULL_TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
        FULL_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        MIT.replace("free of charge", "for a charge"): None,
        f"{MIT}\nIt may not be used on Sundays.": None,
    }
    assert [row.text_license for row in scanned(spark, expected)] == list(
        expected.values()
    )


def test_detects_license_notices_on_any_line(spark):
    expected = {
        f"{generate_text(1, 50_000)}\nreleased under the MIT licence": ["MIT"],
        "// SPDX-License-Identifier: ISC\nx\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        f"{generate_text(1, 9)}\nAll rights reserved.\nAll rights reserved.": [
            ALL_RIGHTS_RESERVED
        ],
        "This work is not licensed under the MIT License.": [],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    rows_by_text = dict(zip(expected, scanned(spark, expected), strict=True))
    assert {text: row.licenses for text, row in rows_by_text.items()} == expected
    assert {row.text_license for row in rows_by_text.values()} == {None}
    assert [rows_by_text[text].text_digest for text in EDGE_CASE_TEXTS[:3]] == [
        None
    ] * 3


def test_built_in_licenses_have_unique_digests(spark):
    names, texts = zip(*iter_license_texts())
    assert tuple(row.text_license for row in scanned(spark, texts)) == names


def test_custom_catalog_replaces_built_in_licenses(spark):
    rows = [("B", "Do as you like."), ("A", "DO AS YOU LIKE"), ("C", None)]
    catalog_df = frame(spark, rows, "license string, text string")
    actual = scanned(spark, ["Do as\nyou like!", MIT, None], catalog_df)
    assert [row.licenses for row in actual] == [["A"], [], []]
    assert scan_licenses(documents(spark, []), catalog_df).isEmpty()


def test_detected_licenses_match_mentions_in_sample_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    docs = queries.read_corpus_table(spark, input_dir)
    expected_df = docs.select("doc_id", docs.text.rlike("(?i)license|rights reserved"))
    result_df = queries.document_licenses(spark, input_dir).selectExpr(
        "doc_id", "licenses <> ''"
    )
    assert dict(result_df.collect()) == dict(expected_df.collect())
