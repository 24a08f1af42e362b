import textwrap

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillwise.llm.jobs import document_licenses
from tillwise.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from tillwise.llm.licenses import LicenseScanner, with_license_findings

SCANNER = LicenseScanner()
MIT_TEXT = max(
    (template.text for template in STANDARD_TEMPLATES if template.license == "MIT"),
    key=len,
)

CORPUS_NOTICES = {
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": ALL_RIGHTS_RESERVED,
    "under the MIT License": "MIT",
}


def licenses(text):
    return [finding.license for finding in SCANNER.scan(text)]


def test_identifies_each_template_inside_a_code_comment():
    for seed, template in enumerate(STANDARD_TEMPLATES):
        comment = textwrap.indent(
            textwrap.fill(" ".join(template.text.split()).upper(), 50), " * "
        )
        prefix = f"{generate_random_text(seed, 200)}\n"
        (finding,) = SCANNER.scan(
            f"{prefix}{comment}\n{generate_random_text(-seed, 200)}"
        )
        assert (finding.license, finding.similarity) == (template.license, 1.0)
        assert finding.start == len(prefix) + 3
        assert finding.stop == len(prefix) + len(comment.rstrip("."))
        assert finding.saved_bytes > 0


def test_reports_missing_and_added_words():
    edited_text = MIT_TEXT.replace("free of charge", "free of cost").replace(
        "merge,", ""
    )
    (finding,) = SCANNER.scan(edited_text)
    assert (finding.missing_words, finding.added_words) == (
        ["charge", "merge"],
        ["cost"],
    )
    assert finding.license == "MIT"
    assert 0.9 < finding.similarity < 1


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licenced under the Apache Licence v2.0.", ["Apache-2.0"]),
        (
            "Shared under CC BY-NC-SA 4.0 or under CC BY 4.0.",
            ["CC-BY-NC-SA-4.0", "CC-BY-4.0"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("under the GNU Library General Public License, version 2", []),
        (MIT_TEXT.replace("is hereby", "is not hereby"), []),
        (
            "Her driving license lay under the table, and all the seats were reserved.",
            [],
        ),
        ("It is compatible with the GNU General Public License, version 3.", []),
    ],
    ids=range(7),
)
def test_single_distinguishing_word_determines_match(text, expected):
    assert licenses(text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Licensed under the Creative Commons Attribution 4.0 International License.",
            "CC-BY-4.0",
        ),
        (
            "Available under the Creative Commons Attribution-ShareAlike License 3.0",
            "CC-BY-SA-3.0",
        ),
        ("Photo used under CC BY-NC 2.0.", "CC-BY-NC-2.0"),
        (
            "Distributed under the GNU General Public License (GPL), version 2.",
            "GPL-2.0",
        ),
        ("Released under the GNU GPLv3.", "GPL-3.0"),
        ("Released under the terms of the LGPL v2.1.", "LGPL-2.1"),
    ],
    ids=range(6),
)
def test_detects_common_notice_variants(text, expected):
    assert licenses(text) == [expected]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This is not under the MIT License.", []),
        (
            "It isn't available under the terms of the MIT License, nor under CC BY 4.0.",
            [],
        ),
        (" * It may not be\n * distributed under the ISC License.", []),
        (
            "No longer licensed under the MIT License, but under the ISC License.",
            ["ISC"],
        ),
        ("You may not use it except under the MIT License.", ["MIT"]),
        ("Do not edit\nLicensed under the MIT License", ["MIT"]),
        ("Batteries not included\nAll rights reserved", [ALL_RIGHTS_RESERVED]),
    ],
    ids=range(7),
)
def test_ignores_negated_license_grants(text, expected):
    assert licenses(text) == expected


def test_notices_spanning_block_boundaries_are_reported_once():
    text = f"All rights reserved. {MIT_TEXT} Released under the ISC License. " * 12
    assert licenses(text) == [ALL_RIGHTS_RESERVED, "MIT", "ISC"] * 12


def test_job_detects_corpus_notices_without_false_positives(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            ",".join(name for notice, name in CORPUS_NOTICES.items() if notice in text),
        )
        for doc_id, text in rows_of(table)
    ]
    assert {names for _, names in expected} >= {"", *CORPUS_NOTICES.values()}
    assert (
        rows_of(document_licenses(spark, medium_dir).select("doc_id", "licenses"))
        == expected
    )


def test_handles_edge_case_rows(spark, tiny_batches):
    trailing_notice_text = f"{generate_random_text(1, 100_000)} All rights reserved."
    texts = [
        *EDGE_CASE_TEXTS,
        trailing_notice_text,
        trailing_notice_text,
        "license " * 3000,
    ]
    documents_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "findings"
    )
    scanned_df = with_license_findings(documents_df)
    assert scanned_df.columns == documents_df.columns
    assert [len(row.findings) for row in scanned_df.collect()] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1, 0]
    assert with_license_findings(documents_df.limit(0)).collect() == []


def test_custom_templates_require_a_cue_and_break_ties_by_name(spark):
    custom_templates = [
        LicenseTemplate(name, "For use inside the company only")
        for name in ("Second", "First")
    ]
    documents_df = documents(spark, ["Note: for use inside the company only!"])
    with pytest.raises(ValueError, match="cue"):
        with_license_findings(documents_df, templates=custom_templates)
    (finding,) = (
        with_license_findings(documents_df, templates=custom_templates, cues="company")
        .first()
        .findings
    )
    assert finding[:3] == ("First", 6, 37)
