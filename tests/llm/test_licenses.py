"""Tests for license scanning, using examples and a brute-force check of every window against every template."""

import re
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_column_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tillworks.llm import queries
from tillworks.llm.license_templates import NOTICES
from tillworks.llm.licenses import LicenseScanner, scan_licenses
from tillworks.llm.texts import TextBlock


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner()


def get_license_matches(scanner: LicenseScanner, *texts: str) -> list[dict[str, float]]:
    scan_results = scanner.scan(TextBlock.of(texts)).to_pylist()
    return [
        {match["license"]: match["containment"] for match in matches}
        for matches in scan_results
    ]


def brute_force(text: str) -> dict[str, float]:
    def get_shingles(content: str) -> list[tuple[str, str]]:
        return list(pairwise(re.findall(r"[^\W_]+", content.lower())))

    best_scores = {}
    text_shingles = get_shingles(text)
    for license_id, templates in NOTICES.items():
        for template in map(get_shingles, templates):
            stride = max(16, 1 << (len(template) - 1).bit_length())
            for start in range(0, len(text_shingles), stride):
                containment = len(
                    set(template) & set(text_shingles[start : start + 2 * stride])
                ) / len(set(template))
                if containment == 1 or (
                    containment >= 0.8 and len(set(template)) >= 10
                ):
                    best_scores[license_id] = max(
                        containment, best_scores.get(license_id, 0)
                    )
    return best_scores


def test_each_notice_matches_only_its_license_at_any_offset(scanner):
    for license_id, notices in NOTICES.items():
        texts = [
            f"{prose(1, offset)}\n{notice.upper()}\n{prose(2)}"
            for notice in notices
            for offset in range(0, 70, 3)
        ]
        assert get_license_matches(scanner, *texts) == [{license_id: 1.0}] * len(texts)


def test_lsh_scan_matches_brute_force_on_partial_notices(scanner):
    rng = Random(0)
    notices = [notice.split() for templates in NOTICES.values() for notice in templates]

    def make_partial_notice() -> str:
        return " ".join(word for word in rng.choice(notices) if rng.random() > 0.08)

    texts = [
        f"{prose(seed, seed % 40)} {make_partial_notice()} {make_partial_notice()} {prose(seed, 9)} {make_partial_notice()}"
        for seed in range(300)
    ]
    assert get_license_matches(scanner, *texts) == list(map(brute_force, texts))


def test_scattered_split_or_altered_notices_do_not_match(scanner):
    scattered_notice = f"Released under the {prose(1)} the MIT License"
    # The last license is fictitious.
    assert (
        get_license_matches(
            scanner,
            scattered_notice,
            "All rights",
            "reserved",
            "Licensed under CC BY-XY 4.0",
        )
        == [{}] * 4
    )


def test_match_reports_byte_offsets(spark):
    text = f"{prose(1, 50_000, 'ru')} “All   rights\nreserved” {prose(2)} All rights reserved."
    ((match,),) = collect_column_by_id(
        scan_licenses(create_documents_df(spark, [text])), "matches"
    )
    assert text.encode()[match.start : match.end] == b"All   rights\nreserved"


def test_edge_case_rows_have_no_license_matches(odd_docs, no_docs):
    scanned_rows = scan_licenses(
        with_conflicting_columns(odd_docs, "matches", "licenses")
    ).collect()
    assert [(row.licenses, row.matches) for row in scanned_rows] == [([], [])] * len(
        EDGE_CASE_ROWS
    )
    assert not scan_licenses(no_docs).collect()


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        LicenseScanner({"MIT": ["MIT"]})


def test_query_detects_licenses_in_sample_corpus(spark, corpus):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL": "GNU",
        "MIT": "the MIT",
        "Proprietary": "reserved",
    }
    texts = (
        pq.read_table(corpus / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        [license_id for license_id, keyword in keywords.items() if keyword in text]
        for text in texts
    ]
    assert (
        any(expected)
        and collect_column_by_id(queries.license_scan(spark, str(corpus)), "licenses")
        == expected
    )


def test_distinguishes_restrictive_variants_from_base_licenses(scanner):
    license_by_text = {
        "You may share it under the terms of the GNU Affero General Public License.": "AGPL",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Under a Creative Commons Attribution-NoDerivatives 4.0 International licence.": "CC-BY-ND-4.0",
    }
    assert get_license_matches(scanner, *license_by_text) == [
        {license_id: 1.0} for license_id in license_by_text.values()
    ]
