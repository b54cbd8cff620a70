import re

import pytest

from cellwake.llm import queries
from cellwake.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from cellwake.llm.licenses import choose_banding, scan_licenses
from tests.helpers import assert_rows, get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_checked_results,
    with_colliding_columns,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(text, templates=COMMON_TEMPLATES):
    text_shingles = shingles(text)
    containment = {
        template: len(text_shingles & shingles(template.text))
        / len(shingles(template.text))
        for template in templates
    }
    best_by_family = {
        template.family: max(
            containment[other] for other in templates if other.family == template.family
        )
        for template in templates
    }
    return sorted(
        {
            (template.license, score)
            for template, score in containment.items()
            if 0.8 <= score == best_by_family[template.family]
        }
    )


def assert_license_matches(rows, templates=COMMON_TEMPLATES):
    for row in rows:
        expected = brute_force_license_matches(row["text"], templates)
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["licenses"] == sorted({name for name, _ in expected})


def test_detects_every_template_at_any_offset_and_handles_edge_cases(spark):
    notices = [template.text for template in COMMON_TEMPLATES]
    texts_with_notice = [
        f"{generate_text(offset, offset)} {notice} {generate_text(notice, offset % 3)}"
        for notice in notices
        for offset in range(9)
    ]
    edited_notices = [
        replace_random_words(template.text, seed, 1).upper()
        for template in COMMON_TEMPLATES
        for seed in range(3)
    ]
    trailing_notice_text = f"{EDGE_CASE_TEXTS[-1]}\nALL rights\n * reserved; Released under the MIT license"
    texts = [
        *texts_with_notice,
        *edited_notices,
        *EDGE_CASE_TEXTS * 2,
        trailing_notice_text,
    ]
    scanned_df = scan_licenses(
        with_colliding_columns(documents(spark, texts, doc_id=[None] * len(texts)))
    )
    rows = collect_checked_results(scanned_df)
    assert len(rows) == len(texts) and "Python" not in get_final_plan(scanned_df)
    assert_license_matches(rows)
    assert all(
        len(row["licenses"]) == 1 for row in rows if row["text"] in texts_with_notice
    )


def test_long_templates_allow_more_selective_bands(spark):
    assert choose_banding([1, 40], 0.8, 0.9999).collision_probability(1 / 6) >= 0.9999
    assert (
        choose_banding([40], 1.0, 0.99).rows > choose_banding([1, 40], 1.0, 0.99).rows
    )
    custom_templates = [LicenseTemplate("Own-1.0", "own", generate_text("terms", 400))]
    texts = [
        f"{generate_text(edits, 50)} {replace_random_words(custom_templates[0].text, edits, edits)}"
        for edits in range(0, 60, 4)
    ]
    rows = collect_checked_results(
        scan_licenses(with_colliding_columns(documents(spark, texts)), custom_templates)
    )
    assert_license_matches(rows, custom_templates)
    assert 0 < sum(bool(row["licenses"]) for row in rows) < len(rows)


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("PD", "PD", "Public domain")]
        )


def test_query_matches_brute_force(spark, data_dir, table_rows):
    expected = []
    for row in table_rows("documents"):
        matches = dict(brute_force_license_matches(row["text"]))
        expected.append(
            (
                row["doc_id"],
                len(matches),
                ",".join(matches),
                max(matches.values(), default=None),
            )
        )
    assert_rows(queries.declared_licenses(spark, data_dir), expected)
