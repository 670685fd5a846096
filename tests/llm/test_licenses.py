import random

import pytest
import regex

from moodtape.llm import queries
from moodtape.llm.license_notices import NOTICES
from moodtape.llm.licenses import WINDOW_SHINGLES, required_band_count, scan_licenses
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
)


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_notice_matches(text, notices=NOTICES):
    """Return license matches ranked by shingle containment, using a sliding window over the whole text."""
    shingles, max_containment = get_shingles(text), {}
    for name, notice in notices:
        notice_shingles, length = set(get_shingles(notice)), len(get_shingles(notice))
        for start in (
            i for i, shingle in enumerate(shingles) if shingle in notice_shingles
        ):
            max_containment[name] = max(
                max_containment.get(name, 0),
                len(notice_shingles.intersection(shingles[start : start + length]))
                / len(notice_shingles),
            )
    ranked = sorted(max_containment.items(), key=lambda match: (-match[1], match[0]))
    return [
        {"license": name, "containment": containment}
        for name, containment in ranked
        if containment >= 0.8
    ]


def test_finds_intact_notices_at_every_offset_and_matches_brute_force(spark):
    rng = random.Random(2)
    intact_texts = [
        f"{prose(offset, offset)} {text} {prose(1, offset % 3)}"
        for _, text in NOTICES
        for offset in range(9)
    ]
    # Simulate corrupted notices by dropping words at random.
    corrupted_texts = [
        " ".join(word for word in text.split() if rng.random() > 0.06)
        for text in intact_texts
    ]
    texts = [
        *intact_texts,
        *corrupted_texts,
        *EDGE_CASE_TEXTS,
        f"{prose(3, 60_000)}\nALL RIGHTS\nRESERVED",
        "all rights reserved " * 3000,
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    expected_licenses = [name for name, _ in NOTICES for _ in range(9)]
    assert [
        results[doc_id]["license"] for doc_id in range(len(intact_texts))
    ] == expected_licenses
    for doc_id, text in enumerate(texts):
        assert results[doc_id]["matches"] == brute_force_notice_matches(text)


def test_scattered_shingles_do_not_match(spark):
    text = f"under the MIT {prose(1, 50)} the MIT License"
    assert scan_licenses(documents(spark, [text])).first().matches == []


def test_matches_are_aggregated_by_doc_id(spark):
    rows = [
        (1, "All rights reserved."),
        (1, "under the MIT license"),
        (None, "CC0 1.0 Universal"),
        (None, None),
    ]
    results = collect_by_id(
        scan_licenses(create_small_dataframe(spark, DOCS_SCHEMA, rows + rows))
    )
    licenses_by_doc = {
        doc_id: [match["license"] for match in row["matches"]]
        for doc_id, row in results.items()
    }
    assert licenses_by_doc == {
        1: ["LicenseRef-All-Rights-Reserved", "MIT"],
        None: ["CC0-1.0"],
    }


def test_band_count_bounds_false_negative_rate(spark):
    assert (1 - 1 / WINDOW_SHINGLES) ** required_band_count(1, 0.8, 1e-6) <= 1e-6
    notices = [(f"made-up-{seed}", f"notice {seed} applies") for seed in range(400)]
    texts = [
        f"{prose(seed, 12)} {text} {prose(-seed - 1, 12)}"
        for seed, (_, text) in enumerate(notices)
    ]
    n_missed = (
        scan_licenses(documents(spark, texts), notices, miss_probability=0.2)
        .filter("license IS NULL")
        .count()
    )
    assert 0 < n_missed <= 0.25 * len(texts)


@pytest.mark.parametrize(
    "notices", [[], [("short", "two words")], [("long", "word " * 1000)]]
)
def test_rejects_invalid_notices(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), notices)


def test_license_query_matches_brute_force_on_sample_data(
    spark, sample_folder, sample_texts
):
    results = collect_by_id(queries.license_matches(spark, sample_folder))
    assert any(row["license"] for row in results.values())
    assert {doc_id: row["matches"] for doc_id, row in results.items()} == {
        doc_id: brute_force_notice_matches(text)
        for doc_id, text in sample_texts.items()
    }
