import random
from itertools import pairwise

import pytest

from burdenhouse.llm.license_notices import LICENSE_NOTICES, LicenseTemplate
from burdenhouse.llm.licenses import find_licenses
from burdenhouse.llm.queries import license_scan
from tests.llm.support import assert_matches_definition, documents, generate_text


def test_finds_base_phrases_at_any_position(spark, corpus):
    assert_matches_definition(
        license_scan(spark, corpus), "license_phrase_places", corpus
    )


@pytest.mark.parametrize("containment", [0.5, 0.8])
def test_filters_retain_all_blocks_meeting_containment_threshold(spark, containment):
    rng, stride = random.Random(1), 9
    phrases = [rng.choices("abcdef", k=size) for size in (2, 3, 5, 6, 6, 8, stride)]
    texts = [rng.choices("abcdefx", range(1, 8), k=size) for size in range(0, 120, 3)]
    templates = [
        LicenseTemplate(str(n), " ".join(words)) for n, words in enumerate(phrases)
    ]
    df = documents(spark, map(" ".join, texts), clashing=True)
    matches_by_doc = dict(
        find_licenses(df, templates, containment).drop("n_words").collect()
    )
    for doc_id, words in enumerate(texts):
        expected = []
        for start in range(0, len(words), stride):
            block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
            for template_id, phrase in enumerate(phrases):
                overlap = len(block_bigrams & set(pairwise(phrase))) / len(
                    set(pairwise(phrase))
                )
                block_offsets = range(start, start + stride)
                match_offsets = [
                    i for i in block_offsets if words[i : i + len(phrase)] == phrase
                ]
                if overlap >= containment:
                    expected.append(
                        (start, template_id, str(template_id), overlap, match_offsets)
                    )
        assert matches_by_doc[doc_id] == expected
    assert sum(map(len, matches_by_doc.values())) > 20


def test_detects_modified_notice_and_distinguishes_similar_license_names(spark):
    modified_notice = LICENSE_NOTICES[2].text.replace("software", "library")
    cases = {
        f"{generate_text(1, 17)} {modified_notice} {generate_text(2, 40)}": {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "under the GNU General Public License, version 3": {"gpl-3"},
        "the license of MIT is under review, and all their rights are reserved": set(),
    }
    rows = find_licenses(documents(spark, cases)).orderBy("doc_id").collect()
    assert [{match.label for match in row.matches} for row in rows] == list(
        cases.values()
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT")])
