"""Test the license scan against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpora import tokenize_alphanumeric, documents, prose
from tests.support import collect_tuples
from tillbook.llm.licenses import BLOCK_END_PATTERN, scan_licenses


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    templates = [(f"t{i}", prose(rng, rng.randrange(2, 14), 25)) for i in range(15)]
    texts = [
        ".\n".join(prose(rng, rng.randrange(25), 30) for _ in range(4))
        for _ in range(100)
    ]

    def brute_force(text):
        block_sets = [
            set(tokenize_alphanumeric(block))
            for block in re.split(BLOCK_END_PATTERN, text)
        ]
        template_sets = [
            set(tokenize_alphanumeric(template_text)) for _, template_text in templates
        ]
        return [
            (
                block_idx,
                template_idx,
                f"t{template_idx}",
                len(block_words & template_words) / len(template_words),
            )
            for block_idx, block_words in enumerate(block_sets)
            for template_idx, template_words in enumerate(template_sets)
            if len(block_words & template_words)
            >= Fraction(str(threshold)) * len(template_words)
        ]

    result_df = scan_licenses(
        documents(spark, enumerate(texts)), templates, (), threshold
    )
    matches_by_doc = dict(collect_tuples(result_df, "doc_id", "matches"))
    assert any(matches_by_doc.values())
    for doc_id, text in enumerate(texts):
        assert [
            tuple(match.values()) for match in matches_by_doc[doc_id]
        ] == brute_force(text)


def test_labels_license_notices(spark):
    long_text = prose(random.Random(2), 80_000)
    cases = {
        None: (0, 0, None, None, [], []),
        "": (0, 0, None, None, [], []),
        "cc cc by, CC-BY. All rights.\n\nReserved": (
            *(8, 3, 1, 5),
            *[["cc-by", "reserved"]] * 2,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 1, 2, 2, ["cc-by"], ["cc-by", "cc-by-nc"]),
        "# under the Apache\n# License (version 2.0)": (
            7,
            0,
            None,
            None,
            [],
            ["apache-2.0"],
        ),
        "Under the bridge.\nMIT has a license. ccé by": (9, 0, None, None, [], []),
        f"{long_text}.\nUnder the GNU General Public License": (
            *(80_006, 1, 80_003, 80_003),
            *[["gpl"]] * 2,
        ),
    }
    rows = [*enumerate(cases), (None, "cc by"), (None, "cc by")]
    actual = collect_tuples(
        scan_licenses(documents(spark, rows)).drop("score", "matches")
    )
    assert len(actual) == len(rows)
    assert {doc_id: tuple(fields) for doc_id, *fields in actual} == {
        **dict(enumerate(cases.values())),
        None: (2, 1, 0, 0, ["cc-by"], ["cc-by"]),
    }
