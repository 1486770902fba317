import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.license_rules import RULES
from tallyworks.llm.licenses import scan_licenses, suppress_overlapping_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_stored_tuples,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Synthetic license notices, mapped to the labels expected after overlap suppression.
NOTICES = {
    "Under the GNU Lesser General Public License.": ["lgpl"],
    "GNU Affero General Public License, version 3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "cc by cc_by CC\n\nBY": ["cc-by"],
    "MIT License or Apache License, Version 2.0": ["apache-2.0", "mit"],
    "Copyright (c) 2020. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "acc by, cc bye, cc\u00a0by, all rights reservedé, mit dem Apache 2.4 Server": [],
    generate_text(50_000, 1) + " all rights reserved" * 2000: ["reserved"],
}


def reference_base_row(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, labels


def test_query_matches_reference_for_base_phrases(spark, warehouse, tmp_path):
    docs = [
        *read_stored_tuples(warehouse, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *enumerate(NOTICES),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.license_scan(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        reference_base_row(*doc) for doc in docs
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_keeps_most_specific_detections(spark):
    rows = sorted(scan_licenses(documents(spark, enumerate(NOTICES))).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())


def test_detection_offsets_refer_to_original_text(spark):
    text = "é🙂 --- (CC-BY--NC)"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    actual = [(text[d.start : d.end], d.word, d.suppressed) for d in row.detections]
    assert actual == [("CC-BY--NC", 1, False), ("CC-BY", 1, True)]


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(1, 3, 50), (0, 4, 50)], [True, False]),
        ([(0, 3, 50), (2, 5, 50)], [False, False]),
        ([(0, 3, 50), (0, 3, 50)], [False, True]),
        ([(0, 9, 50), (2, 3, 60)], [True, False]),
        ([(0, 3, 70), (2, 6, 60), (5, 8, 50)], [False, True, False]),
    ],
)
def test_suppress_overlapping_spans(spans, expected):
    assert suppress_overlapping_spans(spans) == expected


def test_every_rule_match_contains_its_keyword():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:

        @given(st.from_regex(rule.pattern, fullmatch=True))
        @settings(
            max_examples=25,
            deadline=None,
            database=None,
            suppress_health_check=HealthCheck,
        )
        def assert_contains_keyword(match):
            assert rule.keyword in f" {match} "

        assert_contains_keyword()


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
