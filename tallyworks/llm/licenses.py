"""Detect license notices with prioritized regex rules.

A single Aho-Corasick pass finds all rule keywords, and a rule's regex only runs if its keyword is
present. Most texts contain none. When detections overlap, the more specific one is kept, so
"GNU Lesser General Public License" does not also count as the General Public License. The scan
is a column expression and requires no shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.llm import frames
from tallyworks.llm.license_rules import RULES, LicenseRule

_SCAN_SCHEMA = (
    "n_words bigint, detections array<struct<rule: int, label: string, word: bigint, "
    "start: bigint, end: bigint, confidence: double, suppressed: boolean>>"
)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(
    docs_df: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    A detection holds its ``rule`` index, ``label``, ``confidence``, first ``word`` index, and
    ``start`` and exclusive ``end`` offsets in code points. It is ``suppressed`` if it overlaps a
    retained detection of higher priority or is contained in one of equal priority; for identical
    spans, the earlier rule wins. ``labels`` holds the sorted, distinct labels of the retained
    detections, and ``score`` is their maximum confidence, or 0 if there are none.

    Texts are never truncated; null and empty texts have zero words. Rows with null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if not rules or not all(rule.keyword for rule in rules):
        raise ValueError(
            "A scan needs at least one rule, and every rule needs a keyword."
        )
    schema = StructType.fromDDL(_SCAN_SCHEMA)

    @arrow_udf(schema)
    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _RuleMatcher(rules)
        for texts in batches:
            yield pa.array(
                [matcher.scan(text.as_py()) for text in texts], to_arrow_type(schema)
            )

    scan_col = match_rules(frames.text_or_empty().cast("binary"))
    unsuppressed = F.filter(
        "scan.detections", lambda detection: ~detection["suppressed"]
    )
    return docs_df.select(frames.doc_id(), scan_col.alias("scan")).select(
        "doc_id",
        "scan.*",
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        zeroifnull(array_max(unsuppressed["confidence"])).alias("score"),
    )


def suppress_overlapping_spans(spans: Sequence[tuple[int, int, int]]) -> list[bool]:
    """Flag each suppressed ``(start word, end word, priority)`` span. Earlier spans win ties."""

    def sort_key(index: int) -> tuple[int, int]:
        start, end, priority = spans[index]
        return -priority, start - end

    suppressed = [False] * len(spans)
    retained_by_word = {}
    for index in sorted(range(len(spans)), key=sort_key):
        start, end, priority = spans[index]
        suppressed[index] = any(
            other_priority > priority or (other_start <= start and end <= other_end)
            for word in range(start, end)
            for other_start, other_end, other_priority in retained_by_word.get(word, ())
        )
        for word in () if suppressed[index] else range(start, end):
            retained_by_word.setdefault(word, []).append(spans[index])
    return suppressed


class _RuleMatcher:
    """Matches rules using an Aho-Corasick keyword prefilter. Patterns are compiled lazily."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            self._keywords.add_word(
                rule.keyword, (*self._keywords.get(rule.keyword, ()), rule_id)
            )
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the detections, ordered by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidate_ids = {
            rule_id
            for _, rule_ids in self._keywords.iter(normalized)
            for rule_id in rule_ids
        }
        matches = [
            (rule_id, *match.span())
            for rule_id in sorted(candidate_ids)
            for match in re.finditer(
                f" (?:{self._rules[rule_id].pattern})(?= )", normalized
            )
        ]
        return len(words), self._detections(text, matches) if matches else []

    def _detections(
        self, text: bytes, matches: Sequence[tuple[int, int, int]]
    ) -> list[tuple]:
        """Map matches in the normalized text to word indices and offsets in the original text."""
        word_spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        space_offsets = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=0)
        )
        spans = [
            (
                bisect_left(space_offsets, start),
                bisect_left(space_offsets, end),
                self._rules[rule_id].priority,
            )
            for rule_id, start, end in matches
        ]
        detections = []
        for (rule_id, *_), (start_word, end_word, priority), suppressed in zip(
            matches, spans, suppress_overlapping_spans(spans)
        ):
            char_span = word_spans[start_word][0], word_spans[end_word - 1][1]
            label = self._rules[rule_id].label
            detections.append(
                (rule_id, label, start_word, *char_span, priority / 100, suppressed)
            )
        return sorted(detections, key=lambda detection: detection[2])
