import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.llm import queries
from tallyworks.llm.contamination import (
    OverlapRule,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    row_multiset,
    documents,
    generate_text,
    read_stored_tuples,
    with_colliding_columns,
)
from tests.support import frame, values


def items(spark, rows):
    return with_colliding_columns(frame(spark, "item_id bigint, text string", rows))


def word_ngrams(text):
    word_hashes = np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())]
    )
    return (
        sliding_window_view(word_hashes, 13)
        if len(word_hashes) >= 13
        else np.empty((0, 13), int)
    )


def has_ngram_overlap(text, benchmark_ngrams):
    return bool(
        ((word_ngrams(text)[:, None] != benchmark_ngrams).sum(axis=2) <= 3).any()
    )


def replace_words(text, positions):
    return " ".join(
        "swapped" if i in positions else word for i, word in enumerate(text.split())
    )


def test_query_matches_brute_force_ngram_comparison(spark, tiny_warehouse):
    passages = read_stored_tuples(tiny_warehouse, "benchmark", "text")
    benchmark_ngrams = np.vstack([word_ngrams(text) for (text,) in passages])
    docs = read_stored_tuples(tiny_warehouse, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, has_ngram_overlap(text, benchmark_ngrams)) for doc_id, text in docs
    )
    flagged_df = queries.benchmark_contamination(spark, tiny_warehouse)
    assert row_multiset(flagged_df, "doc_id", "contaminated") == expected
    assert {flag for _, flag in expected} == {True, False}


@pytest.mark.parametrize("crowd", [32, 0])
def test_detects_overlap_with_any_three_substitutions_but_not_four(spark, crowd):
    item = generate_text(13, 0)
    edits = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        f"{generate_text(n % 70, n + 1)} {replace_words(item, positions)} end"
        for n, positions in enumerate(edits)
    ]
    docs_df = documents(spark, enumerate(texts))
    overlaps_df = find_overlaps(docs_df, items(spark, [(5, item)]), crowd=crowd)
    expected = [
        (n, 5, n % 70, n % 70 + 13)
        for n, positions in enumerate(edits)
        if len(positions) == 3
    ]
    assert row_multiset(
        overlaps_df, "doc_id", "item_id", "first_word", "end_word"
    ) == Counter(expected)


@pytest.mark.parametrize("crowd", [32, 0])
def test_hot_keys_and_saturated_prefilter_do_not_affect_results(spark, at_scale, crowd):
    rng = random.Random(0)
    benchmark = [" ".join(rng.choices("abc", k=20)) for _ in range(3)]
    texts = [" ".join(rng.choices("abc", k=30)) for _ in range(60)] + [
        benchmark[0]
    ] * 30
    benchmark_ngrams = np.vstack(list(map(word_ngrams, benchmark)))
    expected = {
        n for n, text in enumerate(texts) if has_ngram_overlap(text, benchmark_ngrams)
    }
    docs_df = documents(spark, enumerate(texts))
    overlaps_df = find_overlaps(
        docs_df, items(spark, enumerate(benchmark)), filter_bytes=8, crowd=crowd
    )
    assert set(values(overlaps_df, "doc_id")) == expected and 35 < len(expected) < 85


def test_shared_boilerplate_does_not_match_every_benchmark_item(spark):
    preamble = generate_text(30, 1)
    stem = generate_text(8, 2)
    benchmark = [(n, f"{preamble} {generate_text(20, n)}") for n in range(100, 200)]
    benchmark += [(n, f"{stem} {generate_text(2, n)}") for n in range(200, 300)]
    benchmark += [(n, f"{stem} {generate_text(5, n)}") for n in range(300, 400)]
    texts = [
        f"{generate_text(9, 3)} {preamble}",
        f"{preamble} {generate_text(20, 150)}",
        f"{generate_text(9, 4)} {stem} {generate_text(9, 5)}",
        f"{generate_text(3, 6)} {stem} {generate_text(2, 250)}",
        f"{stem} {generate_text(2, 251)} {generate_text(9, 7)}",
        replace_words(f"{stem} {generate_text(2, 250)}", {9}),
        replace_words(f"{stem} {generate_text(5, 350)}", {8, 9, 10}),
        replace_words(f"{stem} {generate_text(5, 350)}", {8, 9, 10, 11}),
        f"{stem} {generate_text(2, 350)}",
    ]
    flagged_df = flag_contaminated(
        documents(spark, enumerate(texts)), items(spark, benchmark)
    )
    actual = {row.doc_id: row[2:6] for row in flagged_df.collect() if row.contaminated}
    assert actual == {
        0: (1, 100, 9, 39),
        1: (2, 150, 0, 50),
        3: (1, 250, 3, 13),
        4: (1, 251, 0, 10),
        6: (1, 350, 0, 13),
    }


def test_edge_case_documents_and_benchmark_items(spark):
    long = generate_text(300, 20)
    short = generate_text(9, 21)
    tiny = generate_text(7, 22)
    cjk = "".join(map(chr, range(20000, 20020)))
    suffix = " ".join(generate_text(60_000, 12).split()[-20:])
    benchmark = [
        (1, long),
        (2, long.upper()),
        (3, short),
        (4, tiny),
        (5, None),
        (6, ""),
        (7, cjk),
    ]
    benchmark = items(
        spark,
        [
            *benchmark,
            (None, suffix),
            (9, generate_text(20, 10)),
            (9, generate_text(30, 9)),
        ],
    )
    extra_docs = [
        (20, "Wait: " + long.title().replace(" ", ",\n")),
        (21, f"“{short}”"),
        (22, tiny),
    ]
    extra_docs += [(23, replace_words(short, {8})), (24, f"前{cjk[:9]}。{cjk[9:]}")]
    docs_df = documents(spark, EDGE_CASE_DOCS + extra_docs)

    flagged = flag_contaminated(docs_df, benchmark).collect()
    assert len(flagged) == len(EDGE_CASE_DOCS + extra_docs)
    assert {(row[0], *row[2:]) for row in flagged if row.contaminated} == {
        (20, 1, 1, 1, 301, 1.0),
        (21, 1, 3, 0, 9, 1.0),
        (24, 1, 7, 1, 21, 1.0),
        (None, 1, 9, 0, 20, 1.0),
        (8, 1, 9, 0, 30, 1.0),
        (-(2**63), 1, None, 59_980, 60_000, 1.0),
    }
    clean_df = decontaminate(docs_df, benchmark)
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(values(clean_df, "doc_id")) == Counter(
        r[0] for r in flagged if not r.contaminated
    )


def test_empty_tables(spark):
    assert decontaminate(
        documents(spark, EDGE_CASE_DOCS), items(spark, [])
    ).count() == len(EDGE_CASE_DOCS)
    assert (
        flag_contaminated(
            documents(spark, []), items(spark, [(1, generate_text(20, 0))])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "changes", [{"substitutions": 4}, {"min_words": 5}, {"masks": ("01",)}]
)
def test_rejects_masks_that_could_miss_an_overlap(changes):
    with pytest.raises(ValueError):
        OverlapRule(**changes)
