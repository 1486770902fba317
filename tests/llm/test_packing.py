import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.packing import pack_sequences
from tallyworks.llm.packing_plan import (
    iter_integer_partitions,
    non_negative_least_squares,
    plan_sequences,
)
from tallyworks.llm.tokenizing import SharedTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    load_reference_tokenizer,
    reference_token_bytes,
    read_stored_tuples,
)


def validate_packed_sequences(chunks, max_length):
    """Assert that sequences have no gaps or overflow, and return the token count of each."""
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= max_length
    )
    return token_counts


def test_iter_integer_partitions_yields_each_partition_once():
    candidates = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(range(20, 0, -1), n)
    )
    assert sorted(iter_integer_partitions(20, 3)) == sorted(
        sizes for sizes in candidates if sum(sizes) == 20
    )


@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 40))
@settings(deadline=None, database=None)
def test_nnls_solution_satisfies_kkt_conditions(seed, num_rows, num_columns):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (num_rows, num_columns)).astype(float)
    target = rng.integers(0, 99, num_rows).astype(float)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all() and (negative_gradient < 1e-5).all()
    assert np.allclose(negative_gradient[solution > 0], 0, atol=1e-5)


@given(st.data(), st.sampled_from([1, 7, 64, 100]))
@settings(deadline=None, database=None)
def test_plan_covers_histogram_exactly_at_any_corpus_size(data, max_length):
    counts = st.integers(1, 9) | st.integers(1, 10**11)
    histogram = data.draw(st.dictionaries(st.integers(1, max_length), counts))
    planned_counts = Counter()
    for pattern in plan_sequences(histogram, max_length, classes=16):
        assert pattern.sequences > 0
        assert (
            0
            <= pattern.room
            == max_length - sum(length * count for length, count in pattern.contents)
        )
        for length, count in pattern.contents:
            planned_counts[length] += count * pattern.sequences
    assert planned_counts == histogram


def test_nnls_finds_perfect_packing_that_greedy_algorithm_misses():
    patterns = plan_sequences({44: 1000, 28: 2000}, 100)
    assert [(pattern.sequences, pattern.room) for pattern in patterns] == [(1000, 0)]


def test_query_packs_every_token_once_with_little_padding(spark, warehouse):
    chunks = queries.sequence_packing(spark, warehouse).collect()
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, text in read_stored_tuples(warehouse, "documents", "doc_id", "text"):
        token_bytes = reference_token_bytes(tokenizer, text, 1)
        position = 0
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, chunk.doc_tokens) == (position, len(token_bytes) // 4)
            position += chunk.length
            assert chunk.ids_crc32 == zlib.crc32(
                token_bytes[4 * chunk.start : 4 * position]
            )
        assert 4 * position == len(token_bytes)
    token_counts = validate_packed_sequences(chunks, 2048)
    assert token_counts.total() > 0.99 * 2048 * len(token_counts)


def test_edge_case_documents_round_trip_through_padded_sequences(spark, at_scale):
    rows = EDGE_CASE_DOCS + [(8, "a copy")] * 300
    shared_tokenizer = SharedTokenizer(spark, "byte_bpe_50k.json", 1)
    packing = pack_sequences(documents(spark, rows), shared_tokenizer, window=96)
    token_counts = validate_packed_sequences(packing.layout.collect(), 96)

    actual = Counter()
    for sequence in packing.sequences(pad_id=50256).collect():
        ids, num_tokens = np.frombuffer(sequence.ids, "<u4"), token_counts.pop(
            sequence.sequence_id
        )
        assert sequence.n_tokens == num_tokens and (ids[num_tokens:] == 50256).all()
        assert len(ids) == (num_tokens if num_tokens.bit_count() == 1 else 96)
        chunks = np.split(ids, np.cumsum(sequence.lengths))
        actual.update(zip(sequence.doc_ids, map(np.ndarray.tobytes, chunks)))

    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_bytes(tokenizer, text, 1)
        expected.update(
            (doc_id, ids[start : start + 4 * 96])
            for start in range(0, len(ids), 4 * 96)
        )
    assert actual == expected and not token_counts


def test_empty_input_returns_no_sequences(spark):
    packing = pack_sequences(
        documents(spark, []), SharedTokenizer(spark, "byte_bpe_50k.json", 1)
    )
    assert packing.sequences().count() == 0
