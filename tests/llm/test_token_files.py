import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Regex, pre_tokenizers

from tallyworks.llm import queries, tokenizing
from tallyworks.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tallyworks.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tallyworks.llm.tokenizing import SharedTokenizer, WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    load_reference_tokenizer,
    reference_token_bytes,
    generate_text,
    read_stored_tuples,
)
from tests.support import collect_tuples

# Synthetic fragments that could tokenize differently next to a split boundary.
FRAGMENTS = [*"aBé1 \n\t\r.,'_|<\u00a0\u0085\u2003\u3000\u0301\u0338\x1c\x00Σİ日🙂"]
FRAGMENTS += ["'s", "'ll", "  ", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [reference_token_bytes(tokenizer, text, 7) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 5000)
    tokenizer = load_reference_tokenizer(name)
    encoder = WordEncoder(tokenizer.to_str(), 7)

    @given(st.lists(EDGE_CASE_TEXTS | st.text(), max_size=6))
    @settings(max_examples=500, deadline=None, database=None)
    def check_encoding(texts):
        assert_matches_reference_tokenizer(encoder, tokenizer, texts)

    check_encoding()


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    line_splitter = pre_tokenizers.Split(Regex("\n"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [line_splitter, pre_tokenizers.ByteLevel(True)]
    )
    assert_matches_reference_tokenizer(
        WordEncoder(tokenizer.to_str(), 7), tokenizer, ["a, b.\nc"]
    )


@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None, database=None)
def test_length_limited_code_is_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.tolist() in decodable.tolist()
    assert lengths @ counts == (decodable @ counts).min()


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 24) @ counts == cost


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize(("symbols", "max_bits"), [(1, 1), (2, 1), (40, 6), (40, 24)])
def test_block_ranges_decode_independently(symbols, max_bits):
    tokens = np.arange(symbols) * 3000
    code = CanonicalHuffmanCode(
        tokens, compute_code_lengths(2 ** np.arange(symbols), max_bits)
    )
    ids = np.random.default_rng(0).choice(tokens, 1003)
    payload, checkpoints = code.encode(ids, 10)
    assert code.decode(payload, checkpoints, 10, 1003).tolist() == ids.tolist()
    assert (
        code.decode(payload, checkpoints[37:41], 10, 30).tolist()
        == ids[370:400].tolist()
    )


def test_codes_are_ordered_by_length_and_id_and_corruption_is_detected():
    code = CanonicalHuffmanCode(np.array([9, 4, 7, 2]), np.array([1, 3, 2, 3]))
    payload, checkpoints = code.encode(np.array([9, 7, 2, 4]), 2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0000000, 0, 0]),
        [0, 3, 9],
    )
    with pytest.raises(ValueError, match="checkpoint"):
        code.decode(bytes(4), checkpoints, 2, 4)


def test_token_files_query_reads_back_all_documents_in_order(spark, warehouse):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    docs = sorted(read_stored_tuples(warehouse, "documents", "doc_id", "text"))
    encoded = [reference_token_bytes(tokenizer, text, 2) for _, text in docs]
    token_counts = [len(ids) // 4 for ids in encoded]
    expected = zip(
        dict(docs),
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded),
    )
    assert sorted(collect_tuples(queries.token_files(spark, warehouse))) == list(
        expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, at_scale, tmp_path, end_id):
    rows = EDGE_CASE_DOCS + [(8, "a copy")] * 100
    output_dir = str(tmp_path / "ids")
    shared_tokenizer = SharedTokenizer(spark, "word_bpe_49k.json", end_id)
    write_token_files(
        documents(spark, rows),
        shared_tokenizer,
        output_dir,
        block_tokens=16,
        segment_tokens=50,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected = [
        (doc_id, reference_token_bytes(tokenizer, text, end_id))
        for doc_id, text in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        n for n, _ in rows if n is not None
    )
    end_offsets = list(accumulate(row.n_tokens for row in actual))
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]
    assert (
        pq.read_table(f"{output_dir}/segments")["payload"].nbytes
        < 1.5 * end_offsets[-1]
    )


def test_reads_arbitrary_token_ranges_from_checkpoints(spark, at_scale, tmp_path):
    rows = [(n, generate_text(n % 9, n)) for n in range(60)]
    output_dir = str(tmp_path)
    shared_tokenizer = SharedTokenizer(spark, "word_bpe_49k.json", 2)
    write_token_files(
        documents(spark, rows),
        shared_tokenizer,
        output_dir,
        block_tokens=4,
        segment_tokens=30,
    )
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    stream = b"".join(reference_token_bytes(tokenizer, text, 2) for _, text in rows)
    total_tokens = len(stream) // 4
    for start, end in [
        (-5, 3),
        (101, 102),
        (37, 411),
        (total_tokens - 3, 2**40),
        (9, 9),
        (total_tokens, 2**40),
    ]:
        actual = sorted(read_token_range(spark, output_dir, start, end).collect())
        assert (
            b"".join(row.ids for row in actual) == stream[max(start, 0) * 4 : end * 4]
        )
        assert all(
            row.ids == stream[row.start * 4 :][: row.n_tokens * 4] for row in actual
        )


def test_empty_input_writes_empty_dataset_and_overwrite_fails(spark, tmp_path):
    shared_tokenizer = SharedTokenizer(spark, "word_bpe_49k.json", 2)
    write_token_files(documents(spark, []), shared_tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert read_token_range(spark, str(tmp_path), 0, 10).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), shared_tokenizer, str(tmp_path))
