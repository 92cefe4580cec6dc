import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventclass.llm.packing.linear_grouping import plan_packing
from eventclass.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from eventclass.llm.packing.tokenizing import encoder_for
from eventclass.llm.queries import packed_pieces
from eventclass.operators.relational import create_local_df
from eventclass.sources.tables import read_with_inferred_schema
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support.comparison import get_physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\x00aé'1.語😀",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(placements, capacity) -> int:
    """Assert that (sequence, offset, length) placements have no gaps or overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, groups, small_share) -> int:
    plan = plan_packing(histogram, capacity, groups, small_share)
    ranks = sorted(
        (entry.length, entry.first_rank + n)
        for entry in plan
        for n in range(entry.pieces)
    )
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = [
        (
            first_sequence + n // pieces_per_sequence,
            offset + n % pieces_per_sequence * length,
            length,
        )
        for length, _, num_pieces, pieces_per_sequence, first_sequence, offset in plan
        for n in range(num_pieces)
    ]
    return validate_and_count_sequences(placements, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        actual = encoder_for(tokenizer_path(name)).encode(
            pa.array(["skipped", *texts]).slice(1)
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected

    assert_encodings_match()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 60)),
    st.integers(1, 30),
    st.sampled_from([0, 0.1, 0.25, 1]),
)
def test_plan_assigns_each_piece_exactly_once(histogram, groups, small_share):
    count_planned_sequences(histogram, 64, groups, small_share)


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_planned_sequences(histogram, 1000, groups=5, small_share=1) == 1100
    assert count_planned_sequences(histogram, 1000, groups=5, small_share=0.2) == 900


def test_plan_size_does_not_grow_with_piece_count():
    histogram = {length: 10**9 // length for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048, 512, 0.25)) < 20_000


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(0)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        random_text(rng, 3000),
        *(random_text(rng, rng.randint(1, 4)) for _ in range(100)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "piece", "ids", "length"
    )
    packed = pack_pieces(tokenize_and_split(docs, capacity=64), capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    restored_ids = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored_ids.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_query_packs_efficiently_and_checksums_token_ids(spark, history_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = (
        read_with_inferred_schema(spark, history_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, history_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert validate_and_count_sequences(placements, 2048) <= math.ceil(
        1.01 * total_tokens / 2048
    )


def test_each_text_is_tokenized_once(spark):
    assert (
        get_physical_plan(
            tokenize_and_split(make_documents_df(spark, [(1, "a")]))
        ).count(") ArrowEvalPython")
        == 1
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pieces = tokenize_and_split(
        make_documents_df(spark, [(None, "a b c"), (1, "a b c")] * 50), capacity=8
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces, "rank", "split", "row", "offset"), capacity=8
    ).collect()
    assert Counter((row.doc_id, row.rank) for row in packed) == {
        (None, "own rank"): 50,
        (1, "own rank"): 50,
    }
    assert (
        validate_and_count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in packed], 8
        )
        == 50
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_and_split(make_documents_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(None,), (0,), (5,), (4096,)], "length long")
        )
