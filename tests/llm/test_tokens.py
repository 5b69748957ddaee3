"""Test token counting and packing against the `tokenizers` library applied to full texts."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heliomark.llm import packing, token_counts, tokenizer
from heliomark.llm.packing_plan import plan_sequences
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_dataframe,
)

WHITESPACE_CHARS = [" ", " ", "\n", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}", "\x1c"]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    "a",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "🙂",
    "<|",
    "|>",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

EDITS_SCHEMA = "doc_id long, edit_no int, start long, n_deleted long, inserted string"


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.WordEncoder(*tokenizer.read_vocabulary())


@thorough_settings
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
def test_word_encoding_matches_full_text_encoding(encode, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts)).ids()
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode(text) for text in texts
    ]


@pytest.mark.parametrize("length", [256, 257, 258, 259, 514, 1_100_000])
def test_encodes_long_whitespace_runs(encode, encoder, length):
    text = "a" + "\n" * length + "b"
    assert encoder.encode(pa.array([text])).ids()[0].tolist() == encode(text)


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer.read_vocabulary(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@thorough_settings
@given(
    edge_case_texts,
    st.lists(
        st.tuples(st.integers(0, 900), st.integers(0, 300), edge_case_texts), max_size=8
    ),
)
def test_segment_tree_token_count_is_exact_after_each_edit(
    encode, encoder, text, edits
):
    text = f"{text} ab" * 12 if text else text
    (leaves,) = token_counts._compute_leaves(encoder, pa.array([text]))
    buffer = token_counts._EditBuffer(text, token_counts.SegmentTree.over(leaves), [])
    for start, n_deleted, inserted in edits:
        text = text[:start] + inserted * 9 + text[start + n_deleted :]
        buffer.edits = [
            {"start": start, "n_deleted": n_deleted, "inserted": inserted * 9}
        ]
        token_counts._apply_batched_edits(encoder, [buffer])
        assert (buffer.text, buffer.tree.n_tokens) == (text, len(encode(text)))


def test_repeated_appends_have_bounded_encoding_cost(encoder):
    buffer = token_counts._EditBuffer(
        "", token_counts.SegmentTree.over(np.empty((0, 2))), []
    )
    buffer.edits = [{"start": None, "n_deleted": 0, "inserted": " word"}] * 1000
    token_counts._apply_batched_edits(encoder, [buffer])
    assert buffer.tree.n_tokens == 1000 and buffer.n_encoded < 1000 * 200


def test_index_applies_successive_edit_batches_incrementally(spark, encode):
    texts = {doc_id: text or "" for doc_id, text in make_edge_case_rows()}
    first_batch = [
        (9006, 2, 0, 1, "B"),
        *[(9006, 1, -4, None, "a ")] * 2,
        (9000, None, None, 5, "new"),
        (777, 1, 0, 1, "x"),
    ]
    index, empty_index = (
        token_counts.build_index(make_documents_df(spark, rows))
        for rows in (make_edge_case_rows(), [])
    )
    edited_index = token_counts.apply_edits(
        index, make_dataframe(spark, first_batch, EDITS_SCHEMA)
    )
    second_batch = [
        (9006, 1, 700_000, 300, None),
        (9100, 1, 0, 10**6, ""),
        (None, 1, 0, 9, ""),
    ]
    actual = token_counts.apply_edits(
        edited_index, make_dataframe(spark, second_batch, EDITS_SCHEMA)
    ).collect()

    long_text = "B " + texts[9006]
    texts |= {9000: "new", 9006: long_text[:700_000] + long_text[700_300:], 9100: ""}
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert (row.text, row.n_tokens) == (texts[row.doc_id], len(encode(row.text)))
        assert row.n_chars_encoded < 400
    assert token_counts.apply_edits(
        empty_index, make_dataframe(spark, first_batch, EDITS_SCHEMA)
    ).isEmpty()


@settings(thorough_settings, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 60),
)
def test_plan_places_each_piece_once_within_capacity(counts, n_groups):
    placed_counts = Counter()
    for run in plan_sequences(counts, 100, n_groups, 0.1):
        assert (
            run.count > 0
            and 0
            <= run.room
            == 100 - sum(length * n for length, n in run.contents)
            < 100
        )
        for length, n in run.contents:
            placed_counts[length] += n * run.count
    assert placed_counts == counts


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    n_sequences = [
        sum(run.count for run in plan_sequences(counts, 100, 50, small_fraction))
        for small_fraction in (0.1, 1)
    ]
    assert n_sequences == [900, 1100]


def test_packing_round_trips_every_document(spark, encode):
    rng = random.Random(0)
    all_rows = [
        *((n, generate_text(n, rng.randint(1, 900))) for n in range(300)),
        (300, " a" * 2047),
        (301, " a" * 2048),
    ]
    all_rows += make_edge_case_rows()
    placed_df = packing.place_pieces(
        packing.split_into_pieces(make_documents_df(spark, all_rows))
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(placed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in placed_df.drop("ids").collect()
    )
    expected = Counter()
    for doc_id, text in all_rows:
        ids = [*encode(text), 0]
        for piece, end in enumerate(range(len(ids), 0, -2048)[::-1]):
            expected[
                doc_id, piece, max(end - 2048, 0), tuple(ids[max(end - 2048, 0) : end])
            ] += 1
    assert actual == expected
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) <= 2048 and sum(lengths) == sum(
        len(piece[3]) for piece in expected.elements()
    )
    assert len(lengths) <= 1.01 * sum(lengths) / 2048 + 1
