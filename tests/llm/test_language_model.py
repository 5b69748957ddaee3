"""Tests for the Bloom filter n-gram model against a reference implementation that uses exact counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliomark.llm import bloom, language_model, parcels
from heliomark.llm.language_model import NgramModel
from tests.checks import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

END_TOKEN = " "


def tokenize(text):
    return [
        *re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode()),
        END_TOKEN,
    ]


def extract_trigrams(text):
    padded = [END_TOKEN, END_TOKEN, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:], strict=False))


def compute_reference_score(text, counts, denominator):
    def get_quantized_count(ngram):
        count = counts[END_TOKEN,] if ngram == (END_TOKEN, END_TOKEN) else counts[ngram]
        return 1.5 * 2 ** (count.bit_length() - 1) - 0.5 if count > 0 else 0

    log_probability = 0
    for trigram in extract_trigrams(text):
        probability = (get_quantized_count(trigram[2:]) + 0.1) / denominator
        for ngram in (trigram[1:], trigram):
            if get_quantized_count(ngram[:-1]):
                probability = 0.8 * probability + 0.2 * get_quantized_count(
                    ngram
                ) / get_quantized_count(ngram[:-1])
        log_probability += math.log10(probability)
    return log_probability


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(0)
    keys = rng.integers(1 << 64, size=50_000, dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.5, 50_000), 1 << 45) - 1
    shard = bloom.build_shard(keys, counts)
    errors = bloom.lookup_levels(keys, shard, np.array([0, len(shard)])) - [
        int(count).bit_length() for count in counts
    ]
    assert errors.min() == 0 and np.mean(errors > 0) < 0.007


@pytest.mark.parametrize("fan_out", [3, 100])
def test_single_and_multi_hop_shuffles_route_values_to_destination(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    values = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, size=1000)
    route = parcels.ShuffleRoute(20, 1)
    batches = [route.pack(chunk % 20, [chunk]) for chunk in np.split(values, 4)]
    assert max(map(len, batches)) <= fan_out
    shuffled_df = parcels.shuffle_parcels(
        route, spark.createDataFrame(pa.Table.from_batches(batches))
    ).applyInArrow(
        lambda group: pa.table(
            {
                "destination": group["destination"][:1],
                "values": route.unpack(group).tolist(),
            }
        ),
        "destination int, values array<long>",
    )
    actual = {
        destination: sorted(received_values)
        for destination, received_values in shuffled_df.collect()
    }
    assert actual == {
        destination: sorted(values[values % 20 == destination])
        for destination in range(20)
    }


def test_broadcast_and_shuffle_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 1 << 20)
    monkeypatch.setattr(language_model, "WORD_CHUNK_BYTES", 1 << 18)
    monkeypatch.setattr(language_model, "BLOCKS_PER_LANE", 4)
    rng = random.Random(0)
    phrases = [generate_text(n, 6).title() for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(61)]
    train_rows = [*enumerate(texts[:60]), *make_edge_case_rows()]
    held_out_rows = [
        (60, texts[60]),
        (61, " ".join(rng.sample(texts[60].split(), 60))),
        (62, "unheard of words"),
    ]
    counts = Counter(
        trigram[start:]
        for _, text in train_rows
        for trigram in extract_trigrams(text)
        for start in range(3)
    )
    unigram_counts = {
        ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
    }
    denominator = sum(unigram_counts.values()) + 0.1 * (len(unigram_counts) + 1)

    model = NgramModel(make_documents_df(spark, train_rows))
    docs_df = make_documents_df(spark, train_rows + held_out_rows)
    scored_df = model.score(docs_df).cache()
    assert (model.n_tokens, scored_df.count()) == (
        sum(unigram_counts.values()),
        len(train_rows + held_out_rows),
    )
    for row in scored_df.collect():
        tokens = tokenize(text := dict(train_rows + held_out_rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in unigram_counts for token in tokens),
        )
        unigram_scores = (
            math.log10((unigram_counts.get(token, 0) + 0.1) / denominator)
            for token in tokens
        )
        assert row.base_score == pytest.approx(sum(unigram_scores))
        assert row.score < 0
        if len(tokens) > 1:
            assert row.score == pytest.approx(
                compute_reference_score(text, counts, denominator), rel=0.04
            )
    (_, original_score), (_, permuted_score) = collect_sorted_rows(
        scored_df.filter("doc_id IN (60, 61)"), "doc_id", "score"
    )
    assert original_score > permuted_score + 60
    assert_same_rows(
        model.score(docs_df, broadcast_bytes=0, frequent_words=20), scored_df
    )


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}], ids=["broadcast", "shuffled"]
)
def test_singleton_ngrams_contribute_to_unseen_text_score(spark, limits):
    words = [f"word{n}" for n in range(200)]
    train_text = " ".join(words)
    excerpt = " ".join(words[50:150])
    counts = Counter(
        trigram[start:]
        for trigram in extract_trigrams(train_text)
        for start in range(3)
    )
    row = (
        NgramModel(make_documents_df(spark, [(1, train_text)]))
        .score(make_documents_df(spark, [(2, excerpt)]), **limits)
        .first()
    )
    assert row.score == pytest.approx(
        compute_reference_score(excerpt, counts, 201 + 0.1 * 202), rel=0.04
    )
    assert row.score > row.base_score + row.n_tokens


def test_multi_hop_shuffle_with_split_probes_matches_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 1 << 16)
    monkeypatch.setattr(language_model, "WORD_CHUNK_BYTES", 1 << 12)
    monkeypatch.setattr(language_model, "BLOCKS_PER_LANE", 4)
    monkeypatch.setattr(language_model, "PROBE_SHARES", 2)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    docs_df = make_documents_df(spark, [(n, generate_text(n, 100)) for n in range(60)])
    model = NgramModel(docs_df.filter("doc_id < 50"))
    assert_same_rows(model.score(docs_df, broadcast_bytes=0), model.score(docs_df))


def test_handles_empty_training_and_scoring_input(spark):
    model = NgramModel(make_documents_df(spark, []))
    assert tuple(model.score(make_documents_df(spark, [(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_lookups_during_training_match_separate_scoring_pass(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 1 << 14)
    monkeypatch.setattr(language_model, "WORD_CHUNK_BYTES", 1 << 13)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rows = [(n, generate_text(n, 100)) for n in range(60)]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            rows[55],
            (None, "no id"),
            (3, None),
            (70, "unheard of words"),
        ],
    )
    is_held_out = F.col("doc_id") >= 50
    reference_model = NgramModel(
        docs_df.filter(~is_held_out | F.col("doc_id").isNull())
    )
    expected_df = reference_model.score(docs_df)

    monkeypatch.delattr(NgramModel, "_read_with_broadcast")
    monkeypatch.delattr(NgramModel, "_read_with_shuffle")
    model = NgramModel(docs_df, held_out=is_held_out)
    assert collect_sorted_rows(model.shards, "shard", "bits") == collect_sorted_rows(
        reference_model.shards, "shard", "bits"
    )
    assert_same_rows(model.score(docs_df), expected_df)
    empty_df = make_documents_df(spark, [])
    assert NgramModel(empty_df, held_out=is_held_out).score(empty_df).isEmpty()
