"""Tests for the toxicity, quality and language classifiers: held-out accuracy and edge case handling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliomark.llm import language, quality, queries, toxicity
from tests.checks import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_dataframe,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_toxic_text(seed):
    """Generate text containing a few inflections of a synthetic toxic word."""
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), "grum" + rng.choice(["a", "ix", "ok", "et"]))
    return " ".join(words)


def test_toxicity_model_generalizes_and_scores_edge_cases(spark):
    examples = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
        for n in range(300)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *examples,
            *make_edge_case_rows(),
            (400, generate_text(1, 40) + " GRUMUL grumul grumy"),
        ],
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
        (9000, 0),
    ]
    model = toxicity.train(
        docs_df, make_dataframe(spark, labels, LABELS_SCHEMA), examples_per_label=100
    )
    scores = collect_sorted_rows(
        docs_df.select("doc_id", model.score().alias("p")), "doc_id", "p"
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        *range(0, 300, 4),
        400,
    ]
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        len(scores) - 76,
    )


def test_batched_ngram_counts_match_per_text_counts():
    texts = ["", "ab", "Abab\nabab é", "x"]
    text_indices, _, counts, _ = toxicity._count_ngrams(pa.array(texts))
    for text_index, text in enumerate(texts):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngrams = [
            padded[start : start + n]
            for n in toxicity.NGRAM_LENGTHS
            for start in range(len(padded) - n + 1)
        ]
        assert sorted(counts[text_indices == text_index]) == sorted(
            map(ngrams.count, set(ngrams))
        )


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_toxicity_score_is_constant_without_both_classes(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = toxicity.train(docs_df, make_dataframe(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(docs_df.select(model.score().alias("p")), "p") == [
        score,
        score,
    ]
    assert toxicity.drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_quality_ranker_learns_from_pairs_and_thresholds_at_quantile(spark):
    def make_text(n):
        words = generate_text(n, 20 + n).split()
        return " ".join(
            words
            if n % 4
            else (
                [words[0]] * 9 + words[:3]
                if n % 8
                else [f"{w.upper()}!!" for w in words]
            )
        )

    features_df = quality.text_features(
        make_documents_df(spark, [(n, make_text(n)) for n in range(200)])
    ).cache()
    pairs = [
        *((n + offset, n) for n in range(0, 100, 4) for offset in (1, 2, 3)),
        (None, 0),
        (1, 777),
    ]
    ranker = quality.fit_ranker(
        features_df, make_dataframe(spark, pairs, "winner long, loser long")
    )
    ranking = quality.Ranking(ranker.strengths(features_df))
    assert collect_sorted_rows(
        ranking.scores(0.25).filter("score < 0.5"), "doc_id"
    ) == list(range(0, 200, 4))
    assert (
        ranking.best_quantile(
            make_dataframe(
                spark, [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
            )
        )
        == 0.25
    )

    edge_case_ranking = quality.Ranking(
        ranker.strengths(
            quality.text_features(
                make_documents_df(spark, make_edge_case_rows())
            ).cache()
        )
    )
    scores = collect_sorted_rows(edge_case_ranking.scores(0), "score")
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0.5 <= min(scores) <= max(scores) <= 1
    )


def test_quality_threshold_preserves_ties_and_keeps_all_rows_without_labels(spark):
    ranking = quality.Ranking(
        make_dataframe(
            spark, enumerate([-1.0, 2.0, 2.0, 5.0]), "doc_id long, strength double"
        )
    )
    assert [
        ranking.scores(quantile).filter("score < 0.5").count()
        for quantile in (0.2, 0.5, 0.75, 1)
    ] == [0, 1, 3, 4]
    empty_labels_df = make_dataframe(spark, [], LABELS_SCHEMA)
    for texts in ([], ["a", None]):
        features_df = quality.text_features(make_documents_df(spark, enumerate(texts)))
        ranker = quality.fit_ranker(
            features_df, quality.preference_pairs(features_df, empty_labels_df)
        )
        ranking = quality.Ranking(ranker.strengths(features_df))
        assert ranking.scores(ranking.best_quantile(empty_labels_df)).filter(
            "score >= 0.5"
        ).count() == len(texts)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    sample=st.text("abc", max_size=200),
    text=st.text("abcd", max_size=language.SEGMENT_BYTES),
)
def test_suffix_automaton_matches_naive_substring_search(sample, text):
    n_phrases, phrase = 0, ""
    for character in text:
        n_phrases += not phrase
        phrase = phrase + character if phrase + character in sample else ""
    cross_entropies = language._cross_entropies(
        pa.array(["ab", text]), [language.SuffixAutomaton.of(sample.encode())]
    )
    assert cross_entropies[0, 1] == pytest.approx(
        n_phrases * np.log2(len(sample) + 256)
    )


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    syllables = {
        "aa": ["ka", "lo", "mi", "ren"],
        "bb": ["ak", "ol", "im", "ner"],
        "cc": ["жа", "ло", "漢"],
    }
    expected_langs = [sorted(syllables)[n % 3] for n in range(90)]
    examples = [
        (n, generate_text(n, 25, syllables[lang]), lang if n < 30 else None)
        for n, lang in enumerate(expected_langs)
    ]
    docs_df = make_documents_df(
        spark, [*examples, *make_edge_case_rows(), (100, None, "dd")]
    )
    predictions_df = (
        docs_df.select("doc_id", language.train(docs_df).identify().alias("guess"))
        .select("doc_id", "guess.*")
        .cache()
    )
    assert [
        lang
        for _, lang in collect_sorted_rows(
            predictions_df.filter("doc_id < 90"), "doc_id", "lang"
        )
    ] == expected_langs
    assert collect_sorted_rows(
        predictions_df.filter("lang = 'und' AND score = 0"), "doc_id"
    ) == [100, 9000, 9001, 9002, 9003]
    assert (
        predictions_df.filter(
            "lang IN ('aa', 'bb', 'cc') AND score BETWEEN 0.33 AND 1"
        ).count()
        == docs_df.count() - 5
    )

    untrained_model = language.train(make_documents_df(spark, []))
    assert tuple(docs_df.limit(1).select(untrained_model.identify()).first()[0]) == (
        "und",
        0.0,
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "accuracy"),
    [
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_dir, query, truth, is_right, accuracy
):
    held_out_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sample_dir, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy
