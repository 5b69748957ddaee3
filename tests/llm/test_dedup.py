"""Tests for line deduplication, near-duplicate detection and decontamination against brute-force references."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from heliomark.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    queries,
    shingle_weights,
)
from heliomark.llm.components import connected_components
from heliomark.operators import skew
from tests.checks import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_dataframe,
    add_typos,
)


def count_shingles(words):
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        new_root, old_root = sorted([roots[src], roots[dst]])
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return roots


def test_line_dedup_keeps_line_only_in_first_document(spark, configure):
    configure(skew.ROWS_PER_SALT_SETTING, 2)
    cases = [
        (None, "all rights kept\nonly without id", "only without id"),
        (1, "All rights kept\nshort one\nall rights kept\nÉcole du soir", None),
        (
            2,
            " \tALL RIGHTS KEPT\r\nshort one\nécole du soir\n",
            "short one\nécole du soir\n",
        ),
        *[(3, "all rights kept", "")] * 2,
        (3, "another text\nall rights kept", "another text"),
        (4, None, None),
        (5, "", None),
        (6, " all rights kept\n" + "a long line\n" * 20_000, None),
        (7, "a long line\nx\n" * 20_000, "x\n" * 20_000),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    deduped_df = line_dedup.deduplicate_document_lines(docs_df)
    expected = Counter(
        (doc_id, text if deduped_text is None else deduped_text)
        for doc_id, text, deduped_text in cases
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert (
        Counter(
            collect_sorted_rows(
                deduped_df.filter("n_chars <=> length(text) AND lines = 'kept'"),
                "doc_id",
                "text",
            )
        )
        == expected
    )
    assert line_dedup.deduplicate_document_lines(make_documents_df(spark, [])).isEmpty()


def test_line_dedup_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).to_arrow_table()
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize("n_keys", [2, 40, 3000])
def test_sample_collision_rate_approximates_weighted_jaccard(n_keys):
    rng = np.random.default_rng(n_keys)
    sampler = near_duplicates.WeightedSampler(250)
    errors = []
    for _ in range(12):
        keys, (weights_a, weights_b) = rng.integers(1 << 62, size=n_keys), rng.uniform(
            0.5, 6, (2, n_keys)
        )
        collision_rate = np.mean(
            sampler.sample(keys, weights_a)
            == sampler.sample(keys[::-1].copy(), weights_b[::-1])
        )
        errors.append(
            collision_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.03


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (50, 50),
        (199, 100),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a long, b long")),
        "node",
        "root",
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_duplicate_classes_match_connected_components_of_similar_pairs(
    spark, configure, monkeypatch
):
    configure(skew.ROWS_PER_SALT_SETTING, 20)
    monkeypatch.setattr(shingle_weights, "MAX_HOT_SHINGLES", 300)
    monkeypatch.setattr(near_duplicates, "WEIGHT_PER_BLOCK", 700)
    source_words = generate_text("sliding", 400).split()
    texts = [
        *(add_typos(generate_text("popular", 200), n, n % 7) for n in range(60)),
        *(
            " ".join(source_words[offset : offset + 200])
            for offset in [*range(0, 100, 14), 150, 160]
        ),
        *(
            f"{generate_text('template', 100)} {generate_text(n, 15)}"
            for n in range(15)
        ),
        *[
            "Two words",
            " two\nWORDS",
            "two others",
            "ha " * 50,
            "ha " * 55,
            "ha " * 200,
        ],
    ]
    random.Random(2).shuffle(texts)
    all_rows = [*enumerate(texts, start=-5), *make_edge_case_rows()]
    shingle_counts = {
        doc_id: count_shingles((text or "").lower().split())
        for doc_id, text in all_rows
        if doc_id is not None
    }
    doc_freqs = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )
    vectors = {
        doc_id: Counter(
            {
                shingle: n * (2 - math.log(doc_freqs[shingle], len(shingle_counts)))
                for shingle, n in shingles.items()
            }
        )
        for doc_id, shingles in shingle_counts.items()
        if len(shingles) < 1000
    }
    edges = [
        pair
        for pair in combinations(vectors, 2)
        if jaccard_similarity(*map(vectors.get, pair)) >= 0.8
    ]
    expected = find_connected_components(shingle_counts, edges)

    docs_df = make_documents_df(spark, all_rows)
    classes_df = near_duplicates.find_duplicate_classes(docs_df).cache()
    assert collect_sorted_rows(classes_df, "doc_id", "class_id") == sorted(
        expected.items()
    )
    deduped_df = near_duplicates.drop_duplicates(docs_df, classes_df)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df, "doc_id")) == (
        docs_df.columns,
        [None, *sorted(set(expected.values()))],
    )

    # With a single bucket, most documents are dissimilar to the pivot but must still be matched to each other.
    monkeypatch.setattr(
        near_duplicates,
        "_buckets",
        lambda vectors_df, *_: vectors_df.selectExpr("*", "0L AS bucket"),
    )
    assert collect_sorted_rows(
        near_duplicates.find_duplicate_classes(docs_df), "doc_id", "class_id"
    ) == sorted(expected.items())


def test_hamming_index_finds_all_matches_within_radius():
    rng = np.random.default_rng(0)
    indexed_hashes = rng.integers(1 << 64, size=300, dtype=np.uint64)
    query_hashes = indexed_hashes ^ np.array(
        [
            sum(1 << int(bit) for bit in rng.permutation(64)[: n % 25])
            for n in range(300)
        ],
        "u8",
    )
    distances = np.bitwise_count(query_hashes[:, None] ^ indexed_hashes)
    for radius in (0, 7, 19):
        expected = [
            (row, column, distances[row, column])
            for row, column in np.argwhere(distances <= radius)
        ]
        assert (
            list(
                decontamination.HammingIndex(indexed_hashes, radius).within_radius(
                    query_hashes
                )
            )
            == expected
        )


def test_find_leaks_matches_brute_force_sliding_window(spark):
    items = [
        *((n, generate_text(f"item {n}", 10 + 9 * n)) for n in range(8)),
        (8, "la " * 30),
        (9, "Just three words"),
    ]
    texts = [
        *(
            f"{generate_text(n, n % 4 * 9)} {add_typos(items[n % 8][1], n, n // 8)} {generate_text(-n, n % 3 * 9)}"
            for n in range(32)
        ),
        items[5][1].upper().replace(" ", ",\n") + " " + items[1][1],
        *[
            " ".join(items[7][1].split()[3:-3]),
            "la " * 90,
            "just three words!",
            "say just three words to me",
        ],
        *[" ".join(items[4][1].split()[:23]), " ".join(items[4][1].split()[23:])],
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"[a-z0-9]+", raw_text.lower())
                for raw_text in (text, item_text)
            )
            window_size = max(len(item_words), 5)
            windows = (
                doc_words[start : start + window_size]
                for start in range(max(len(doc_words) - window_size, 0) + 1)
            )
            if (
                max_similarity := max(
                    jaccard_similarity(
                        count_shingles(window), count_shingles(item_words)
                    )
                    for window in windows
                )
            ) >= 0.8:
                expected[doc_id, item_id] = max_similarity
    assert 0.8 <= min(expected.values()) < 0.85

    docs_df = make_documents_df(
        spark,
        [
            *enumerate(texts),
            *make_edge_case_rows(),
            (500, f"{generate_text(0, 200_000)} {items[0][1]}"),
        ],
    )
    benchmark_df = make_dataframe(
        spark, [*items, items[0], (20, None), (21, "?")], "item_id long, text string"
    )
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark_df, part_bytes=1000
    ).cache()
    actual = collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity")
    assert actual == sorted(
        (*pair, similarity) for pair, similarity in (expected | {(500, 0): 1.0}).items()
    )
    assert collect_sorted_rows(
        leaks_df.filter("doc_id = 500"), "first_word", "n_words"
    ) == [(200_000, 10)]
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs_df.columns,
        docs_df.count() - len({row[0] for row in actual}),
    )
    assert decontamination.find_leaks(docs_df, benchmark_df.limit(0)).isEmpty()
