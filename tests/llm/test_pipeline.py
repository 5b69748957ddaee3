"""End-to-end pipeline tests on a corpus with one test case per stage. The toxic word is synthetic."""

import pytest

import corpus_pipeline
from tests.checks import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_dataframe,
    add_typos,
)


@pytest.fixture
def make_corpus(spark, tmp_path):
    def write_corpus(docs=(), labels=(), items=()):
        make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
        make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        make_dataframe(spark, items, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, make_corpus, output_dir):
    texts = {
        n: generate_text(n, 120) + (" grumix grumix" if n < 20 else "")
        for n in range(80)
    }
    texts |= {n: f"{texts[n]}\nPrinted by the same shop" for n in (0, 30, 31)}
    texts |= {
        80: add_typos(texts[40], 0, 1),
        81: f"{generate_text(81, 50)} {generate_text('item', 20)}",
    }
    labels = [(n, int(n < 20)) for n in range(3, 70)]
    corpus_dir = make_corpus(
        [*texts.items(), *make_edge_case_rows()],
        labels,
        [(1, generate_text("item", 20))],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, output_dir)

    *stage_dfs, _ = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in corpus_pipeline.STAGES
    )
    expected_ids = set(texts) | set(dict(make_edge_case_rows()))
    for stage_df, removed_ids in zip(
        stage_dfs, [range(20), [], [80, 9001, 9002], [81]], strict=True
    ):
        expected_ids -= set(removed_ids)
        assert (stage_df.dtypes, set(collect_sorted_rows(stage_df, "doc_id"))) == (
            make_documents_df(spark, []).dtypes,
            expected_ids,
        )
    assert collect_sorted_rows(
        stage_dfs[1].filter("text LIKE '%same shop'"), "doc_id"
    ) == [30]
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        None,
        *sorted(expected_ids - {None}),
    ]
    assert sorted(
        corpus_pipeline.run(spark, corpus_dir, output_dir).inputFiles()
    ) == sorted(packed_df.inputFiles())


def test_decontamination_drops_partial_leaks_left_by_line_dedup(spark, make_corpus):
    # Synthetic benchmark items are split into lines, some of which also appear in the first document.
    first, second, third, fourth = items = [
        generate_text(f"item {n}", 48).split() for n in range(4)
    ]
    boilerplate = generate_text("advert", 20).split()
    lines_by_doc = {
        0: [first[:8], second[:27], third[:24], boilerplate],
        1: [third[24:]],
        2: [first[:8], first[8:]],
        3: [second[:27], second[27:]],
        4: [third[:24], third[24:]],
        5: [fourth[:24], boilerplate, fourth[24:]],
    }
    rows = [
        (
            n,
            "\n".join(
                [generate_text(n, 60), *map(" ".join, lines), generate_text(n + 10, 60)]
            ),
        )
        for n, lines in lines_by_doc.items()
    ]
    corpus_dir = make_corpus(
        rows, items=zip([1, None, 3, 4], map(" ".join, items), strict=True)
    )
    deduped_df = corpus_pipeline.remove_recurring_lines(
        spark, make_documents_df(spark, rows), corpus_dir
    )
    assert collect_sorted_rows(
        corpus_pipeline.remove_contaminated(spark, deduped_df, corpus_dir), "doc_id"
    ) == [0, 1, 4]


def test_empty_corpus_produces_empty_output(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus()).isEmpty()
