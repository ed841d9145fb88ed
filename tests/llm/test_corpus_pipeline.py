from __future__ import annotations

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_DOCS, create_corpus_df, random_text, table
from tests.support import collect_sorted_rows
from tillbook.sources.folders import materialize

FOOTER = "A made-up footer that several documents share."
QUESTION = random_text(9000, 30)


def write_tables(spark, data_dir, docs):
    docs_df = create_corpus_df(
        spark, docs, "lang", "n_lines", "row", "kept"
    ).withColumn("n_chars", length("text").cast("bigint"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, 1)], "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_removes_expected_content(spark, tmp_path):
    docs = [
        (1, f"{random_text(1001, 80)}\n{FOOTER}"),
        (2, f"{random_text(1002, 80)}\n{FOOTER.upper()}"),
        (3, f"{random_text(1001, 80)} nearly"),
        (4, f"{random_text(1004, 40)} {QUESTION}"),
        (5, "spam and eggs " * 40),
        *[(6, random_text(1006, 80))] * 2,
        (None, random_text(1007, 80)),
    ]
    docs_df = original_df = write_tables(spark, tmp_path, [*docs, *EDGE_CASE_DOCS])
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == original_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")][:-1]
        )
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 6, 6],
        [None, 1, 2, 3, 4, 6, 6],
        [None, 1, 2, 4, 6],
        [None, 1, 2, 6],
    ]
    texts = [
        random_text(1007, 80),
        docs[0][1],
        random_text(1002, 80),
        random_text(1006, 80),
        EDGE_CASE_DOCS[-1][1],
    ]
    assert [
        row[1:] for row in collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in texts]


def test_detects_benchmark_item_after_middle_line_is_deduplicated(spark, tmp_path):
    words = QUESTION.split()
    lines = "\n".join(" ".join(line) for line in (words[:9], words[9:27], words[27:]))
    contaminated_docs = [
        (n, f"{random_text(1000 + n, 60)} {lines} {random_text(2000 + n, 60)}")
        for n in (1, 2)
    ]
    write_tables(spark, tmp_path, [*contaminated_docs, (3, random_text(1003, 80))])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (3,)
    ]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, EDGE_CASE_DOCS)
    # Only the near-duplicate stage drops rows: the exact duplicate and the second variant of "One".
    assert [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES[1:]
    ] == [11, 9, 11, 11]


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_runs_end_to_end_on_sample_corpus(spark, small_shop):
    tokenised_df = corpus_pipeline.run(spark, small_shop)
    assert tokenised_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert (
        120
        < tokenised_df.where("size(ids) = n_tokens").select("doc_id").distinct().count()
        == tokenised_df.count()
        < 200
    )
