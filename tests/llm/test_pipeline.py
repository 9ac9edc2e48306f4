import corpus_pipeline
from spendlake.llm.queries import read_table
from spendlake.runtime.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support.compare import sorted_rows

CLEAN_DOCUMENTS = [
    (i, prose(i, 200, lang), lang, lang)
    for i, lang in enumerate(["en", "de", "fr"] * 15)
]


def collect_doc_ids(docs_df):
    return {doc_id for (doc_id,) in sorted_rows(docs_df, "doc_id")}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    # Synthetic low-quality texts, duplicates and a leaked benchmark item.
    injected_rows = [
        (100, prose(100).replace(" ", "### "), "en", "en"),
        (101, None, None, None),
        (102, CLEAN_DOCUMENTS[0][1], "en", "en"),
        (103, CLEAN_DOCUMENTS[1][1] + " noch", "de", "de"),
        (104, f"{prose(104)} {prose(500, 20)}", "en", "en"),
        CLEAN_DOCUMENTS[2],
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=CLEAN_DOCUMENTS + injected_rows,
        benchmark=[(1, prose(500, 20))],
    )
    docs_df = with_extra_columns(
        read_table(spark, corpus_dir, "documents"), "kept", "score", "n_words", "row"
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes and set(
            sorted_rows(filtered_df)
        ) <= set(sorted_rows(docs_df))
        dropped_ids.append(collect_doc_ids(docs_df) - collect_doc_ids(filtered_df))
        docs_df = filtered_df
    assert dropped_ids == [
        {100, 101},
        set(),
        {102, 103},
        {104},
    ] and docs_df.count() == len(CLEAN_DOCUMENTS)


def test_language_stage_drops_texts_without_letters_when_labels_exist(spark):
    labelled_df = make_df(
        spark,
        "documents",
        [*CLEAN_DOCUMENTS, (100, "12 34 " * 50, "en"), (101, None, "de")],
    )
    assert collect_doc_ids(
        corpus_pipeline.drop_unknown_languages(spark, labelled_df, "")
    ) == set(range(45))
    assert collect_doc_ids(
        corpus_pipeline.drop_unknown_languages(
            spark, make_documents_df(spark, ["a"]), ""
        )
    ) == {0}


def test_edge_case_corpus_produces_mix_of_valid_documents(spark, odd_corpus):
    mix_df = corpus_pipeline.run(spark, odd_corpus)
    assert mix_df.columns[-4:] == ["size", "epoch", "shard", "position"]
    assert {-5} < collect_doc_ids(mix_df) <= {-5, *range(100, 124)}


def test_empty_corpus_produces_empty_mix(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
