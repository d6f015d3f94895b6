import pytest

import corpus_pipeline
from tallyloom.llm.corpus import materialize
from tallyloom.llm.token_files import TokenFiles
from tests.llm.support import (
    collect_multiset,
    documents,
    edit_words,
    random_text,
    with_edge_case_rows,
    write_corpus,
)

BENCHMARK_ITEM = random_text("item", 25)


def make_pipeline_corpus():
    clean_rows = [(i, random_text(i, 150), "aa", f"s{i % 5}") for i in range(10)]
    clean_rows += [
        (i, random_text(i, 150, "jqvwxz"), "bb", None) for i in range(10, 20)
    ]
    return [
        *clean_rows,
        clean_rows[5],
        (20, None, "aa"),
        (21, "12 34 56", "aa"),
        (22, clean_rows[0][1], None),
        (23, edit_words(clean_rows[1][1], 70), "aa"),
        (24, f"{random_text(24, 150)} {BENCHMARK_ITEM}", "aa"),
        (25, "Сегодня утром мы гуляли в парке и говорили о погоде.", None),
    ]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, make_pipeline_corpus(), [(1, BENCHMARK_ITEM)])
    docs, dropped_ids = documents(spark, make_pipeline_corpus()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes and collect_multiset(
            filtered_df
        ) <= collect_multiset(docs)
        dropped_ids[name] = sorted(
            row[0] for row in collect_multiset(docs) - collect_multiset(filtered_df)
        )
        docs = filtered_df
    assert dropped_ids == {
        "language_id": [20, 21, 25],
        "exact_dedup": [0, 5],
        "near_dedup": [23],
        "decontamination": [24],
    }
    spark.conf.unset(corpus_pipeline._BATCH_SETTING)
    original_conf = spark.conf.getAll
    assert set(collect_multiset(corpus_pipeline.run(spark, data_dir), "doc_id")) == set(
        collect_multiset(docs, "doc_id")
    )
    assert spark.conf.getAll == original_conf


def test_written_sequences_contain_tokens_of_retained_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rows = [(i, random_text(i, 90), "aa", f"s{i}") for i in range(9)]
    data_dir = write_corpus(
        tmp_path, [*rows, (9, BENCHMARK_ITEM)], [(1, BENCHMARK_ITEM)]
    )
    corpus_pipeline.write_sequences(spark, data_dir, f"{data_dir}/out")
    encoded_df = TokenFiles(spark, f"{data_dir}/out/tokens").documents()
    token_ids = {row.doc_id: row.ids for row in encoded_df.collect()}
    sequences = spark.read.parquet(f"{data_dir}/out/sequences").collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(9)
    )
    assert all(
        row.ids == b"".join(map(token_ids.get, row.doc_ids)) for row in sequences
    )


def test_near_duplicates_are_packed_into_separate_bins(spark):
    rows = [
        (i, f"{random_text('passage', 200)} {random_text(i, 3)}", "aa", None)
        for i in range(6)
    ]
    packed_df = corpus_pipeline.packing(spark, documents(spark, rows), "")
    assert len(collect_multiset(packed_df, "bin_id")) == 6


def test_language_id_keeps_all_rows_of_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert collect_multiset(
        corpus_pipeline.language_id(spark, docs, "")
    ) == collect_multiset(docs)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 12),
        ("exact_dedup", 13),
        ("near_dedup", 15),
        ("decontamination", 19),
        ("packing", 19),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_corpus(tmp_path, [], [(1, BENCHMARK_ITEM)])
    rows = with_edge_case_rows(
        [random_text(1, 30), random_text(2, 30), random_text(3, 200_000)]
    )
    result = stage(spark, documents(spark, [(*row, "aa") for row in rows]), data_dir)
    assert (
        result.filter("token_start = 0") if name == "packing" else result
    ).count() == rows_left
    assert stage(spark, documents(spark, []), data_dir).isEmpty()
