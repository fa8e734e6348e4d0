import random

import corpus_pipeline
from earshot.llm.tables import read_corpus_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_preserves_conflicting_columns,
    apply_random_edits,
    make_random_text,
    add_conflicting_columns,
    write_corpus,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts, passage = [
        make_random_text(rng, 300) for _ in range(60)
    ], make_random_text(rng, 40)
    dropped_by_stage = {
        "language_id": [None, "", "123 456"],
        "exact_dedup": [clean_texts[0], clean_texts[0], clean_texts[1]],
        "near_dedup": [
            apply_random_edits(rng, clean_texts[2], 3),
            apply_random_edits(rng, clean_texts[2], 4),
            clean_texts[3].upper(),
        ],
        "decontamination": [f"{make_random_text(rng, 200)} {passage}"],
    }
    clean_texts += [
        apply_random_edits(rng, clean_texts[4], 30),
        f"{make_random_text(rng, 2000)} {passage}",
    ]
    stage_text_pairs = [("source_mixing", text) for text in clean_texts]
    stage_text_pairs += [
        (stage, text) for stage in dropped_by_stage for text in dropped_by_stage[stage]
    ]
    docs = [
        (i, text, "xx", f"s{i % 3}", i) for i, (_, text) in enumerate(stage_text_pairs)
    ]
    data_dir = write_corpus(tmp_path, {"documents": docs, "benchmark": [(1, passage)]})

    mixed_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    for stage in dropped_by_stage:
        docs = [row for row in docs if stage_text_pairs[row[0]][0] != stage]
        assert (
            collect_sorted_rows(spark.read.parquet(f"{data_dir}/out/{stage}")) == docs
        )
    assert {row[:-1] for row in collect_sorted_rows(mixed_df)} <= set(docs)
    (_, s0_count), (_, s1_count), (_, s2_count) = collect_sorted_rows(
        mixed_df.groupBy("source").count()
    )
    assert s0_count < s1_count < s2_count and abs(s2_count - 3 * s0_count) <= 4


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, awkward_corpus):
    docs_df = read_corpus_table(spark, awkward_corpus, "documents")
    null_id_df = docs_df.selectExpr(
        "NULL", "concat('anon ', text)", "NULL", "NULL", "NULL"
    ).filter("length(text) < 9")
    input_df = add_conflicting_columns(
        docs_df.union(docs_df).union(null_id_df), "kept", "lang_score", "contaminated"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, input_df, awkward_corpus)
        assert result_df.dtypes == input_df.dtypes + [("copy", "bigint")] * (
            name == "source_mixing"
        )
        assert_preserves_conflicting_columns(result_df)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
