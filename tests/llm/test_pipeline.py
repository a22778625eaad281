"""Test the pipeline on a synthetic corpus with injected bad records and edge cases."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df_from_tuples,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import generate_toxic_text
from tillcast.sources.scratch import stage

BENCHMARK_PASSAGE = generate_text("benchmark", 15)


def write_input_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": with_conflicting_columns(create_documents_df(spark, rows)),
        "labels": create_df_from_tuples(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df_from_tuples(
            spark, "item_id long, text string", [(1, BENCHMARK_PASSAGE)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        (n, generate_text(n, 60) if n % 5 else generate_toxic_text(n), f"s{n % 3}")
        for n in range(400)
    ]
    rows += [
        (500, rows[1][1]),
        (501, rows[2][1] + " indeed"),
        (502, f"{generate_text(0, 9)} {BENCHMARK_PASSAGE}"),
    ]
    rows += [(503, generate_text("long", 30_000), "s0"), *EDGE_CASE_ROWS]
    data_dir = write_input_tables(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(400)]
    )

    docs_df, dropped = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, transform in corpus_pipeline.STAGES:
        output_df = stage(transform(spark, docs_df, data_dir), name).rows
        assert output_df.columns == docs_df.columns + ["size", "shard", "slot"] * (
            name == "sharding"
        )
        input_counts, output_counts = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, output_df)
        )
        docs_df, dropped[name] = output_df, input_counts - output_counts

    assert dropped["toxicity"] == Counter(range(0, 400, 5))
    assert dropped["near_dedup"] == Counter([500, 501, 901, 902, 903, None])
    assert dropped["decontamination"] == Counter([502])
    assert (
        dropped["mixing"]
        and not dropped["sharding"]
        and max(output_counts.values()) == 3
    )
    assert to_sorted_tuples(corpus_pipeline.run(spark, data_dir)) == to_sorted_tuples(
        docs_df
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
