import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gramloom.llm import queries
from gramloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_each_stage_outputs_expected_ids_for_edge_case_rows(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    long_text = prose("long", 4000)
    extra_rows = [
        (10, junk(0)),
        (11, long_text),
        (12, long_text + " More."),
        (13, prose("twin")),
        (14, prose("twin")),
    ]
    rows = [
        *make_edge_case_rows(),
        *extra_rows,
        *((doc_id, prose(doc_id)) for doc_id in range(20, 40)),
    ]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    ids = {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = materialize(stage(spark, docs, "unused"))
        first_pieces_df = docs.where("piece = 0") if "piece" in docs.columns else docs
        ids[name] = Counter(
            doc_id for (doc_id,) in first_pieces_df.select("doc_id").collect()
        )

    assert Counter(row[0] for row in rows) - ids["quality_rules"] == Counter(
        [None, 3, 4, 5, 10]
    )
    assert ids["quality_rules"] - ids["exact_dedup"] == Counter([1, None, 13])
    assert ids["exact_dedup"] - ids["simhash_near_dedup"] == Counter([12])
    assert (
        ids["source_mixing"].keys() <= ids["simhash_near_dedup"].keys()
        and ids["source_mixing"][20] == 2
    )
    assert ids["best_fit_packing"] == ids["source_mixing"]


def test_sort_merge_and_broadcast_joins_return_same_rows(spark, configure, small_dir):
    docs = queries.read_corpus_table(spark, small_dir)
    for _, stage in corpus_pipeline.STAGES:
        results = []
        for threshold, expected_join in (
            ("10m", "BroadcastHashJoin"),
            ("-1", "SortMergeJoin"),
        ):
            configure("spark.sql.autoBroadcastJoinThreshold", threshold)
            stage_df = stage(spark, docs, small_dir)
            assert re.findall(
                r"\w+Join", stage_df._jdf.queryExecution().executedPlan().toString()
            ) == [expected_join]
            results.append(materialize(stage_df))
        assert_same_rows(
            *(df.drop("sequence_id", "offset").collect() for df in results)
        )
        docs = results[-1]


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_report, queries.quality_verdicts, queries.source_mix],
)
def test_native_operators_do_not_use_python_workers(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(query(spark, small_dir))

    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
