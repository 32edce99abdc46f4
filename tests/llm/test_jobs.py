"""Tests for the corpus jobs against reference SQL, plus end-to-end pipeline tests."""

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tickertone.llm import jobs, jobs_sql
from tickertone.llm.__main__ import main
from tickertone.session import materialize, get_working_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.plan_curriculum, jobs_sql.SOURCE_TARGETS),
        (jobs.score_language, jobs_sql.UNIGRAM_SCORES),
        (jobs.nearest_neighbours, jobs_sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["targets", "unigram scores", "inner products"],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = job(spark, data_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, [(1, "some text")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["tokenize", str(tmp_path), f"{tmp_path}/tokens"])
    output_df = spark.read.parquet(f"{tmp_path}/tokens")
    assert collect_sorted_rows(output_df.select("doc_id", "round_trips")) == [(1, True)]


def write_labels(spark, data_dir, rows):
    make_df(spark, "doc_id long, quality int", rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_produces_expected_output_despite_executor_loss(
    spark, tmp_path, configure, losses
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    low_quality = {
        doc_id: " | ".join(generate_text(doc_id, 100).upper().split())
        for doc_id in range(60, 80)
    }
    edge_cases = {
        80: texts[0],
        81: f"{texts[1]}\n{generate_text(81, 100)}",
        82: f"{texts[2]} too",
        83: None,
    }
    edge_cases[None] = generate_text(84, 100)
    rows = [
        (doc_id, text, None, "ab"[(doc_id or 0) % 2], -1)
        for doc_id, text in (texts | low_quality | edge_cases).items()
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[3:4]))
    docs = docs.withColumnsRenamed(
        {"key": "keep", "cut": "removed_lines", "node": "position"}
    )
    write_labels(
        spark, tmp_path, [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)]
    )

    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, tmp_path))
        assert stage_name == "tokenize" or docs.dtypes == input_df.dtypes
        results[stage_name] = docs

    def assert_stage_output(stage_name, expected):
        assert_same_rows(results[stage_name].select("doc_id", "text"), expected)

    del edge_cases[83]
    assert_stage_output("quality", [*(texts | edge_cases).items(), (3, texts[3])])
    del edge_cases[80]
    edge_cases[81] = generate_text(81, 100)
    assert_stage_output("line_dedup", [*(texts | edge_cases).items(), (3, texts[3])])
    shortened_df = (
        results["line_dedup"].filter("n_chars >= 0").select("doc_id", "n_chars")
    )
    assert collect_sorted_rows(shortened_df) == [(81, len(edge_cases[81]))]
    del edge_cases[82]
    assert_stage_output("near_dedup", (texts | edge_cases).items())
    assert collect_sorted_rows(results["mix"].groupBy("source").count()) == [
        ("a", 44),
        ("b", 18),
    ]

    tokens = results["tokenize"].orderBy("training_order").toArrow()
    mixed_df = corpus_pipeline.mix_sources(spark, results["near_dedup"], tmp_path)
    unmaterialized_tokens = (
        corpus_pipeline.tokenize(spark, mixed_df, tmp_path)
        .toArrow()
        .sort_by("training_order")
    )
    assert (
        tokens["doc_id"]
        == unmaterialized_tokens["doc_id"]
        == mixed_df.toArrow()["doc_id"]
    )
    decoded = jobs.load_standard_vocabulary().decode(
        tokens["token_ids"].combine_chunks()
    )
    assert_stage_output(
        "mix", pa.table([tokens["doc_id"], decoded], ["doc_id", "text"])
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    existing_paths = set(get_working_dir(spark).find("*"))
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
    assert len(set(get_working_dir(spark).find("*")) - existing_paths) == 1
