"""Tests for secret candidate extraction and random forest filtering. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_records, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm.secret_candidates import find_candidates
from tickertone.llm.secret_forest import ForestTrainer, SecretFeatures, trees_to_sql

NUM_KINDS = 7


def example(number):
    """Return a document row with one candidate. The first two of every `NUM_KINDS` contain a secret."""
    rng = random.Random(number)
    digest = rng.randbytes(rng.randint(12, 20)).hex()
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    placeholder = "_".join(
        rng.choices(["your", "secret", "goes", "here", "please"], k=5)
    )
    line, path = [
        (f'token = "{digest}"', "app/config.py"),
        (f"password={key}", "deploy/prod.env"),
        (f'commit = "{digest}"', "app/config.py"),
        (f"password={key}", "tests/fixtures.env"),
        (f"password={placeholder}", "deploy/prod.env"),
        (f"order {rng.randrange(10**17, 10**18)}", "app/notes.txt"),
        (f"see {placeholder.title().replace('_', '')}", "app/notes.txt"),
    ][number % NUM_KINDS]
    return (
        number,
        f"{generate_text(number, 9)} {line} {generate_text(-number, 9)}",
        "en",
        path,
    )


@pytest.fixture(scope="module")
def forest(spark):
    candidates = find_candidates(documents(spark, map(example, range(700))))
    labelled_candidates = candidates.withColumn(
        "is_secret", F.col("doc_id") % NUM_KINDS < 2
    )
    return ForestTrainer(trees=10).fit(with_conflicting_columns(labelled_candidates))


def test_finds_candidates_with_offsets_and_context(spark):
    values = [
        "p@ss&word!",
        "hunter2hunt",
        "s3cr3t",
        "QUJDREVGR0hJSktMUA==",
        "a_rather_long_name",
    ]
    text = "😀\0 key: '{}', pw={}&x=1 db://me:{}@host {} {} short=1".format(*values)
    candidates = collect_records(
        find_candidates(make_documents(spark, [text])).orderBy("start")
    )
    assert [row["candidate"] for row in candidates] == values
    assert [row["start"] for row in candidates] == list(map(text.index, values))
    text = text.replace("\0", " ")
    for row in candidates:
        assert row["before"] == text[: row["start"]][-48:]
        assert row["after"] == text[row["start"] + len(row["candidate"]) :][:48]


def test_computes_candidate_features(spark):
    features = SecretFeatures(("pass", "password", "my"), {("before", True): ["token"]})
    schema = "candidate string, path string, before string, after string"
    df = make_df(
        spark, schema, [("MyPassword_42x", None, "the token is ", ""), (None,) * 4]
    )
    null_vector, candidate_vector = sorted(
        values for (values,) in collect_sorted_rows(df.select(features.values()))
    )
    assert [round(ratio * 14) for ratio in candidate_vector[1:-1]] == [
        2,
        2,
        1,
        1,
        3,
        1,
        1,
        10,
    ]
    assert (candidate_vector[0], candidate_vector[-1], null_vector[-1]) == (14, 1, 0)


def test_detects_held_out_secrets_and_filters_false_positives(spark, forest):
    held_out_ids = range(700, 1400)
    findings = collect_records(
        forest.scan(documents(spark, map(example, held_out_ids)))
    )
    secret_doc_ids = {doc_id for doc_id in held_out_ids if doc_id % NUM_KINDS < 2}
    assert len(secret_doc_ids ^ {finding["doc_id"] for finding in findings}) <= 7
    assert all(len(finding["preview"]) <= 4 for finding in findings)


def test_sql_tree_probabilities_match_spark_ml(spark):
    rng = random.Random(0)
    points = [[rng.random() for _ in range(4)] for _ in range(300)]
    rows = [(point, float(point[0] + point[1] > 2 * rng.random())) for point in points]
    examples = make_df(spark, "features array<double>, label double", rows)
    examples = examples.withColumn("vector", array_to_vector("features"))
    model = RandomForestClassifier(featuresCol="vector", numTrees=5, seed=0).fit(
        examples
    )
    sql_probability = sum(map(F.expr, trees_to_sql(spark, model))) / 5
    max_error = F.max(F.abs(sql_probability - vector_to_array("probability")[1]))
    assert model.transform(examples).agg(max_error).first()[0] < 1e-12


def test_scan_plan_has_no_udfs_or_joins(spark, forest):
    findings = forest.scan(documents(spark, [example(0)]))
    plan = findings._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|UDF|Join", plan)


def test_handles_edge_case_rows(spark, forest):
    _, secret_text, _, path = example(0)
    filler = f"{generate_text(1, 100_000)} {'=' * 50_000} {'7' * 200_000} {example(5)[1] * 2000} "
    rows = [
        (1, None),
        (2, ""),
        (None, secret_text),
        (4, secret_text),
        (4, secret_text),
        (5, filler + secret_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, path) for row in rows])
    )
    start = secret_text.index('"') + 1
    findings = forest.scan(docs).select("doc_id", "start")
    assert collect_sorted_rows(findings) == collect_sorted_rows(
        [(None, start), (4, start), (5, len(filler) + start)]
    )
    assert forest.scan(docs.limit(0)).isEmpty()


def test_keeps_all_candidates_when_trained_without_labels(spark):
    docs = make_documents(spark, [example(number)[1] for number in range(NUM_KINDS)])
    unlabelled = find_candidates(docs).withColumn("is_secret", F.lit(None))
    assert ForestTrainer().fit(unlabelled).scan(docs).count() == NUM_KINDS
