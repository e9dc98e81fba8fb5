"""Test the delay models' permitted inputs, evaluation metrics and related jobs."""

import json
import math
import random

import numpy as np
import pytest
from holdshort.errors import ValidationError
from holdshort.ml import evaluation, features, queries
from holdshort.ml.examples import validate_split, random_split, read_examples
from holdshort.plans import marts
from holdshort.schema import FLIGHT_KEY
from holdshort.session import session_setting
from holdshort.sources.tables import read_table, create_small_dataframe, write_table
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def examples(spark, medium_dir):
    return random_split(read_examples(spark, medium_dir, weather=True))


def predict_probabilities(model, flights_df):
    return collect_rows(model.score(flights_df).select(*FLIGHT_KEY, "probability"))


def test_stratified_split_assigns_about_80_percent_of_each_group_to_train(
    spark, medium_dir, examples
):
    split_df = queries.stratified_split(spark, medium_dir)
    assert_rows_equal(
        split_df, collect_rows(examples.selectExpr(*queries.FLIGHT_SPLIT_COLUMNS))
    )
    split_pdf = split_df.toPandas()
    assert not split_pdf.drop(columns=["is_delayed", "split"]).duplicated().any()
    for column in ("is_delayed", "month", "airline"):
        for _, assignments in split_pdf.groupby(column).split:
            assert abs(
                (assignments == "train").sum() - 0.8 * len(assignments)
            ) <= 2 + 2 * math.sqrt(len(assignments))


def test_validate_split_rejects_unassigned_rows(spark):
    split_df = create_small_dataframe(
        spark, [("train", 1), (None, 0)], "split string, is_delayed int"
    )
    with pytest.raises(ValidationError, match="do not add up"):
        validate_split(split_df)


def test_roc_auc_matches_pairwise_reference(spark):
    rng = random.Random(0)
    rows = [(0, rng.randint(0, 1), rng.randint(0, 50) / 50) for _ in range(400)]
    positive_scores, negative_scores = (
        [p for _, label, p in rows if label == target_label] for target_label in (1, 0)
    )
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )

    schema = "model int, is_delayed int, probability double"
    scores_df = create_small_dataframe(
        spark, [*rows, (0, 1, float("nan")), (1, 1, 0.5)], schema
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result_df = evaluation.roc_auc(scores_df, "model").select("model", "roc_auc")
        assert_rows_equal(
            result_df,
            [(0, u_statistic / len(positive_scores) / len(negative_scores)), (1, None)],
        )
