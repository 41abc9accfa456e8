"""Test models saved with their preprocessing against pandas one-hot encoding and a Newton fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests import made_up
from tests.support import run_sql
from wardlens.learning.prepared import ClassifierPipelineModel
from wardlens.plans.models import saved_preparation_scoring
from wardlens.plans.models_sql import NEW_VISITS
from wardlens.runtime import create_lookup_table
from wardlens.schema import HISTORY_FLAGS, VISIT
from wardlens.sources.workspace import Workspace

CATEGORICAL_COLUMNS = ["gender", "age_percentil", "age_above65"]


def encoded(visits: pd.DataFrame) -> pd.DataFrame:
    measures = visits.filter(regex="_(median|diff|diff_rel)$").columns
    return pd.get_dummies(
        visits[[*HISTORY_FLAGS, *measures, *CATEGORICAL_COLUMNS]],
        columns=CATEGORICAL_COLUMNS,
    )


def reference_logistic_scores(
    x: pd.DataFrame, labels: np.ndarray, new_x: pd.DataFrame
) -> np.ndarray:
    design, new_design = (pdf.assign(intercept=1).to_numpy(float) for pdf in (x, new_x))
    weights = np.zeros(design.shape[1])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(30):
        prob = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * prob * (1 - prob) @ design + penalty
        weights -= np.linalg.solve(
            hessian, (prob - labels) @ design + penalty @ weights
        )
    return 1 / (1 + np.exp(-new_design @ weights))


def test_reloaded_model_scores_new_visits_with_unseen_categories(
    spark, odd_cohort, tmp_path
):
    unseen_categories = {
        0: {"age_percentil": "100th"},
        1: {"age_percentil": "10TH", "gender": 2},
    }
    feed = [
        message | unseen_categories.get(message[VISIT] % 3, {})
        for message in made_up.make_edge_case_feed()
    ]
    made_up.write_table(tmp_path, "visit_windows", made_up.make_edge_case_sheet())
    made_up.write_table(tmp_path, "window_feed", feed)
    actual = (
        saved_preparation_scoring(spark, tmp_path, tmp_path / "out")
        .orderBy(VISIT)
        .toPandas()
    )

    x = encoded(odd_cohort)
    new_visits = run_sql(NEW_VISITS, tmp_path).to_pandas().sort_values(VISIT)
    x = x.loc[:, x.nunique() > 1]
    new_x = encoded(new_visits).reindex(columns=x.columns, fill_value=0)
    n_unseen = sum(
        ~new_visits[name].isin(odd_cohort[name]) for name in CATEGORICAL_COLUMNS
    )
    assert (
        actual[[VISIT, "icu"]].to_numpy().tolist()
        == new_visits[[VISIT, "icu"]].to_numpy().tolist()
    )
    assert actual.n_unseen.tolist() == n_unseen.tolist() and set(n_unseen) == {0, 1, 2}
    expected = reference_logistic_scores(x, odd_cohort.icu.to_numpy(), new_x)
    assert actual.score.to_numpy() == pytest.approx(expected, abs=1e-3)
    assert (actual.prediction == (actual.score > 0.5)).all() and set(
        actual.n_features
    ) == {x.shape[1]}
    assert ClassifierPipelineModel.load(
        Workspace(spark, tmp_path / "out")
    ).features() == list(x.columns)


def test_custom_classifier_scores_stream_and_treats_constant_category_as_seen(
    spark, tmp_path
):
    schema = "id int, pulse double, flat double, ward string, site string"
    train_rows = [(n, n % 2, 0, ["", "it's"][n // 4], "x", n // 4) for n in range(8)]
    model = ClassifierPipelineModel.fit(
        create_lookup_table(spark, train_rows, f"{schema}, icu int"),
        "icu",
        numbers=["pulse", "flat"],
        categories=["ward", "site"],
        classifier=lambda _: DecisionTreeClassifier(),
    )
    assert model.features() == ["pulse", "ward_", "ward_it's"]

    new_rows = [
        (1, 0, None, "it's", "x"),
        (2, 0, 0, "", None),
        (3, None, 0, "new", "y"),
    ]
    create_lookup_table(spark, new_rows, schema).write.parquet(
        str(tmp_path / "arrivals")
    )
    input_stream = spark.readStream.schema(schema).parquet(str(tmp_path / "arrivals"))
    scored_stream = model.score(input_stream, keep=["id"])
    writer = scored_stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "scores")).awaitTermination()
    scores = sorted(map(tuple, spark.read.parquet(str(tmp_path / "scores")).collect()))
    assert scores == [(1, 0, 1.0), (2, 1, 0.0), (3, 2, None)]


def test_single_class_cohort_produces_no_model_or_scores(spark, tmp_path):
    made_up.write_table(
        tmp_path, "visit_windows", [made_up.sheet_row(n, n) for n in range(3)]
    )
    made_up.write_table(tmp_path, "window_feed", made_up.make_edge_case_feed())
    scores = saved_preparation_scoring(spark, tmp_path, tmp_path / "out")
    assert scores.columns == [
        VISIT,
        "icu",
        "n_unseen",
        "n_features",
        "score",
        "prediction",
    ]
    assert scores.isEmpty() and not (tmp_path / "out/model").exists()
