"""Tests for fitted models: optimality conditions, holdout accuracy, and recovery of injected effects."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftworks.learning import rules
from liftworks.learning.adjusted_effect import fit_logistic_effects
from liftworks.plans import scoring
from liftworks.plans.models import Models
from liftworks.queries import learning
from liftworks.queries.shared_sql import EXPERIMENT_CTES, VISITOR_CTES
from liftworks.sources.tables import read_mart
from tests.compare import assert_rows_equal, run_sql
from tests.made_up import create_users_df

TERMS = ["intercept", "treatment", "country_uk", "country_ca"]


def _assert_is_maximum_likelihood(fit, users):
    """Check a fit against the gradient and Fisher information computed from user-level rows."""
    design = np.array(
        [
            (1, arm == "treatment", country == "UK", country == "CA")
            for arm, country, _ in users
        ],
        float,
    )
    coefficients = np.array([row.coefficient for row in fit])
    probs = 1 / (1 + np.exp(-design @ coefficients))
    fisher_info = (design.T * (probs * (1 - probs))) @ design
    assert [row.term for row in fit] == TERMS
    assert design.T @ (
        np.array([converted for *_, converted in users]) - probs
    ) == pytest.approx(0, abs=1e-7)
    assert [row.std_error for row in fit] == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(fisher_info))), rel=1e-8
    )
    assert [row.odds_ratio for row in fit] == pytest.approx(np.exp(coefficients))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_logistic_model_maximizes_likelihood(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    users_sql = f"""
        WITH {EXPERIMENT_CTES}
        SELECT experiment_group, country, converted FROM results WHERE country IN ('US', 'UK', 'CA')"""
    fit = learning.conversion_logistic_model(spark, data_dir).collect()
    _assert_is_maximum_likelihood(fit, run_sql(users_sql, data_dir).fetchall())


def test_logistic_model_converges_on_extreme_rates(spark):
    users = create_users_df(
        spark,
        {"US": (1, 20_000, 4999, 5000), "UK": (999, 1000, 1, 2), "CA": (1, 2, 1, 3000)},
        "country",
    )
    rows = users.select("experiment_group", "country", "converted").collect()
    _assert_is_maximum_likelihood(fit_logistic_effects(users).collect(), rows)


def test_logistic_model_returns_nulls_unless_every_cell_has_both_outcomes(
    spark, empty_dir
):
    users = create_users_df(
        spark,
        {"US": (5, 50, 5, 50), "UK": (5, 50, 5, 50), "CA": (5, 50, 0, 50)},
        "country",
    )
    for fit in (
        fit_logistic_effects(users),
        learning.conversion_logistic_model(spark, empty_dir),
    ):
        assert_rows_equal(fit, [(term, None, None, None) for term in TERMS])


def _log_loss(y_true, y_prob):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def test_propensity_is_calibrated_and_scores_every_visitor(spark, sample_dir):
    scores = learning.purchase_propensity(spark, sample_dir)
    assert scores.columns == ["user_id", "data_split", "purchased", "score"]
    visitors = run_sql(
        f"WITH {VISITOR_CTES} SELECT *, dayofweek(session_date) AS weekday FROM visitors",
        sample_dir,
    ).df()
    scored = visitors.merge(scores.toPandas(), on="user_id", validate="one_to_one")
    train, test = (scored[scored.data_split == split] for split in ("train", "test"))

    assert (
        len(scored) == len(visitors)
        and (scored.purchased == scored.completed_purchase).all()
    )
    assert (
        (scored.data_split == "test") == (scored.session_date >= "2025-04-01")
    ).all()
    assert scored.score.between(0, 1, inclusive="neither").all()
    assert (
        scored.groupby(["device", "gender", "weekday"], dropna=False)
        .score.nunique()
        .max()
        == 1
    )
    assert _log_loss(train.purchased, train.score) < _log_loss(
        train.purchased, train.purchased.mean()
    )
    # The sample's rates drift unpredictably in April, so the holdout baseline is each device's training purchase rate.
    holdout = test[test.device.isin(["desktop", "mobile"])]
    baseline_rates = holdout.device.map(train.groupby("device").purchased.mean())
    assert _log_loss(holdout.purchased, holdout.score) < 1.001 * _log_loss(
        holdout.purchased, baseline_rates
    )
    for _, device_rows in train[train.device.isin(["desktop", "mobile"])].groupby(
        "device"
    ):
        assert device_rows.score.mean() == pytest.approx(
            device_rows.purchased.mean(), rel=0.02
        )


def test_propensity_recovers_true_probabilities_on_holdout(spark, tmp_path):
    visitors = spark.range(300_000).selectExpr(
        "id AS user_id",
        "if(id % 2 = 0, 'desktop', 'mobile') AS device",
        "if(id % 3 = 0, 'female', 'male') AS gender",
        "date_add(date'2025-01-01', int(id % 113)) AS session_date",
        "1 / (1 + exp(2 - int(device = 'mobile') - 0.5 * int(weekday(session_date) > 4))) AS chance",
        "pmod(xxhash64(id), 100000) < chance * 100000 AS completed_purchase",
    )
    scores = scoring.score_purchase_propensity(
        visitors, str(tmp_path), date(2025, 4, 1)
    ).where("data_split = 'test'")
    assert (
        scores.join(visitors, "user_id")
        .agg(F.max(F.expr("abs(score - chance)")))
        .first()[0]
        < 0.01
    )


def test_holdout_labels_affect_reported_loss_but_not_scores(spark, odd_dir, tmp_path):
    visitors = Models.from_parquet(spark, odd_dir).visitors()
    test_from = date(2025, 4, 1)
    new_label = F.when(F.col("session_date") >= test_from, True).otherwise(
        F.col("completed_purchase")
    )
    relabeled_df = visitors.withColumn("completed_purchase", new_label)
    scores = (
        scoring.score_purchase_propensity(visitors, str(tmp_path), test_from)
        .select("user_id", "score")
        .collect()
    )
    rescored = scoring.score_purchase_propensity(
        relabeled_df, str(tmp_path), test_from
    ).collect()

    assert_rows_equal(((row.user_id, row.score) for row in rescored), scores)
    reported_loss = (
        read_mart(spark, f"{tmp_path}/propensity_quality")
        .where("data_split = 'test'")
        .first()
        .log_loss
    )
    assert reported_loss == pytest.approx(
        np.mean([-math.log(row.score) for row in rescored if row.data_split == "test"])
    )


def test_propensity_defaults_to_one_half_without_training_rows(
    spark, odd_dir, tmp_path
):
    visitors = (
        Models.from_parquet(spark, odd_dir).visitors().dropna(subset="session_date")
    )
    scores = scoring.score_purchase_propensity(
        visitors, str(tmp_path), test_from=date(2000, 1, 1)
    )
    assert_rows_equal(scores.select("data_split", "score").distinct(), [("test", 0.5)])


def test_uplift_is_calibrated_and_scores_every_clean_user(spark, sample_dir):
    scores = learning.conversion_uplift_model(spark, sample_dir).toPandas()
    users_sql = f"""
        WITH {EXPERIMENT_CTES}
        SELECT user_id, experiment_group, country, converted, if(ts >= '2025-03-21', 'test', 'train') FROM results"""
    assert_rows_equal(
        scores.iloc[:, :5].itertuples(index=False),
        run_sql(users_sql, sample_dir).fetchall(),
    )
    assert list(scores.columns[5:]) == ["p_control", "p_treatment", "uplift_pp"]
    assert np.allclose(scores.uplift_pp, (scores.p_treatment - scores.p_control) * 100)
    for (arm, _), cell in scores[scores.data_split == "train"].groupby(
        ["experiment_group", "country"]
    ):
        if len(cell) >= 500:
            assert cell[f"p_{arm}"].mean() == pytest.approx(
                cell.converted.mean(), abs=0.002
            )


def test_uplift_recovers_injected_effect_and_holdout_confirms_it(spark, tmp_path):
    users = spark.range(200_000).selectExpr(
        "id AS user_id",
        "if(id % 2 = 0, 'control', 'treatment') AS experiment_group",
        "if(id % 3 = 0, 'UK', 'US') AS country",
        "if(id % 101 = 0, NULL, timestamp_ntz'2025-03-01' + make_dt_interval(0, int(id % 671))) AS event_timestamp",
        "int(pmod(xxhash64(id), 100) < if(id % 6 = 3, 20, 10)) AS converted",
    )
    scores = scoring.score_conversion_uplift(users, str(tmp_path), date(2025, 3, 21))
    assert dict(scores.groupBy("country").avg("uplift_pp").collect()) == pytest.approx(
        {"UK": 10, "US": 0}, abs=1
    )

    bands = read_mart(spark, f"{tmp_path}/uplift_bands").groupBy(
        F.col("predicted_from_pp") > 5
    )
    observed = bands.agg(
        F.expr(
            "100 * (sum(conv_treatment) / sum(n_treatment) - sum(conv_control) / sum(n_control))"
        )
    )
    assert dict(observed.collect()) == pytest.approx({True: 10, False: 0}, abs=1.5)


def test_rules_detect_injected_outage(spark, odd_dir):
    top_rule, *other_rules = sorted(
        learning.abandonment_driver_rules(spark, odd_dir).collect()
    )
    assert (
        top_rule.rule == "device is desktop and visited from 2025-03-01 to 2025-03-31"
        and top_rule.confirmed
    )
    assert [row.rule for row in other_rules] == ["all other payers"]

    payers_sql = f"""
        WITH {VISITOR_CTES}
        SELECT if(device = 'desktop' AND month(session_date) = 3, 1, 2),
               count(*), count(*) FILTER (NOT completed_purchase)
        FROM visitors WHERE visited_payment GROUP BY ALL"""
    actual_counts = [
        (row.rule_no, row.payers, row.abandoners) for row in (top_rule, *other_rules)
    ]
    assert_rows_equal(actual_counts, run_sql(payers_sql, odd_dir).fetchall())


def test_no_rules_are_learned_from_random_labels_or_empty_input(
    spark, odd_dir, empty_dir
):
    visitors = (
        Models.from_parquet(spark, odd_dir)
        .visitors()
        .withColumn("completed_purchase", F.hash("user_id") > 0)
    )
    assert [row.rule for row in rules.learn_abandonment_rules(visitors).collect()] == [
        "all other payers"
    ]
    assert learning.abandonment_driver_rules(spark, empty_dir).isEmpty()
