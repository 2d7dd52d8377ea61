"""Tests that evaluate the models on held-out days against naive baselines."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from querytoll.functions.counters import GIB, MAX_VALID_VALUES
from querytoll.functions.operations import TOTAL_OPERATIONS
from querytoll.models.clusters import (
    PROFILE_COLUMNS,
    cluster_statements,
    statement_clusters,
    statement_profiles,
)
from querytoll.models.forecast import forecast_week, load_forecast
from querytoll.models.history import DEFAULT_CUTOFF
from querytoll.models.predictions import (
    duration_model,
    failure_risk_model,
    memory_need_model,
)
from querytoll.sources.tables import read_log
from tests.awkward import make_edge_case_tables
from tests.building import add_files, make_df, make_log, logged
from tests.comparing import assert_same_rows, rows_of

PREDICTION_COLUMNS = {
    duration_model: "predicted_ms",
    memory_need_model: "limit_gb",
    failure_risk_model: "risk",
}
BEFORE_CUTOFF = datetime(2024, 3, 20)


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def past(data_dir):
    log_pdf = pd.read_parquet(f"{data_dir}/statement_log.parquet")
    return log_pdf[
        log_pdf.operation.isin(TOTAL_OPERATIONS)
        & (log_pdf.start_time < str(DEFAULT_CUTOFF))
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("models"), **make_edge_case_tables())


def test_duration_model_outperforms_median_baseline(spark, data_dir, past):
    predictions = duration_model(spark, data_dir).toPandas()
    median_ms = past.duration_microsec[past.duration_microsec > 0].median() / 1000
    log_mae = np.log(predictions.predicted_ms / predictions.actual_ms).abs().mean()
    assert log_mae <= 0.75 * np.log(median_ms / predictions.actual_ms).abs().mean()


def test_memory_limits_cover_most_executions_and_outperform_global_limit(
    spark, data_dir, past
):
    predictions = memory_need_model(spark, data_dir).toPandas()

    def quantile_loss(limit_gb):
        residual = np.log(predictions.actual_gb / limit_gb)
        return np.maximum(0.95 * residual, -0.05 * residual).mean()

    valid_sizes = past.memory_size[
        past.memory_size.between(1, MAX_VALID_VALUES["memory_size"])
    ]
    assert 0.9 <= (predictions.actual_gb <= predictions.limit_gb).mean() <= 0.99
    assert quantile_loss(predictions.limit_gb) <= 0.7 * quantile_loss(
        valid_sizes.quantile(0.95) / GIB
    )


def test_failure_risk_model_meets_auc_threshold(spark, data_dir):
    predictions = failure_risk_model(spark, data_dir).toPandas()
    mean_negatives_outranked = (
        predictions.risk.rank()[predictions.failed].mean()
        - (predictions.failed.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~predictions.failed).sum() >= 0.68
    assert predictions.risk.between(0, 1).all()


@pytest.mark.parametrize(("model", "column"), PREDICTION_COLUMNS.items())
def test_every_row_is_scored_without_target_leakage(
    wide_spark, awkward_dir, tmp_path, model, column
):
    def perturb_targets(row):
        memory = 12345 if row["memory_size"] == GIB else row["memory_size"]
        return {
            **row,
            "duration_microsec": row["duration_microsec"] * 3,
            "memory_size": memory,
            "error_code": 1,
        }

    log_rows = make_edge_case_tables()["statement_log"]
    perturbed_rows = [
        row if row["start_time"].date() < DEFAULT_CUTOFF else perturb_targets(row)
        for row in log_rows
    ]
    columns = ("start_time", "host", "connection_id", "statement_hash", column)
    predictions = rows_of(model(wide_spark, awkward_dir), *columns)
    assert len(predictions) > 200
    assert all(0 < row[-1] < np.inf for row in predictions)
    assert_same_rows(
        rows_of(
            model(wide_spark, add_files(tmp_path, statement_log=perturbed_rows)),
            *columns,
        ),
        predictions,
    )


def test_saved_model_scores_unseen_statements_by_family_and_operation(spark, tmp_path):
    slow_row = logged(
        BEFORE_CUTOFF,
        statement_hash="a",
        statement_string="SELECT 1 FROM BIG",
        duration_microsec=10**8,
    )
    fast_row = logged(BEFORE_CUTOFF, duration_microsec=10**4)
    model_dir = str(tmp_path / "model")
    duration_model(
        spark,
        add_files(tmp_path / "past", statement_log=[slow_row, fast_row] * 500),
        model_dir,
    )

    unseen_rows = [
        *[logged(statement_hash="other literal", statement_string="select 2 from big")]
        * 2,
        logged(statement_hash="no text", statement_string=None),
        logged(statement_hash="new operation", operation="CALL"),
    ]
    result_df = duration_model(
        spark,
        add_files(tmp_path / "coming", statement_log=unseen_rows),
        model_dir,
        retrain=False,
    )
    predicted_ms = [
        ms for _, ms in rows_of(result_df, "statement_hash", "predicted_ms")
    ]
    assert predicted_ms == pytest.approx([1e3, 1e3, 1e5, 1e5], rel=0.05)


def test_within_cluster_variance_is_low(spark, data_dir):
    profiles = statement_profiles(read_log(spark, data_dir)).toPandas()
    clustered = profiles.merge(
        statement_clusters(spark, data_dir).toPandas(), validate="one_to_one"
    )
    features = clustered[list(PROFILE_COLUMNS)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clustered.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert len(clustered) == len(profiles)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert (
        squared_distances[range(len(clustered)), clustered.cluster_id].sum()
        <= 0.4 * (features**2).sum().sum()
    )


def test_identical_profiles_share_cluster_and_invalid_rows_are_excluded(spark):
    log_rows = [
        *[logged(statement_hash="a")] * 7,
        logged(statement_hash="b"),
        logged(statement_hash="b", cpu_time=-1, records=999),
        logged(statement_hash="c", records=999),
        logged(statement_hash="d", memory_size=None),
    ]
    actual = rows_of(cluster_statements(make_log(spark, *log_rows), classes=4))
    assert [row[:2] for row in actual] == [("a", 7), ("b", 1), ("c", 1)]
    assert actual[0][2] == actual[1][2] != actual[2][2]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, past):
    forecast = load_forecast(spark, data_dir).toPandas()
    executions = past.merge(pd.read_parquet(f"{data_dir}/system_hosts.parquet"))
    counts = executions.groupby(
        [executions.system_id, executions.start_time.dt.floor("h") + timedelta(days=7)]
    ).size()
    baseline = [
        counts.get(key, 0) for key in zip(forecast.system_id, forecast.hour_start)
    ]
    mae = (forecast.forecast_executions - forecast.actual_executions).abs().mean()
    assert mae <= 0.95 * (baseline - forecast.actual_executions).abs().mean()
    assert forecast.forecast_executions.sum() == pytest.approx(
        forecast.actual_executions.sum(), rel=0.1
    )


def test_forecast_extrapolates_growth_trend_of_large_system(spark):
    weekly_df = make_log(
        spark,
        *(
            logged(datetime(2024, 3, 4 + 7 * week), records=50_000 * (week + 1))
            for week in range(4)
        ),
    )
    log_df = weekly_df.selectExpr("*", "explode(sequence(1, records))")
    forecast_df = forecast_week(
        log_df,
        make_df(spark, "system_hosts", [("db1", "BUSY", "UTC")]),
        date(2024, 4, 1),
    )
    assert sum(
        hourly for (hourly,) in rows_of(forecast_df, "forecast_executions")
    ) == pytest.approx(250_000, rel=0.03)


def test_forecast_repeats_stable_weekly_pattern_and_includes_idle_systems(spark):
    mornings = [
        datetime(2024, 3, 18, 9) + timedelta(days) for days in range(14) if days % 7 < 5
    ]
    log_df = make_log(
        spark,
        *map(logged, mornings * 3),
        *[logged(datetime(2024, 4, 1, 3, 59))] * 50,
        logged(host=None),
    )
    hosts_df = make_df(
        spark,
        "system_hosts",
        [("db1", "BUSY", "UTC"), ("db2", "IDLE", "UTC"), ("db3", "IDLE", "UTC")],
    )
    actual = rows_of(forecast_week(log_df, hosts_df, date(2024, 4, 1)))
    assert len(actual) == 2 * 168
    expected = [("BUSY", datetime(2024, 4, day, 9), 0, 3.0) for day in range(1, 6)]
    assert_same_rows(
        [row for row in actual if any(row[2:])],
        [*expected, ("BUSY", datetime(2024, 4, 1, 3), 50, 0.0)],
    )
