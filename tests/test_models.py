"""Evaluate models on held-out data and check that future data does not leak into their predictions."""

from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from perplake.functions.periods import DAY
from perplake.plans.models.churn import build_churn_examples, trader_churn_model
from perplake.plans.models.classifier import with_probability
from perplake.plans.models.fee_schedule import fee_schedule_fit
from perplake.plans.models.forecast import volume_forecast
from perplake.plans.models.liquidation_risk import liquidation_risk_model
from perplake.plans.surveillance.anomalies import unusual_account_days
from perplake.sources.feeds import TRADES
from tests.builders import (
    to_epoch_seconds,
    make_event,
    make_df,
    collect_sorted_rows,
    write_rows,
)


def compute_roc_auc(predictions: pd.DataFrame, label_col: str) -> float:
    positives = predictions[label_col].sum()
    negatives = (~predictions[label_col]).sum()
    rank_sum = predictions.probability.rank()[predictions[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def write_trades_before(data_dir: str, cutoff_date: str, folder: Path) -> str:
    pq.write_table(
        pq.read_table(f"{data_dir}/trades.parquet").filter(
            pc.field("ts") < to_epoch_seconds(cutoff_date)
        ),
        folder / "trades.parquet",
    )
    return str(folder)


def test_liquidation_risk_meets_auc_threshold_without_leakage(
    spark, large_sample_dir, tmp_path, caplog
):
    predictions = (
        liquidation_risk_model(spark, large_sample_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert predictions.open_ts.min() >= to_epoch_seconds("2023-02-01")
    assert compute_roc_auc(predictions, "liquidated") >= 0.65
    assert "area under the ROC curve 0." in caplog.text

    open_ts_by_id = predictions.open_ts.to_dict()
    versions, trades = (
        pq.read_table(f"{large_sample_dir}/{name}.parquet").to_pylist()
        for name in ("position_versions", "trades")
    )
    flipped_versions = [
        (
            row | {"is_liquidated": not row["is_liquidated"]}
            if row["id"] in open_ts_by_id
            else row
        )
        for row in versions
    ]
    write_rows(
        "position_versions", flipped_versions, tmp_path / "position_versions.parquet"
    )
    truncated_trades = [
        row
        for row in trades
        if row["ts"] <= open_ts_by_id.get(row["position_id"], row["ts"])
    ]
    write_rows("trades", truncated_trades, tmp_path / "trades.parquet")
    rerun_predictions = (
        liquidation_risk_model(spark, str(tmp_path))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    pd.testing.assert_series_equal(
        rerun_predictions.probability, predictions.probability, rtol=1e-9
    )


def test_churn_meets_auc_threshold_without_leakage(spark, large_sample_dir, tmp_path):
    predictions = (
        trader_churn_model(spark, large_sample_dir)
        .toPandas()
        .set_index("account")
        .sort_index()
    )
    assert compute_roc_auc(predictions, "churned") >= 0.7

    trades = pd.read_parquet(f"{large_sample_dir}/trades.parquet").drop_duplicates("id")
    offset = trades.ts - to_epoch_seconds("2023-04-01")
    assert (
        predictions.recent_trades.to_dict()
        == trades[offset.between(-60 * DAY, -1)].groupby("account").size().to_dict()
    )
    assert (
        predictions.churned
        != predictions.index.isin(trades[offset.between(0, 30 * DAY - 1)].account)
    ).all()

    rerun_predictions = trader_churn_model(
        spark, write_trades_before(large_sample_dir, "2023-04-01", tmp_path)
    )
    rerun_predictions = rerun_predictions.toPandas().set_index("account").sort_index()
    pd.testing.assert_series_equal(
        rerun_predictions.probability, predictions.probability, rtol=1e-9
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 0.5),
        ([(1.0, True), (2.0, True)], 1.0),
        ([(1.0, True), (1.0, False), (None, False), (1.0, False)], 0.25),
    ],
)
def test_probability_is_constant_for_degenerate_training_data(
    spark, training, expected
):
    scoring_df = make_df(spark, "x double", [(0.0,), (None,)])
    predictions = with_probability(
        scoring_df, make_df(spark, "x double, label boolean", training), ["x"], "label"
    )
    assert collect_sorted_rows(predictions, "probability") == [(expected,), (expected,)]


def test_forecast_beats_naive_baseline_without_leakage(spark, sample_dir, tmp_path):
    forecasts = (
        volume_forecast(spark, sample_dir)
        .toPandas()
        .set_index(["asset", "day"])
        .sort_index()
    )
    actual = np.log1p(forecasts.volume)
    model_rmse, naive_rmse = (
        (predicted - actual).pow(2).mean() ** 0.5
        for predicted in (np.log1p(forecasts.forecast), actual.groupby("asset").shift())
    )
    assert model_rmse <= 0.95 * naive_rmse

    rerun_forecasts = (
        volume_forecast(spark, write_trades_before(sample_dir, "2023-03-20", tmp_path))
        .toPandas()
        .set_index(["asset", "day"])
    )
    assert len(rerun_forecasts) > 100
    pd.testing.assert_series_equal(
        rerun_forecasts.forecast,
        forecasts.forecast.loc[rerun_forecasts.index],
        rtol=1e-9,
    )


def test_forecast_does_not_leak_target_day_volume(spark, feeds):
    def forecast_last_day(target_volume: int) -> float:
        volumes = [*(100 + day % 7 * 30 for day in range(60)), target_volume, 1]
        trades = [
            make_event(
                str(day),
                to_epoch_seconds("2023-01-01", day * DAY),
                asset="A",
                size=size,
                price=1,
            )
            for day, size in enumerate(volumes)
        ]
        *_, volume, forecast = collect_sorted_rows(
            volume_forecast(spark, feeds(trades=trades))
        )[-1]
        assert volume == target_volume
        return forecast

    assert forecast_last_day(0) == pytest.approx(forecast_last_day(10**9))


def test_forecast_fits_on_ten_days_and_logs_missing_training_data(spark, feeds, caplog):
    def compute_forecast_ratio(training_days: int) -> float:
        start_ts = to_epoch_seconds("2023-02-28") - training_days * DAY
        days = range(training_days + 3)
        trades = [
            make_event(str(day), start_ts + day * DAY, asset="A", size=2**day, price=1)
            for day in days
        ]
        ((*_, volume, forecast),) = collect_sorted_rows(
            volume_forecast(spark, feeds(trades=trades))
        )
        return forecast / volume

    # Volume doubles daily, so the baseline level alone would be about 1/50 of the next day's volume.
    assert 0.5 < compute_forecast_ratio(10) < 2
    assert "to learn from" not in caplog.text
    assert compute_forecast_ratio(1) > 0
    assert compute_forecast_ratio(0) == pytest.approx(0.5)
    assert "no day before 2023-03-01 to learn from" in caplog.text


def test_churn_examples_cover_full_history(spark, feeds):
    days_back = {"old": 3_000, "on the edge": 60, "too recent": 0}
    trades = [
        make_event(
            account, to_epoch_seconds("2023-04-01", -days * DAY), account=account
        )
        for account, days in days_back.items()
    ]
    examples = build_churn_examples(
        TRADES.read(spark, feeds(trades=trades)), date(2023, 4, 1)
    )
    expected = [("old", 98), ("old", 99), ("on the edge", 0), ("on the edge", 1)]
    assert collect_sorted_rows(examples, "account", "horizons_back") == expected


def test_fee_schedule_fit_recovers_coefficients(spark, feeds):
    samples_by_order_type = {
        "exact": [(size, 2 + size // 100) for size in range(100, 1100, 100)],
        "flat": [(size, 3) for size in range(1, 11)],
        "one notional": [(5, fee) for fee in range(10)],
        "too few": [(size, size) for size in range(9)],
    }
    trades = [
        make_event(
            f"{order_type}{size}{fee}",
            0,
            asset="A",
            order_type=order_type,
            size=-size,
            price=1,
            fees_paid=fee,
        )
        for order_type, samples in samples_by_order_type.items()
        for size, fee in samples
    ]
    exact, flat, *unfitted = (
        row[3:]
        for row in collect_sorted_rows(fee_schedule_fit(spark, feeds(trades=trades)))
    )
    assert exact == pytest.approx((0.01, 12, 1))
    assert flat == pytest.approx((0, 3, None))
    assert unfitted == [(None, None, None)] * 2


def test_anomaly_detection_flags_spikes_but_not_steady_large_traders(spark, feeds):
    rng = Random(2)

    def make_trades(account: str, day: int, count: int, size: int) -> list[dict]:
        return [
            make_event(
                f"{account}-{day}-{i}",
                day * DAY + i,
                account=account,
                asset="A",
                size=size,
                price=rng.randint(50, 200),
            )
            for i in range(count)
        ]

    trades = [
        row
        for day in range(40)
        for trader in range(30)
        for row in make_trades(f"t{trader}", day, rng.randint(1, 3), 1)
    ]
    trades += [
        row for day in range(40) for row in make_trades("large", day, 2, 1000)
    ] + make_trades("proxy", 35, 60, 1)
    deposits = [make_event("d", 30 * DAY, account="t1", size=10**6)]
    data_dir = feeds(
        trades=trades,
        transfers=deposits,
        account_owners=[{"id": "proxy", "owner": "t0"}],
    )
    scored_df = unusual_account_days(spark, data_dir)
    assert scored_df.count() == 31 * 40
    flagged = collect_sorted_rows(
        scored_df.where("flagged AND past_days >= 10"), "account", "past_days", "signal"
    )
    assert flagged == [("t0", 35, "trades"), ("t1", 30, "margin_moved")]
