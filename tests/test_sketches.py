"""Compare sketch estimates with exact results, at a cardinality well beyond the sketches' exact mode."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from perplake.functions.periods import DAY
from perplake.plans.sketches.traders import (
    approx_daily_traders,
    approx_market_overlap,
    approx_trader_rollup,
)
from perplake.plans.sketches.trades import (
    approx_heavy_traders,
    approx_trade_size_quantiles,
)
from tests.builders import hex_of, write_feeds

JOBS = (
    approx_daily_traders,
    approx_market_overlap,
    approx_trader_rollup,
    approx_heavy_traders,
    approx_trade_size_quantiles,
)


@pytest.fixture(scope="module")
def trades() -> pd.DataFrame:
    rng, count = np.random.default_rng(11), 150_000
    accounts = np.where(
        rng.random(count) < 0.5, rng.zipf(1.6, count), rng.integers(0, 200_000, count)
    )
    pdf = pd.DataFrame(
        {
            "id": np.arange(count).astype(str),
            "account": accounts.astype(str),
            "asset": rng.choice(
                ["A", "B", "C", "rare"], count, p=[0.6, 0.3, 0.0998, 0.0002]
            ),
            "ts": rng.choice(
                [0, 1, 30, 31, 90], count, p=[0.4, 0.0001, 0.2999, 0.2, 0.1]
            )
            * DAY,
            "size": rng.lognormal(10, 2, count).astype(int)
            * rng.choice([-1, 1], count),
        }
    )
    return pdf.assign(
        month_start=pd.to_datetime(pdf.ts, unit="s")
        .dt.to_period("M")
        .dt.start_time.dt.date
    )


@pytest.fixture(scope="module")
def data_dir(spark, trades, tmp_path_factory) -> str:
    raw_pdf = trades.assign(
        asset=trades.asset.map(hex_of),
        size=trades["size"].astype(str) + "0" * 18,
        price="1" + "0" * 18,
    )
    rows = raw_pdf.drop(columns="month_start").to_dict("records")
    invalid_rows = [
        {"id": "no account", "ts": 5 * DAY, "asset": hex_of("A")},
        {"id": "bad asset", "ts": 0, "asset": "0x4"},
    ]
    return write_feeds(
        tmp_path_factory.mktemp("crowd"),
        trades=[*rows, *rows[:10] * 500, *invalid_rows],
    )


def close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_daily_traders(spark, trades, data_dir):
    days = sorted(approx_daily_traders(spark, data_dir).collect())
    assert [day.ts for day in days] == sorted(trades.ts.unique())
    assert [day.cumulative_traders for day in days] == sorted(
        day.cumulative_traders for day in days
    )
    for day in days:
        assert close(day.unique_traders, trades[trades.ts == day.ts].account.nunique())
        assert close(
            day.cumulative_traders, trades[trades.ts <= day.ts].account.nunique()
        )


def test_trader_rollup(spark, trades, data_dir, tmp_path):
    levels = {
        "month_asset": {},
        "month": {"asset": ""},
        "asset": {"month_start": ""},
        "all": {"asset": "", "month_start": ""},
    }
    exact = {
        (level, month or None, asset or None): (len(group), group.account.nunique())
        for level, rolled_up_columns in levels.items()
        for (month, asset), group in trades.assign(**rolled_up_columns).groupby(
            ["month_start", "asset"]
        )
    }
    estimates = approx_trader_rollup(spark, data_dir, str(tmp_path)).collect()
    assert len(estimates) == len(exact)
    for *group_key, trade_count, trader_count in estimates:
        assert trade_count == exact[tuple(group_key)][0]
        assert close(trader_count, exact[tuple(group_key)][1])
    assert list((tmp_path / "trader_sketches").rglob("*.parquet"))


def test_market_overlap(spark, trades, data_dir):
    traders_by_asset = trades.groupby("asset").account.agg(set)
    pairs = sorted(approx_market_overlap(spark, data_dir).collect())
    assert [pair[:2] for pair in pairs] == list(combinations(traders_by_asset.index, 2))
    for asset_a, asset_b, approx_union, approx_intersection in pairs:
        exact_union = len(traders_by_asset[asset_a] | traders_by_asset[asset_b])
        assert close(approx_union, exact_union)
        assert close(
            approx_intersection,
            len(traders_by_asset[asset_a] & traders_by_asset[asset_b]),
            exact_union,
        )
        assert 0 <= approx_intersection <= approx_union


def test_size_quantiles(spark, trades, data_dir):
    exact = {
        key: sorted(group["size"].abs())
        for key, group in trades.groupby(["asset", "month_start"])
    }
    estimates = approx_trade_size_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        sizes = exact[row.asset, row.month_start]
        assert (row.trades, row.largest) == (len(sizes), sizes[-1])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = math.floor((quantile - 0.005) * len(sizes))
            max_rank = math.ceil((quantile + 0.005) * len(sizes))
            assert sizes[max(min_rank, 1) - 1] <= estimate <= sizes[max_rank - 1]


def test_heavy_traders(spark, trades, data_dir):
    counts = trades.groupby(["asset", "account"]).size()
    totals = trades.groupby("asset").size()
    heavy_hitters = {
        (row.asset, row.account): row
        for row in approx_heavy_traders(spark, data_dir).collect()
    }
    shares = counts / totals
    assert (
        set(shares[shares >= 0.01].index)
        <= set(heavy_hitters)
        <= set(shares[shares >= 0.005].index)
    )
    for key, row in heavy_hitters.items():
        assert row.asset_trades == totals[row.asset]
        assert abs(row.estimated_trades - counts[key]) <= 0.005 * row.asset_trades


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
