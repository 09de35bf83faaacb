from decimal import Decimal
from random import Random

import pytest

from perplake.functions.periods import DAY
from perplake.operators import joins
from perplake.plans.risk.backtest import liquidation_alert_backtest
from perplake.plans.risk.cascades import liquidation_cascades
from perplake.plans.risk.historical import value_at_risk
from perplake.plans.risk.liquidation import liquidation_price_solved, liquidation_prices
from perplake.plans.risk.shocks import price_shock_exposure
from tests.builders import encode_row, make_event, collect_sorted_rows
from tests.measuring import measured

SETTINGS = {
    "min_keeper_fee": 2,
    "max_keeper_fee": 1000,
    "liquidation_buffer_ratio": Decimal("0.0025"),
    "liquidation_fee_ratio": Decimal("0.0035"),
    "skew_scale": 1_000_000,
    "liquidation_premium_multiplier": 1,
}
MARKETS = {
    "ETH": SETTINGS,
    "thin": SETTINGS | {"skew_scale": 500},
    "greedy keeper": SETTINGS
    | {"liquidation_fee_ratio": 2, "min_keeper_fee": 3900, "max_keeper_fee": 4100},
    "cap below floor": SETTINGS | {"max_keeper_fee": 1},
}


def position(
    account: str,
    size,
    estimated_price=None,
    margin=1000,
    market_key: str = "ETH",
    block: int = 1,
) -> dict:
    position_struct = encode_row(size=size, margin=margin, last_price=2000)
    details = encode_row(
        market_key=market_key,
        pos=position_struct,
        accrued_funding=-10,
        liquidation_price=estimated_price,
    )
    return {"block": block, "market": "m", "account": account, **details}


def make_chain_blocks() -> list[dict]:
    settings_by_market = {
        **MARKETS,
        "no scale": SETTINGS | {"skew_scale": 0},
        "no cap": SETTINGS | {"max_keeper_fee": None},
    }
    return [
        {
            "block": 1,
            "ts": 1,
            "settings": [
                encode_row(market_key=key, **values)
                for key, values in settings_by_market.items()
            ],
        }
    ]


def compute_remaining_margin(
    price: float, size: float, margin: float, market_key: str
) -> float:
    settings = {name: float(value) for name, value in MARKETS[market_key].items()}
    premium = (
        size**2
        / settings["skew_scale"]
        * price
        * settings["liquidation_premium_multiplier"]
    )
    keeper_fee = min(
        max(
            price * abs(size) * settings["liquidation_fee_ratio"],
            settings["min_keeper_fee"],
        ),
        settings["max_keeper_fee"],
    )
    return (
        margin
        - 10
        + (price - 2000) * size
        - premium
        - keeper_fee
        - price * abs(size) * settings["liquidation_buffer_ratio"]
    )


@pytest.fixture
def random_positions(feeds) -> tuple[str, dict]:
    rng = Random(5)
    cases = {
        str(i): (
            rng.choice([1, 1, -1]) * rng.choice([Decimal("0.125"), 1, 1, 10, 499, 600]),
            rng.randint(1900, 2100),
            Decimal(
                rng.choice(
                    [
                        rng.randint(0, 300),
                        rng.randint(3950, 4080),
                        rng.randint(0, 50_000),
                    ]
                )
            )
            + Decimal("0.377"),
            rng.choice(list(MARKETS)),
        )
        for i in range(600)
    }
    return (
        feeds(
            chain_blocks=make_chain_blocks(),
            position_details=[
                position(account, *case) for account, case in cases.items()
            ],
        ),
        cases,
    )


def test_liquidation_prices_match_known_values(spark, feeds):
    details = [
        position("long", 10, 1900),
        position("short", -10, 2100),
        position("safe", 10, 1900, margin=10_000),
        position("under water", 10, 1500),
        position("zero estimate", 10, 0),
        position("closed", 0, 1900),
        *(
            position(key, 10, 1900, market_key=key)
            for key in ("no cap", "no scale", "no settings")
        ),
    ]
    prices_df = liquidation_prices(
        spark, feeds(chain_blocks=make_chain_blocks(), position_details=details)
    )
    assert collect_sorted_rows(prices_df, "account", "exact_price", "bracketed") == [
        ("long", pytest.approx(1912.35), True),
        *(
            (account, None, False)
            for account in ("no cap", "no scale", "no settings", "safe")
        ),
        ("short", pytest.approx(2086.56), True),
        ("under water", pytest.approx(1575), False),
        ("zero estimate", 0, False),
    ]


def test_liquidation_prices_match_exhaustive_grid_search(spark, random_positions):
    data_dir, cases = random_positions
    results = liquidation_prices(spark, data_dir).collect()
    assert len(results) == len(cases)
    assert sum(row.bracketed for row in results) > 30
    for row in results:
        size, estimated_price, margin, market_key = cases[row.account]
        grid = (estimated_price * (1 + step / 10_000) for step in range(-500, 501))
        liquidating_prices = [
            price
            for price in grid
            if compute_remaining_margin(price, float(size), float(margin), market_key)
            < 0
        ]
        assert row.exact_price == (max if size > 0 else min)(
            liquidating_prices, default=None
        )
        assert row.bracketed == (0 < len(liquidating_prices) < 1001)


def test_remaining_margin_changes_sign_at_solved_price(spark, random_positions):
    data_dir, cases = random_positions
    results = liquidation_price_solved(spark, data_dir).collect()
    assert len(results) == len(cases)
    for row in results:
        size, _, margin, market_key = cases[row.account]
        bounds = (
            (row.solved_price * (1 - 1e-7), row.solved_price * (1 + 1e-7))
            if row.solved
            else ()
        )
        negative_at_zero, negative_at_max, *negative_at_bounds = (
            compute_remaining_margin(p, float(size), float(margin), market_key) < 0
            for p in (0, 2e6, *bounds)
        )
        assert row.solved == (negative_at_zero != negative_at_max)
        assert (
            sorted(negative_at_bounds) == [False, True]
            if row.solved
            else row.solved_price is None
        )


def test_solves_only_current_positions_with_valid_settings(spark, feeds):
    details = [
        position("past", 10, block=0),
        position("unknown", 10, market_key="no settings"),
        position("a", 10, margin=None),
    ]
    solved_df = liquidation_price_solved(
        spark, feeds(chain_blocks=make_chain_blocks(), position_details=details)
    )
    assert collect_sorted_rows(solved_df, "account", "solved", "solved_price") == [
        ("a", False, None),
        ("unknown", False, None),
    ]


def test_shock_exposure_includes_positions_at_exact_liquidation_price(spark, feeds):
    headers = [
        {"block": 1, "ts": 1, "markets": [encode_row(market_key="ETH", price=100)]}
    ]
    details = [position("long", 2, 110), position("short", -3, 110)]
    exposure_df = price_shock_exposure(
        spark,
        feeds(chain_blocks=headers, position_details=details),
        shocks_pct=(9, 10, 11),
    )
    assert collect_sorted_rows(
        exposure_df, "shock_pct", "positions_hit", "size_hit"
    ) == [(9, 1, 2), (10, 2, 5), (11, 1, 3)]


def test_liquidations_exactly_one_hour_apart_belong_to_same_cascade(spark, feeds):
    liquidations = [
        ("b", 100, "x", 9),
        ("a", 100, "x", None),
        ("c", 3_700, None, 7),
        ("d", 7_301, "y", 5),
    ]
    trades = [
        make_event(
            id,
            ts,
            account=account,
            asset="ETH",
            order_type="Liquidation",
            price=price,
            size=-2,
        )
        for id, ts, account, price in liquidations
    ]
    trades.append(
        make_event(
            "no bridge", 5_000, asset="ETH", order_type="Market", price=1, size=1
        )
    )
    assert collect_sorted_rows(
        liquidation_cascades(spark, feeds(trades=trades * 2))
    ) == [
        ("ETH", 100, 3_700, 3, 1, None, 7, 32),
        ("ETH", 7_301, 7_301, 1, 1, 5, 5, 10),
    ]


def test_alert_triggers_at_exact_threshold_and_expires_after_next_account_trade(
    spark, feeds
):
    def make_position_snapshot(
        account: str, size: int, estimated_price: int | Decimal
    ) -> dict:
        return encode_row(
            block=1,
            market="m",
            account=account,
            market_key="ETH",
            pos=encode_row(size=size),
            liquidation_price=estimated_price,
        )

    def make_trade(
        ts: int,
        price: int | Decimal,
        account: str = "other",
        order_type: str = "Market",
    ) -> dict:
        return make_event(
            str(ts),
            ts,
            market_key="ETH",
            price=price,
            abstract_account=account,
            order_type=order_type,
        )

    epsilon = Decimal("1E-18")
    data_dir = feeds(
        chain_blocks=[{"block": 1, "ts": 10}],
        position_details=[
            make_position_snapshot("long", 1, 100 + 39 * epsilon),
            make_position_snapshot("left", 1, 100),
            make_position_snapshot("short", -1, 120),
        ],
        trades=[
            make_trade(10, 1, "long"),
            make_trade(11, 105 + 41 * epsilon, "left"),
            make_trade(DAY, 105 + 40 * epsilon),
            make_trade(3 * DAY, 100, "long", "Liquidation"),
            make_trade(4 * DAY, 114),
        ],
    )
    columns = (
        "account",
        "next_ts",
        "liquidated",
        "alert_ts",
        "breach_ts",
        "lead_seconds",
    )
    assert collect_sorted_rows(
        liquidation_alert_backtest(spark, data_dir), *columns
    ) == [
        ("left", 11, False, None, None, None),
        ("long", 3 * DAY, True, DAY, 3 * DAY, 2 * DAY),
        ("short", None, False, 4 * DAY, None, None),
    ]


def test_value_at_risk_is_second_worst_loss_of_21_days_with_stakers_as_counterparty(
    spark, feeds
):
    prices = {0: 100, 3: 50, 4: 40, 9: 80, 21: 100}
    trades = [
        make_event(str(day), day * DAY, asset="ETH", price=price)
        for day, price in prices.items()
    ]
    positions = [
        encode_row(
            id=str(size), block=1, account="a", asset="ETH", is_open=True, size=size
        )
        for size in (3, -1)
    ]
    assert collect_sorted_rows(
        value_at_risk(spark, feeds(trades=trades, position_versions=positions))
    ) == [
        (None, 2, 400, pytest.approx(50), pytest.approx(125)),
        ("a", 2, 400, pytest.approx(40), pytest.approx(70)),
    ]


@pytest.mark.parametrize("max_lookup_bytes", [joins.MAX_LOOKUP_BYTES, 0])
def test_value_at_risk_sums_daily_losses_across_assets_with_different_start_dates(
    spark, feeds, monkeypatch, max_lookup_bytes
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    prices = {
        "old": {0: 100, 1: 50, 3: 100},
        "young": {2: 10, 3: 5, 4: 4},
        "newborn": {4: 7},
    }
    sizes = {"a": {"old": 1, "young": 100, "newborn": 1}, "b": {"newborn": -2}}
    trades = [
        make_event(f"{asset}-{day}", day * DAY, asset=asset, price=price)
        for asset, history in prices.items()
        for day, price in history.items()
    ]
    positions = [
        encode_row(
            id=f"{account}-{asset}",
            block=1,
            account=account,
            asset=asset,
            is_open=True,
            size=size,
        )
        for account, portfolio in sizes.items()
        for asset, size in portfolio.items()
    ]
    # On days 1 to 4, account "a" loses 50, 0, 200 - 100 and 80.
    assert collect_sorted_rows(
        value_at_risk(
            spark, feeds(trades=trades, position_versions=positions), tail_days=2
        )
    ) == [
        (None, 4, 521, pytest.approx(-50), pytest.approx(-25)),
        ("a", 3, 507, pytest.approx(80), pytest.approx(90)),
        ("b", 1, 14, 0, 0),
    ]


def test_value_at_risk_peak_task_memory_does_not_scale_with_account_count(spark, feeds):
    trades = [
        make_event(str(day), day * DAY, asset="ETH", price=50 if day % 2 else 100)
        for day in range(1_001)
    ]

    def measure_peak_task_bytes(num_accounts: int) -> int:
        base_position = encode_row(block=1, asset="ETH", is_open=True, size=1)
        positions = [
            base_position | {"id": str(i), "account": str(i)}
            for i in range(num_accounts)
        ]
        data_dir = feeds(trades=trades, position_versions=positions)
        with measured(spark) as metrics:
            risk_by_account = dict(
                collect_sorted_rows(
                    value_at_risk(spark, data_dir), "account", "value_at_risk"
                )
            )
        assert risk_by_account == {None: 100 * num_accounts} | {
            str(i): 50 for i in range(num_accounts)
        }
        return metrics.peak_task_bytes

    assert measure_peak_task_bytes(4_000) < 1.5 * measure_peak_task_bytes(200)
