"""Daily collateral coverage of debts, and stress tests based on historical weekly price moves."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from walletscore.functions.times import (
    MICROS_PER_DAY,
    timestamp_literal,
    utc_date,
    count_full_periods,
)
from walletscore.operators.activity import sums
from walletscore.operators.ledger import (
    ACCOUNT_KEYS,
    BOOKED,
    COLLATERAL,
    DEBT,
    closing_balances,
    clean_quotes,
    with_price,
)
from walletscore.scale.skew import BROADCAST_ROWS, salted_join
from walletscore.sources.workspace import materialize

# Minimum collateral-to-debt ratio that counts as healthy.
HEALTHY_COVERAGE = 1.5
# Debt must exceed collateral by more than this for a wallet to count as underwater.
NEGLIGIBLE_SHORTFALL = 0.001
SHOCK_DAYS = 7

# Scenarios are processed in blocks to limit each broadcast to this many prices.
PRICES_PER_BLOCK = 4_000_000
_VALUES_PER_STEP = 1_000_000
_STRESS_SCHEMA = (
    "scenario_date date, tier string, collateral_value double, debt_value double, "
    "underwater_wallets long, shortfall double"
)


def compute_collateral_health(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each wallet's collateral, debt and coverage ratio at closing prices for each day its balances changed.

    ``unpriced_debts`` counts borrowed tokens that have no price. They are excluded from ``debt_value`` and
    set the status to ``unpriced_debt`` unless a worse one applies. ``unbooked_transactions`` counts all
    the wallet's entries that could not be booked. The feed does not identify the collateral seized in a
    liquidation, so liquidations only reduce debt.
    """
    day = date_from_unix_date(count_full_periods(col("hour"), 24).cast("int")).alias(
        "date"
    )
    daily_balances = (
        closing_balances(entries)
        .groupBy(*ACCOUNT_KEYS, day)
        .agg(max_by("balance", "hour").alias("balance"))
    )
    is_debt = (col("side") == DEBT) & (col("balance") > 0)
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("date")
    change_cols = {
        "opened": is_debt.cast("long")
        - lag(is_debt.cast("long"), 1, 0).over(account_window),
        "until": lead("date").over(account_window),
    }
    balances = materialize(daily_balances.withColumns(change_cols), "daily-balances")
    daily_totals = (
        _priced_holdings(balances, quotes)
        .groupBy("wallet", "date")
        .agg(
            *_side_totals(col("balance") * col("price")),
            count(when(is_debt, col("price"))).alias("priced"),
            *sums("opened"),
        )
    )
    unbooked_counts = entries.where(col("status") != BOOKED).groupBy("wallet").count()

    cumulative_window = (
        Window.partitionBy("wallet")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    coverage = try_divide(COLLATERAL, DEBT)
    unpriced_debts = F.sum("opened").over(cumulative_window) - col("priced")
    status = (
        when(coverage < 1, "undercollateralized")
        .when(coverage < HEALTHY_COVERAGE, "at_risk")
        .when(unpriced_debts > 0, "unpriced_debt")
        .when(col(DEBT) > 0, "healthy")
        .otherwise("no_debt")
    )
    return (
        daily_totals.join(unbooked_counts, "wallet", "left")
        .fillna(0)
        .select(
            "wallet",
            "date",
            col(COLLATERAL).alias("collateral_value"),
            col(DEBT).alias("debt_value"),
            coverage.alias("coverage"),
            F.min(coverage).over(cumulative_window).alias("lowest_coverage"),
            status.alias("status"),
            unpriced_debts.alias("unpriced_debts"),
            col("count").alias("unbooked_transactions"),
        )
    )


def run_stress_test(
    entries: DataFrame,
    quotes: DataFrame,
    tiers: DataFrame,
    as_of: datetime,
    prices_per_block: int = PRICES_PER_BLOCK,
) -> DataFrame:
    """Revalue each ``tier``'s final balances per quote date, applying the prior week's returns to current prices.

    Tokens with no price at ``as_of`` are valued at 0, and those missing a price at either end of the week are not
    shocked. Each task multiplies its wallets' balances by the price matrix and emits only totals.
    """
    dates = sorted(
        day
        for (day,) in quotes.select(utc_date("quoted_at")).dropna().distinct().collect()
    )
    tokens = clean_quotes(quotes).select("token").distinct()
    current_prices = materialize(
        with_price(
            tokens, quotes, timestamp_literal(as_of), spread_by="token"
        ).dropna(),
        "current-prices",
    )

    final_balances = (
        closing_balances(entries)
        .groupBy(*ACCOUNT_KEYS)
        .agg(max_by("balance", "hour").alias("balance"))
    )
    open_balances = materialize(
        final_balances.where(col("balance") > 0), "final-balances"
    )
    # The inner join caps each wallet at one position per quoted token, however many unquoted tokens it holds.
    positions = (
        salted_join(
            open_balances, current_prices, ["token"], spread_by="wallet", how="inner"
        )
        .groupBy("wallet", "token")
        .agg(*_side_totals(col("balance")))
        .groupBy("wallet")
        .agg(collect_list(struct("token", COLLATERAL, DEBT)).alias("positions"))
    )
    portfolios = materialize(
        tiers.join(positions, "wallet", "left").select("tier", "positions"),
        "portfolios",
    )

    block_size = max(prices_per_block // max(current_prices.count(), 1), 1)
    date_blocks = (
        dates[start : start + block_size]
        for start in range(0, max(len(dates), 1), block_size)
    )
    partial_totals = (
        portfolios.mapInArrow(
            partial(
                _tier_totals,
                block,
                _broadcast_scenario_prices(current_prices, quotes, block),
            ),
            _STRESS_SCHEMA,
        )
        for block in date_blocks
    )
    aggs = sums("collateral_value", "debt_value", "underwater_wallets", "shortfall")
    return (
        reduce(DataFrame.union, partial_totals)
        .groupBy("scenario_date", "tier")
        .agg(*aggs)
    )


def _side_totals(amount: Column) -> list[Column]:
    return [
        zeroifnull(F.sum(when(col("side") == side, amount))).alias(side)
        for side in (COLLATERAL, DEBT)
    ]


def _day_start_micros(day: Column) -> Column:
    return unix_date(day).cast("long") * MICROS_PER_DAY


def _priced_holdings(balances: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join ``_daily_holdings`` to daily closing prices, using a broadcast join if the price table is small enough."""
    tokens = materialize(
        clean_quotes(quotes).select("token", lit(True).alias("quoted")).distinct(),
        "tokens",
    )
    dates = materialize(balances.select("date").distinct(), "dates")
    close_ts = timestamp_micros(_day_start_micros(col("date") + 1))
    if tokens.count() * max(dates.count(), 1) > BROADCAST_ROWS:
        holdings = materialize(
            _daily_holdings(
                salted_join(balances, tokens, ["token"], spread_by="wallet")
            ),
            "holdings",
        )
        return with_price(holdings, quotes, close_ts, spread_by="wallet")
    prices = with_price(
        dates.crossJoin(broadcast(tokens.select("token"))),
        quotes,
        close_ts,
        spread_by="date",
    )
    holdings = _daily_holdings(balances.join(broadcast(tokens), "token", "left"))
    return holdings.join(
        broadcast(materialize(prices, "closing-prices")), ["token", "date"], "left"
    )


def _daily_holdings(balances: DataFrame) -> DataFrame:
    """Return one row per open balance in a quoted token for each active day of a wallet.

    An extra row per day holds the net number of debts ``opened``. Data is shuffled as one row per wallet
    and day, and only then is each balance forward-filled ``until`` its next change.
    """
    holding = when(
        col("quoted") & (col("balance") > 0),
        struct("token", "side", "balance", "until"),
    )
    wallet_window = Window.partitionBy("wallet").orderBy("date")
    unbounded_window = wallet_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_index = coalesce(
        array_position("dates", col("held.until")).cast("int"), size("dates") + 1
    )
    is_summary_row = col("held").isNull()
    effective_dates = F.slice(
        "dates",
        col("place"),
        when(is_summary_row, 1).otherwise(end_index - col("place")),
    )
    return (
        balances.groupBy("wallet", "date")
        .agg(*sums("opened"), collect_list(holding).alias("changed"))
        .withColumns(
            {
                "dates": collect_list("date").over(unbounded_window),
                "place": row_number().over(wallet_window),
            }
        )
        .withColumn("held", explode(concat(array(lit(None)), "changed")))
        .withColumn("opened", when(is_summary_row, col("opened")))
        .select(
            "wallet",
            explode(effective_dates).alias("date"),
            "opened",
            "held.token",
            "held.side",
            "held.balance",
        )
    )


def _broadcast_scenario_prices(
    current_prices: DataFrame, quotes: DataFrame, dates: Sequence[date]
) -> Broadcast:
    """Broadcast the tokens in ascending order and their token-by-scenario price matrix."""
    scenario_date = explode(lit([str(day) for day in dates]).cast("array<date>"))
    price_lookups = (
        current_prices.withColumnRenamed("price", "current")
        .withColumn("date", scenario_date)
        .withColumn("days_before", explode(lit([0, SHOCK_DAYS])))
    )
    lookup_ts = timestamp_micros(_day_start_micros(col("date") - col("days_before")))
    end_price, start_price = (
        F.max(when(col("days_before") == days, col("price")))
        for days in (0, SHOCK_DAYS)
    )
    shocked_prices = (
        with_price(price_lookups, quotes, lookup_ts, spread_by="date")
        .groupBy("token", "date")
        .agg(
            (F.max("current") * coalesce(end_price / start_price, lit(1.0))).alias(
                "price"
            )
        )
        .toArrow()
        .sort_by([("token", "ascending"), ("date", "ascending")])
    )
    tokens = shocked_prices["token"].unique()
    prices = shocked_prices["price"].to_numpy().reshape(len(tokens), len(dates))
    return current_prices.sparkSession.sparkContext.broadcast((tokens, prices))


def _tier_totals(
    dates: Sequence[date], scenarios: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens, prices = scenarios.value
    totals = defaultdict(lambda: np.zeros((4, len(dates))))
    chunk_size = max(_VALUES_PER_STEP // max(*prices.shape, 1), 1)
    for batch in batches:
        for tier in batch["tier"].unique():
            portfolios = batch["positions"].filter(pc.equal(batch["tier"], tier))
            for start in range(0, len(portfolios), chunk_size):
                totals[tier.as_py()] += _compute_exposure(
                    portfolios[start : start + chunk_size], tokens, prices
                )
    for tier, (collateral, debt, underwater_counts, shortfall) in totals.items():
        key_cols = {
            "scenario_date": pa.array(dates, pa.date32()),
            "tier": pa.repeat(tier, len(dates)),
        }
        value_cols = {"collateral_value": collateral, "debt_value": debt}
        yield pa.record_batch(
            key_cols
            | value_cols
            | {
                "underwater_wallets": underwater_counts.astype(int),
                "shortfall": shortfall,
            }
        )


def _compute_exposure(
    portfolios: pa.ListArray, tokens: pa.Array, prices: np.ndarray
) -> np.ndarray:
    """Return the total collateral, debt, underwater wallet count and shortfall for each scenario."""
    position_tokens, *amounts = portfolios.flatten().flatten()
    wallet_indices = np.repeat(
        np.arange(len(portfolios)), portfolios.value_lengths().fill_null(0).to_numpy()
    )
    balances = np.zeros((2, len(portfolios), len(tokens)))
    balances[:, wallet_indices, pc.index_in(position_tokens, tokens).to_numpy()] = [
        amount.to_numpy() for amount in amounts
    ]
    collateral, debt = balances
    net_debt = (debt - collateral)[debt.any(axis=1)] @ prices
    is_underwater = net_debt > NEGLIGIBLE_SHORTFALL
    return np.array(
        [
            *balances.sum(axis=1) @ prices,
            is_underwater.sum(axis=0),
            net_debt.sum(axis=0, where=is_underwater),
        ]
    )
