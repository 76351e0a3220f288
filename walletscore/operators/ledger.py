"""The credit ledger: deduplicated credit transactions valued at point-in-time prices, and the resulting balances.

An account is one ``side`` of a wallet in one token: its collateral (deposits minus withdrawals) or its
debt (borrows minus repayments and liquidations). Balances accumulate in time order, inflows first on ties,
and are floored at 0, since interest makes outflows exceed inflows.
"""

from __future__ import annotations

import math
import sys
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    max_by,
    struct,
    when,
    zeroifnull,
)

from walletscore.functions.actions import ACCOUNTING_KEYWORDS, OTHER
from walletscore.functions.numeric import clip
from walletscore.functions.text import normalize_token
from walletscore.functions.times import epoch_hour, timestamp_literal
from walletscore.operators.cleaning import (
    clean_transactions,
    deduplicate_feed,
    filter_by_categories,
)
from walletscore.scale.as_of import as_of_join
from walletscore.scale.filters import filter_without_pushdown
from walletscore.scale.skew import BROADCAST_ROWS, salted_join
from walletscore.sources.workspace import materialize

BOOKED = "booked"
UNKNOWN_TOKEN = "unknown"
COLLATERAL, DEBT = "collateral", "debt"
# The transaction kinds that affect each side; the first increases its balance.
SIDES = {COLLATERAL: ("deposit", "withdraw"), DEBT: ("borrow", "repay", "liquidation")}
ACCOUNT_KEYS = ("wallet", "token", "side")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ACCOUNT_HOUR_KEYS = (*ACCOUNT_KEYS, "hour")
# Balances use fixed-point integer units, so a repaid debt is exactly 0 and small amounts added to very
# large ones are not lost to rounding.
UNITS_TYPE = "decimal(38,0)"
_UNIT_PLACES, _USABLE_DIGITS = 12, 36


def build_ledger_entries(feed: DataFrame, side: str | None = None) -> DataFrame:
    """Deduplicate the raw feed and return each credit transaction with its ``kind`` and ``status``.

    The status is the first of ``no_wallet``, ``bad_amount`` (infinite or not positive) and ``no_time`` that
    applies, otherwise ``booked``. Timestamps that are unparseable or not after the Unix epoch become null.
    A blank token becomes ``unknown``. If ``side`` is given, other kinds are filtered out before any shuffle.
    """
    if side:
        feed = filter_by_categories(feed, SIDES[side], ACCOUNTING_KEYWORDS)
    cleaned = clean_transactions(
        deduplicate_feed(feed), _EPOCH, category_words=ACCOUNTING_KEYWORDS
    )
    ts = when(col("ts") > timestamp_literal(_EPOCH), col("ts"))
    status = (
        when(col("wallet") == "", "no_wallet")
        .when(~_is_finite_positive("amount"), "bad_amount")
        .when(ts.isNull(), "no_time")
        .otherwise(BOOKED)
    )
    return filter_without_pushdown(cleaned, col("action_category") != OTHER).select(
        "tx_id",
        "wallet",
        col("action_category").alias("kind"),
        _normalized_token().alias("token"),
        "amount",
        ts.alias("ts"),
        status.alias("status"),
    )


def with_entry_values(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the token's as-of ``price`` and, for booked entries, their ``value``. Expects materialised entries."""
    value = when(col("status") == BOOKED, col("amount") * col("price"))
    return with_price(entries, quotes, "ts", spread_by="tx_id").withColumn(
        "value", value
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Normalise tokens to match the ledger and keep quotes with a known token and a finite, positive price."""
    return quotes.withColumn("token", _normalized_token()).where(
        _is_finite_positive("price") & (col("token") != UNKNOWN_TOKEN)
    )


def with_price(
    df: DataFrame, quotes: DataFrame, at: Column | str, spread_by: Column | str
) -> DataFrame:
    """As-of join the latest valid ``price`` per ``token``, with no staleness limit. Ties go to the highest quote id."""
    price_updates = clean_quotes(quotes).withColumns(
        {"since": col("quoted_at"), "state": struct("quote_id", "price")}
    )
    return (
        as_of_join(df, price_updates, ["token"], at, spread_by)
        .withColumn("price", col("state.price"))
        .drop("state")
    )


def estimate_implied_prices(entries: DataFrame) -> DataFrame:
    """Estimate each known token's ``price`` in units of the most used token, with ``transactions`` as the sample size.

    No price feed is needed: a typical transaction is assumed to have the same value in every token, so
    prices are the inverse ratios of the geometric mean amounts. Estimates from small samples are unreliable.
    """
    valid = entries.where(
        _is_finite_positive("amount") & (col("token") != UNKNOWN_TOKEN)
    )
    per_token = valid.groupBy("token").agg(
        count("*").alias("transactions"), avg(log("amount")).alias("size")
    )
    token_stats = materialize(per_token, "token-sizes")
    (base_log_size,) = token_stats.agg(
        max_by("size", struct("transactions", "token"))
    ).first()
    return token_stats.select(
        "token", exp(lit(base_log_size) - col("size")).alias("price"), "transactions"
    )


def closing_balances(entries: DataFrame) -> DataFrame:
    """Return each account's closing ``balance`` in tokens for every epoch ``hour`` in which it had activity."""
    closing = greatest(col("opening") + col("net"), col("net") - col("lowest"))
    return _aggregate_hourly_balances(_with_balance_changes(entries)).select(
        *_ACCOUNT_HOUR_KEYS, (closing.cast("double") / col("scale")).alias("balance")
    )


def running_balances(entries: DataFrame) -> DataFrame:
    """Return booked entries with their signed ``change``, prior ``balance`` and total prior inflows (``added``).

    All three are in fixed-point units. Entries are summed per hour and hours per account, so a
    high-volume account is spread across partitions.
    """
    changes = _with_balance_changes(entries)
    opening_balances = _aggregate_hourly_balances(changes).select(
        *_ACCOUNT_HOUR_KEYS, "opening", "added_earlier"
    )
    balance = greatest(col("opening") + col("net"), col("net") - col("lowest"))
    prior_inflows = col("added_earlier") + col("added")
    # Re-add the status as a literal to avoid shuffling it.
    joined = changes.join(opening_balances, list(_ACCOUNT_HOUR_KEYS)).withColumn(
        "status", lit(BOOKED)
    )
    return joined.select(
        *entries.columns,
        "side",
        "hour",
        "change",
        balance.alias("balance"),
        prior_inflows.alias("added"),
    )


def _with_balance_changes(entries: DataFrame) -> DataFrame:
    """Add each booked entry's signed ``change`` and running totals over earlier entries in its account and hour.

    The totals are the ``net`` change, its running minimum (``lowest``) and the sum of inflows (``added``).
    """
    kind, amount = col("kind"), col("amount")
    side = coalesce(*(when(kind.isin(*kinds), name) for name, kinds in SIDES.items()))
    is_inflow = kind.isin(*(kinds[0] for kinds in SIDES.values()))
    booked_entries = entries.where(col("status") == BOOKED).withColumns(
        {"side": side, "hour": epoch_hour("ts")}
    )
    booked_entries = booked_entries.dropna(subset="side")

    units = greatest(least(amount, "ceiling") * col("scale"), lit(1.0)).cast(UNITS_TYPE)
    hour_window = Window.partitionBy(*_ACCOUNT_HOUR_KEYS).orderBy(
        "ts", ~is_inflow, "tx_id", kind, amount
    )
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {"net": F.sum("change"), "added": F.sum(greatest("change", lit(0)))}
    return (
        _with_scale(booked_entries, is_inflow)
        .withColumn("change", when(is_inflow, units).otherwise(lit(0) - units))
        .withColumns(
            {
                name: zeroifnull(total.over(preceding_window))
                for name, total in sums.items()
            }
        )
        .withColumn(
            "lowest",
            F.min("net").over(
                hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )


def _with_scale(entries: DataFrame, is_inflow: Column) -> DataFrame:
    """Add ``scale`` (units per token) and a ``ceiling`` that caps amounts whose sum could overflow.

    The scale is as precise as the account's sums allow, and an outflow can never remove more than total
    inflows. Only accounts with very large amounts need either limit, so the lookup table holds only those.
    """

    def max_decimal_places(max_amount: Column) -> Column:
        return floor(_USABLE_DIGITS - log10(max_amount) - log10("entries"))

    ceiling = clip(2 * col("volume"), 1.0, sys.float_info.max)
    limits = (
        entries.groupBy(*ACCOUNT_KEYS)
        .agg(
            count("*").alias("entries"),
            F.sum(when(is_inflow, col("amount"))).alias("volume"),
            F.max("amount").alias("largest"),
        )
        .where(max_decimal_places(greatest(ceiling, "largest")) < _UNIT_PLACES)
        .select(
            *ACCOUNT_KEYS,
            ceiling.alias("ceiling"),
            max_decimal_places(ceiling).alias("places"),
        )
    )
    limits = materialize(limits, "account-limits")
    if limits.count() <= BROADCAST_ROWS:
        joined = entries.repartition(*_ACCOUNT_HOUR_KEYS).join(
            broadcast(limits), list(ACCOUNT_KEYS), "left"
        )
    else:
        joined = salted_join(entries, limits, ACCOUNT_KEYS, spread_by="hour")
    return joined.withColumn(
        "scale", F.pow(10, least("places", lit(_UNIT_PLACES)))
    ).drop("places")


def _aggregate_hourly_balances(changes: DataFrame) -> DataFrame:
    """Compute hourly ``net`` change, its ``lowest`` value, ``opening`` balance and prior inflows (``added_earlier``)."""
    preceding_window = (
        Window.partitionBy(*ACCOUNT_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_net = col("net_earlier")
    return (
        changes.groupBy(*_ACCOUNT_HOUR_KEYS)
        .agg(
            F.sum("change").alias("net"),
            F.sum(greatest("change", lit(0))).alias("added"),
            F.min(col("net") + col("change")).alias("lowest"),
            F.max("scale").alias("scale"),
        )
        .withColumns(
            {
                f"{name}_earlier": zeroifnull(F.sum(name).over(preceding_window))
                for name in ("net", "added")
            }
        )
        # A balance floored at 0 equals the running sum minus min(its running minimum, 0).
        .withColumn(
            "opening",
            prior_net
            - least(F.min(prior_net + col("lowest")).over(preceding_window), lit(0)),
        )
    )


def _normalized_token() -> Column:
    return coalesce(normalize_token("token"), lit(UNKNOWN_TOKEN))


def _is_finite_positive(column_name: str) -> Column:
    return (col(column_name) > 0) & (col(column_name) < math.inf)
