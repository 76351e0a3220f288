"""Daily aggregates with exact distinct wallet counts, restated for arbitrarily late data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from walletscore.sources.store import Batch, Table, TableStore

DAYS = Table("days", keys=("date",))


def add_to_totals(
    batch: Batch, table: Table, df: DataFrame, totals: Mapping[str, Column]
) -> None:
    """Merge ``df`` into a keyed table of additive ``totals`` and a distinct count of non-null ``wallets``.

    Only keys present in ``df`` are upserted, and the key columns must include ``date``. An auxiliary table
    tracks the wallets seen for each key, so a wallet that reappears in a later batch is not double-counted.
    """
    key_wallets = df.where(col("wallet").isNotNull()).select(*table.keys, "wallet")
    new_wallets = batch.add_unseen(
        Table(f"{table.name}_wallets", day="unix_date(date)"), key_wallets
    )
    batch_totals = df.groupBy(*table.keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    changes = batch_totals.unionByName(
        new_wallets.groupBy(*table.keys).agg(count("*").alias("wallets")),
        allowMissingColumns=True,
    )
    stored_totals = batch.store.read(
        table, like=changes, matching=batch_totals.select(*table.keys)
    )
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in (*totals, "wallets"))
    batch.write(
        table, changes.unionByName(stored_totals).groupBy(*table.keys).agg(*sum_exprs)
    )


class DailyTable:
    """A persisted table of transaction and distinct wallet counts per date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def table(self) -> DataFrame:
        """Return the current row for each date."""
        return self.store.read(DAYS)

    def load(self, load_id: int, transactions: DataFrame) -> None:
        """Apply an incremental load and restate the affected dates. Skip it if ``load_id`` was already applied."""
        if not self.store.has(load_id):
            with self.store.batch(load_id) as batch:
                add_to_totals(batch, DAYS, transactions, {"transactions": count("*")})


def detect_restatements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label each date in ``current`` as ``new``, ``kept`` or ``restated`` relative to ``previous``."""
    previous_count = col("transactions_before")
    added_count = col("transactions") - zeroifnull(previous_count)
    outcome = (
        when(previous_count.isNull(), "new")
        .when(added_count == 0, "kept")
        .otherwise("restated")
    )
    joined = current.join(
        previous.select("date", col("transactions").alias("transactions_before")),
        "date",
        "left",
    )
    return joined.select(
        *current.columns,
        added_count.alias("added_transactions"),
        outcome.alias("outcome"),
    )
