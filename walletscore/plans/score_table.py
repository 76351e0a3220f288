"""The published score table that scoring runs are upserted into, and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, now, when

from walletscore.operators.scoring import SCORE_COLUMNS
from walletscore.sources.store import Table, TableStore
from walletscore.sources.workspace import materialize

SCORES = Table("scores", keys=("wallet",), bucketed_by=("wallet",))
CHANGE_LOG = Table("change_log")


class ScoreTable:
    """Stores the current score and risk category for each wallet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def table(self) -> DataFrame:
        """Return the current scores."""
        return self.store.read(SCORES)

    def change_log(self) -> DataFrame:
        """Return every insert and update, with its previous values and ``merged_at`` timestamp."""
        return self.store.read(CHANGE_LOG)

    def merge(self, scores: DataFrame) -> DataFrame:
        """Upsert a scoring run by wallet and return every wallet with its previous values and ``outcome``.

        Only ``inserted`` and ``updated`` wallets are written, so repeating a merge is a no-op.
        Wallets missing from the run stay ``unchanged``.
        """
        incoming = scores.select("wallet", *SCORE_COLUMNS)
        stored = self.store.read(SCORES, like=incoming).toDF(
            "wallet", "previous_score", "previous_category"
        )
        merged = incoming.join(stored, "wallet", "full").withColumns(
            {
                "credit_score": coalesce("credit_score", "previous_score"),
                "risk_category": coalesce("risk_category", "previous_category"),
            }
        )
        same_score = col("credit_score") == col("previous_score")
        outcome = (
            when(col("previous_score").isNull(), "inserted")
            .when(
                same_score & (col("risk_category") == col("previous_category")),
                "unchanged",
            )
            .otherwise("updated")
        )
        outcomes = materialize(merged.withColumn("outcome", outcome), "score-merge")
        changes = outcomes.where(col("outcome") != "unchanged")
        if not changes.isEmpty():
            with self.store.batch() as batch:
                batch.write(SCORES, changes.select(*incoming.columns))
                batch.write(CHANGE_LOG, changes.withColumn("merged_at", now()))
        return outcomes
