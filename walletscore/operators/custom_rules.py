"""Categorise contract calls using a user-maintained rule table instead of the built-in keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from walletscore.functions.actions import OTHER
from walletscore.functions.text import normalize
from walletscore.scale.skew import SkewedKeys, salted_join
from walletscore.sources.workspace import materialize
from walletscore.sources.workspace import materialize

MAX_INLINE_RULES = 200
_PREFIX_LENGTH = 4


def apply_action_rules(
    events: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Assign each distinct event the ``rule_id`` and ``category`` of its first matching rule.

    A rule matches if its protocol is null or equals the event's, and its ``match_text`` is a literal
    substring of the action. Rules are ordered by ``rule_order``, then ``rule_id``; those without a
    category or match text are ignored. Up to ``max_inline_rules`` rules are inlined into a single
    expression; larger rule sets are matched with a join.
    """
    valid_rules = rules.withColumn("match_text", normalize("match_text")).where(
        col("category").isNotNull() & (col("match_text") != "")
    )
    calls = events.select(
        "event_id",
        "protocol",
        "action",
        col("action_category").alias("default_category"),
    )
    collected_rules = (
        valid_rules.orderBy("rule_order", "rule_id")
        .limit(max_inline_rules + 1)
        .collect()
    )
    if len(collected_rules) <= max_inline_rules:
        matched = calls.distinct().withColumn("winner", _first_match(collected_rules))
    else:
        matched = _match_by_join(materialize(calls.distinct(), "calls"), valid_rules)
    category = coalesce("winner.category", lit(OTHER)).alias("category")
    return matched.select(
        "event_id", "action", "default_category", "winner.rule_id", category
    )


def _first_match(rules: Sequence[Row]) -> Column:
    match_exprs = []
    for rule in rules:
        condition = col("action").contains(rule["match_text"])
        if rule["protocol"] is not None:
            condition &= col("protocol") == rule["protocol"]
        result = struct(
            lit(rule["rule_id"]).alias("rule_id"),
            lit(rule["category"]).alias("category"),
        )
        match_exprs.append(when(condition, result))
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule_id: bigint, category: string>")
    )


def _match_by_join(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct protocol and action to rules, finding candidates by joining n-grams to rule prefixes."""
    action = col("action")
    keyed_calls = calls.withColumn("call", struct("protocol", action))
    distinct_calls = keyed_calls.select("call").distinct().select("call", "call.*")

    def ngrams(length: int) -> Column:
        return transform(
            sequence(lit(1), F.length(action)),
            lambda pos: action.substr(pos, lit(length)),
        )

    action_ngrams = array_distinct(
        concat(*(ngrams(length) for length in range(1, _PREFIX_LENGTH + 1)))
    )
    keyed_rules = rules.withColumnRenamed("protocol", "rule_protocol").withColumn(
        "anchor", substring("match_text", 1, _PREFIX_LENGTH)
    )
    protocol_matches = col("rule_protocol").isNull() | (
        col("rule_protocol") == col("protocol")
    )
    call_ngrams = materialize(
        distinct_calls.withColumn("anchor", explode(action_ngrams)), "call-anchors"
    )
    skewed_keys = SkewedKeys.find(call_ngrams, ["anchor"])
    first_matches = (
        skewed_keys.spread(call_ngrams, "call")
        .join(skewed_keys.copied(keyed_rules), ["anchor", SkewedKeys.SALT])
        .where(protocol_matches & action.contains(col("match_text")))
        .groupBy("call")
        .agg(F.min(struct("rule_order", "rule_id", "category")).alias("winner"))
    )
    return salted_join(keyed_calls, first_matches, ["call"], spread_by="event_id")
