"""Clean and categorise raw transactions with any schema. Only ``deduplicate_feed`` shuffles."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, weekday
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from walletscore.functions.actions import (
    CATEGORY_KEYWORDS,
    CategoryKeywords,
    action_category,
)
from walletscore.functions.numeric import zero_if_undefined
from walletscore.functions.parsing import from_epoch_seconds, parse_amount, parse_time
from walletscore.functions.text import quoted_col, normalize, strip
from walletscore.functions.times import timestamp_literal, utc_date, utc_hour
from walletscore.scale.filters import filter_without_pushdown
from walletscore.sources.fields import ROLE_DEFAULTS, resolve_roles

log = logging.getLogger(__name__)

TRANSACTION_COLUMNS = (
    "wallet",
    "action",
    "amount",
    "ts",
    "date",
    "hour",
    "day_of_week",
    "action_category",
)

# Maps each field role to its output column.
ROLE_COLUMNS = {
    "user": "wallet",
    "action": "action",
    "amount": "amount",
    "timestamp": "ts",
}


def clean_transactions(
    raw: DataFrame,
    run_time: datetime | None = None,
    field_overrides: Mapping[str, str] | None = None,
    category_words: CategoryKeywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Resolve the four required fields of a batch or stream, then cast and categorise its rows.

    Args:
        raw: Flat or nested transactions with any field names. Extra fields pass through.
        run_time: Fallback for missing or unparseable timestamps. Defaults to the current time.
        field_overrides: Field names by role (``user``, ``action``, ``amount``, ``timestamp``) that
            override automatic detection. Use dot notation for nested fields.
        category_words: Keywords for each action category, in priority order.
    """
    return coerce_types(
        map_required_fields(flatten_structs(raw), field_overrides),
        run_time,
        category_words,
    )


def flatten_structs(raw: DataFrame) -> DataFrame:
    """Flatten structs into leaf columns with dot-separated names. Arrays are not exploded."""

    def flatten_column(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from flatten_column(
                column.getField(field.name), f"{name}.{field.name}", field.dataType
            )

    return raw.select(
        *(
            leaf
            for f in raw.schema
            for leaf in flatten_column(quoted_col(f.name), f.name, f.dataType)
        )
    )


def map_required_fields(
    raw: DataFrame, field_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename the required fields to ``wallet``, ``action``, ``amount`` and ``ts``, using defaults for missing ones.

    Passthrough fields whose names collide with an output column are prefixed with ``source_``.
    """
    fields_by_role = resolve_roles(raw.columns, field_overrides)
    required_cols = []
    for role, name in fields_by_role.items():
        if name is None:
            log.warning(
                "No %s field among %s; every row gets the default", role, raw.columns
            )
        value = (
            lit(ROLE_DEFAULTS[role]).cast("string")
            if name is None
            else quoted_col(name)
        )
        required_cols.append(value.alias(ROLE_COLUMNS[role]))
    passthrough_cols = [
        quoted_col(name).alias(
            f"source_{name}" if name.lower() in TRANSACTION_COLUMNS else name
        )
        for name in raw.columns
        if name not in fields_by_role.values()
    ]
    return raw.select(*required_cols, *passthrough_cols)


def coerce_types(
    rows: DataFrame,
    run_time: datetime | None = None,
    category_words: CategoryKeywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Cast the raw ``wallet``, ``action``, ``amount`` and ``ts`` columns and add the derived columns.

    Only rows with a null wallet are dropped. Null actions default to ``none``, unparseable amounts to
    0 and unparseable timestamps to ``run_time``. Calendar fields are UTC, with Monday as day 0.
    """
    trimmed_cols = {
        f"_{name}": strip(col(name).cast("string")) for name in ROLE_COLUMNS.values()
    }
    parsed_cols = {
        # Make the column non-nullable, so that joins do not repeat the normalisation in a pushed-down filter.
        "wallet": coalesce(lower("_wallet"), lit("")),
        "action": _parse_action_field(col("_action")),
        "amount": zero_if_undefined(
            _parse_amount_field(rows.schema["amount"], col("_amount"))
        ),
        "ts": coalesce(
            _parse_timestamp_field(rows.schema["ts"], col("_ts")),
            timestamp_literal(run_time or datetime.now(timezone.utc)),
        ),
    }
    typed = (
        rows.where(col("wallet").isNotNull())
        .withColumns(trimmed_cols)
        .withColumns(parsed_cols)
    )
    date = utc_date("ts")
    return typed.select(
        *ROLE_COLUMNS.values(),
        date.alias("date"),
        utc_hour("ts").alias("hour"),
        weekday(date).alias("day_of_week"),
        action_category(col("action"), category_words).alias("action_category"),
        *(quoted_col(name) for name in rows.columns if name not in TRANSACTION_COLUMNS),
    )


def normalize_chain_events(
    events: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Clean the nested cross-chain feed, normalising ``on_behalf_of`` like any other wallet address."""
    return (
        clean_transactions(events, run_time)
        .withColumnsRenamed(
            {"payload.token": "token", "payload.on_behalf_of": "on_behalf_of"}
        )
        .withColumn("on_behalf_of", normalize("on_behalf_of"))
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop ``received_at`` and deduplicate the raw rows on all remaining columns."""
    return feed.drop("received_at").dropDuplicates()


def filter_by_categories(
    raw: DataFrame,
    categories: Sequence[str],
    category_words: CategoryKeywords = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Flatten the raw rows and keep those that cleaning would assign to one of ``categories``."""
    flattened = flatten_structs(raw)
    action_field = resolve_roles(flattened.columns)["action"]
    raw_action = (
        lit(ROLE_DEFAULTS["action"])
        if action_field is None
        else quoted_col(action_field)
    )
    with_action = flattened.withColumn(
        "_action", _parse_action_field(strip(raw_action.cast("string")))
    )
    return filter_without_pushdown(
        with_action, action_category(col("_action"), category_words).isin(*categories)
    ).drop("_action")


def _parse_action_field(text: Column) -> Column:
    return coalesce(lower(text), lit("none"))


def _parse_amount_field(field: StructField, text: Column) -> Column:
    return (
        col(field.name).cast("double")
        if isinstance(field.dataType, NumericType)
        else parse_amount(text)
    )


def _parse_timestamp_field(field: StructField, text: Column) -> Column:
    if isinstance(field.dataType, TimestampType):
        return col(field.name)
    if isinstance(field.dataType, NumericType):
        return from_epoch_seconds(col(field.name).cast("double"))
    return parse_time(text)
