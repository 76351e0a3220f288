"""Classify URL captures against a blocklist as of their fetch time. Runs no Python on executors.

The blocklist is a change log with the columns ``entry_id``, ``pattern``, ``action``, ``category``,
``effective_at`` and ``expires_at``. A pattern is a domain with an optional path, and also matches
subdomains and subpaths. A ``block`` or ``allow`` entry is active until it expires or the pattern's
next entry takes effect; any other action, such as ``remove``, only closes the previous entry's
validity interval.

Windows over entries are partitioned by pattern and day, and captures of hot patterns are salted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from walletscore.functions.times import timestamp_literal, utc_date
from walletscore.scale.as_of import as_of_join
from walletscore.scale.skew import salted_join
from walletscore.sources.workspace import materialize

BLOCK = "block"
ALLOW = "allow"
UNLISTED = "unlisted"
INVALID = "invalid"

_URL_PATTERN = (
    r"^\s*+(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//)?+"  # scheme
    r"(?:[^/?#]*@)?+"  # user
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?"  # host and port
    r"(?:(/[^?#\s]*+)|[?#]|\s*+$)"  # path
)
_MAX_TIMESTAMP = datetime(9999, 1, 1)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``[valid_from, valid_to)`` for each entry that is ever active. ``valid_to`` is null if open-ended.

    Patterns are normalised like URLs. Entries are deduplicated by pattern and timestamp, keeping the
    highest ``entry_id``. Entries without a valid pattern or an ``effective_at`` are dropped.
    """
    start = col("valid_from")
    entry = struct(
        "entry_id", lower(trim("action")).alias("action"), "category", "expires_at"
    )
    parsed_pattern = _parse_url("pattern")
    pattern = _build_pattern(
        parsed_pattern["labels"], parsed_pattern["segments"]
    ).alias("pattern")
    changes = (
        entries.select(
            pattern, col("effective_at").alias("valid_from"), entry.alias("entry")
        )
        .groupBy("pattern", start)
        .agg(F.max("entry").alias("entry"))
        .where(start.isNotNull() & col("pattern").rlike("^[^/]"))
        .withColumn("day", utc_date(start))
    )
    daily_starts = changes.groupBy("pattern", "day").agg(F.min(start).alias("first"))
    next_starts = daily_starts.withColumn(
        "later", lead("first").over(Window.partitionBy("pattern").orderBy("day"))
    )
    superseded_at = coalesce(
        lead(start).over(Window.partitionBy("pattern", "day").orderBy(start)), "later"
    )
    return (
        changes.join(next_starts, ["pattern", "day"])
        .withColumn("valid_to", least(superseded_at, "entry.expires_at"))
        .select(
            "pattern",
            "entry.entry_id",
            "entry.action",
            "entry.category",
            start,
            "valid_to",
        )
        .where(
            col("action").isin(BLOCK, ALLOW)
            & coalesce(start < col("valid_to"), lit(True))
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``verdict``, ``pattern``, ``entry_id`` and ``category`` based on each row's ``url`` and ``fetched_at``.

    Among entries active at fetch time, the longest domain and then the longest path takes precedence, so an
    ``allow`` can override a broader block. The verdict is ``unlisted`` if nothing matches, and ``invalid`` if
    the URL is null or has no host. Host case, scheme, user, port, query and fragment are ignored.

    Captures with a null ``fetched_at`` use the blocklist's final state. Every input row is returned once,
    including duplicates. Existing columns with the same names as the added ones are replaced.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    fetch_time = coalesce("fetched_at", timestamp_literal(_MAX_TIMESTAMP)).alias(
        "instant"
    )
    keyed_df = captures.select(
        coalesce("url", lit("")).alias("url"), fetch_time, struct("*").alias("capture")
    )
    candidates = materialize(
        _generate_candidate_patterns(
            keyed_df.select("url", "instant").distinct(), intervals
        ),
        "url-probes",
    )

    matches = _match_active_entries(candidates, intervals)
    best_matches = matches.groupBy("url", "instant").agg(
        max_by("state", "precedence").alias("entry")
    )
    hashed_df = keyed_df.withColumn("spread", xxhash64(col("capture").cast("string")))
    default_verdict = when(size(_parse_url("url")["labels"]) > 0, UNLISTED).otherwise(
        INVALID
    )
    verdict_cols = {
        "verdict": coalesce("entry.action", default_verdict),
        **{name: col("entry")[name] for name in ("pattern", "entry_id", "category")},
    }
    passthrough_cols = {
        name: col("capture")[name]
        for name in captures.columns
        if name.lower() not in verdict_cols
    }
    joined_df = salted_join(hashed_df, best_matches, ["url", "instant"], "spread")
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | verdict_cols).items()
        )
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that were blocked at fetch time, leaving the columns unchanged."""
    classified_df = classify_captures(
        captures.select("url", "fetched_at", struct("*").alias("given")), entries
    )
    return classified_df.where(col("verdict") != BLOCK).select("given.*")


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Generate every pattern that could match each capture, up to the blocklist's maximum domain and path depth."""
    parsed_pattern = _parse_url("pattern")
    max_depths = intervals.agg(
        *(
            zeroifnull(F.max(size(parsed_pattern[field])))
            for field in ("labels", "segments")
        )
    )
    max_labels, max_segments = max_depths.first()
    labels = col("address.labels")
    segments = col("address.segments")
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    pattern = _build_pattern(
        F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
    )
    return (
        captures.withColumn("address", _parse_url("url"))
        .withColumn(
            "n_labels", explode(sequence(lit(0), least(size(labels), lit(max_labels))))
        )
        .where(n_labels > 0)
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size(segments), lit(max_segments)))),
        )
        .select(
            "url",
            "instant",
            pattern.alias("pattern"),
            struct(n_labels, n_segments).alias("precedence"),
        )
    )


def _match_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return candidates whose pattern has an entry active at ``instant``, with that entry as ``state``."""
    entry = struct("pattern", "entry_id", "action", "category", "valid_to").alias(
        "state"
    )
    starts = intervals.select("pattern", col("valid_from").alias("since"), entry)
    joined_df = as_of_join(
        candidates, starts, ["pattern"], "instant", spread_by=xxhash64("url", "instant")
    )
    is_active = coalesce(col("instant") < col("state.valid_to"), lit(True))
    return joined_df.where(col("state").isNotNull() & is_active)


def _parse_url(url_col: str) -> Column:
    """Parse a URL into lowercase host ``labels`` and path ``segments``, dropping empty elements."""
    host, path = (regexp_extract(url_col, _URL_PATTERN, group) for group in (1, 2))
    labels = array_remove(split(lower(host), r"\."), "")
    segments = array_remove(split(path, "/"), "")
    return struct(labels.alias("labels"), segments.alias("segments"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
