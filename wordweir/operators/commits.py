"""Audits of the commit journal, where consumers record the offset ranges they have processed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweir.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE, to_batch_id
from wordweir.operators.bitmaps import (
    count_messages,
    build_offset_bitmaps,
    with_messages_below,
)
from wordweir.operators.counts import explode_words
from wordweir.operators.keyed import join_skewed, reduce_by_key
from wordweir.operators.ordered import (
    SPARSE_BLOCK_BITS,
    TIME_BLOCK_BITS,
    running,
    aggregate_as_of,
)
from wordweir.operators.positions import with_end_offset_as_of
from wordweir.operators.ranges import (
    CELL_KEY_COLUMNS,
    split_ranges_into_cells,
    expand_to_finest_cells,
    join_messages_to_cells,
)
from wordweir.schemas import GROUP_PARTITION_COLUMNS, MESSAGE_ID_COLUMNS
from wordweir.session import BROADCAST_ROWS, materialize

_SUBSCRIPTION_KEYS = ["group_id", "topic"]


def find_discontinuities(commits: DataFrame) -> DataFrame:
    """Find rewinds and skips: commits that do not start where the consumer's previous commit ended."""
    consumer_keys = ["layout", *GROUP_PARTITION_COLUMNS]
    deduped = commits.select(
        "commit_id", *consumer_keys, "from_offset", "until_offset"
    ).distinct()
    lagged = deduped.withColumn("previous", F.struct("commit_id", "until_offset"))
    lagged = running(
        lagged,
        consumer_keys,
        "commit_id",
        {"previous": F.max},
        inclusive=False,
        blocks=SPARSE_BLOCK_BITS,
    )
    offset_delta = F.col("from_offset") - F.col("previous.until_offset")
    return lagged.filter(offset_delta != 0).select(
        "commit_id",
        *consumer_keys,
        F.col("previous.until_offset").alias("previous_until"),
        "from_offset",
        F.when(offset_delta < 0, "rewind").otherwise("skip").alias("kind"),
        F.abs(offset_delta).alias("distance"),
    )


def compute_lag_at_commit(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Return the partition's end offset and the consumer lag (``behind``) at the time of each commit."""
    columns = ["commit_id", *GROUP_PARTITION_COLUMNS, "committed_at"]
    deduped = commits.select(*columns, "until_offset").distinct()
    lag = F.col("end_offset") - F.col("until_offset")
    return with_end_offset_as_of(
        deduped, log, "committed_at", "end_offset", inclusive=True
    ).select(*columns, "end_offset", F.when(lag < 0, 0).otherwise(lag).alias("behind"))


def _borders(commits: DataFrame) -> DataFrame:
    """Return the boundary offsets where a group's committed ranges start (``opens``) or end (``closes``).

    ``reads`` is the change in the number of covering commits at that offset. A sweep over the boundaries gives
    the coverage of every interval, regardless of how many commits overlap, without joining them to messages.
    """
    delta = (F.col("from_offset") < F.col("until_offset")).cast("long")
    endpoints = F.array(
        F.struct(
            F.col("from_offset").alias("border"),
            delta.alias("reads"),
            F.lit(True).alias("opens"),
        ),
        F.struct(
            F.col("until_offset").alias("border"),
            (-delta).alias("reads"),
            F.lit(False).alias("opens"),
        ),
    )
    deduped = commits.select(
        "commit_id", *GROUP_PARTITION_COLUMNS, "from_offset", "until_offset"
    ).distinct()
    boundaries = deduped.select(
        *GROUP_PARTITION_COLUMNS, F.inline(endpoints)
    ).withColumn("closes", ~F.col("opens"))
    return reduce_by_key(
        boundaries,
        [*GROUP_PARTITION_COLUMNS, "border"],
        reads=F.sum,
        opens=F.max,
        closes=F.max,
    )


def audit_delivery(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Count the messages missed, read once and reread per group and partition, within the span of its commits."""
    boundaries = materialize(_borders(commits), "borders")
    ranked = materialize(
        with_messages_below(boundaries, build_offset_bitmaps(log), "border"),
        "ranked-borders",
    )
    # Compute the read count and message count of the interval ending at each boundary.
    ranked = ranked.withColumn("below_previous", F.col("below"))
    intervals = running(
        ranked,
        GROUP_PARTITION_COLUMNS,
        "border",
        {"reads": F.sum, "below_previous": F.max},
        inclusive=False,
    )
    read_count = F.zeroifnull("reads")
    message_count = F.zeroifnull(F.col("below") - F.col("below_previous"))
    span_total = F.max(F.when(F.col("closes"), F.col("below"))) - F.min(
        F.when(F.col("opens"), F.col("below"))
    )
    read_once = F.sum(F.when(read_count == 1, message_count).otherwise(0))
    read_again = F.sum(F.when(read_count > 1, message_count).otherwise(0))
    return intervals.groupBy(*GROUP_PARTITION_COLUMNS).agg(
        (F.greatest(span_total, F.lit(0)) - read_once - read_again).alias("missed"),
        read_once.alias("read_once"),
        read_again.alias("read_again"),
        F.sum(F.greatest(read_count - 1, F.lit(0)) * message_count).alias(
            "extra_reads"
        ),
    )


def find_overcounted_words(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``overcount`` per group and word caused by messages that the group read more than once."""
    boundaries = _borders(commits).select(
        *GROUP_PARTITION_COLUMNS,
        "reads",
        "border",
        F.col("border").alias("from_offset"),
    )
    intervals = running(
        boundaries,
        GROUP_PARTITION_COLUMNS,
        "border",
        {"reads": F.sum, "from_offset": F.max},
        inclusive=False,
    )
    replayed = intervals.filter(F.col("reads") > 1).select(
        *GROUP_PARTITION_COLUMNS,
        "from_offset",
        F.col("border").alias("until_offset"),
        (F.col("reads") - 1).alias("overcount"),
    )
    cells = materialize(
        expand_to_finest_cells(
            split_ranges_into_cells(materialize(replayed, "replayed")), log
        ),
        "replayed-cells",
    )
    messages = log.select(*MESSAGE_ID_COLUMNS, "msg_value")
    if cells.count() <= BROADCAST_ROWS:
        # Broadcast the ranges to avoid shuffling the log; only the replayed messages then need deduplication.
        matched = join_messages_to_cells(messages, F.broadcast(cells)).distinct()
    else:
        matched = join_messages_to_cells(messages.distinct(), cells)
    return reduce_by_key(
        explode_words(matched, "group_id", "overcount"),
        ["group_id", "word"],
        overcount=F.sum,
    )


def deadline_misses(
    log: DataFrame, commits: DataFrame, subscriptions: DataFrame, deadline: int
) -> DataFrame:
    """Count the expected (``owed``) and ``missed`` messages per subscription and ``minute``.

    A message is expected if it arrived after the subscription began. It is missed unless the group committed it
    within ``deadline`` seconds of its arrival, in either direction to allow for clock skew.
    """
    distinct_subscriptions = subscriptions.select(
        *_SUBSCRIPTION_KEYS, "subscribed_at"
    ).distinct()
    messages = log.select(*MESSAGE_ID_COLUMNS, *_instant_and_minute("arrived_at"))
    keys = [*_SUBSCRIPTION_KEYS, "minute"]
    return (
        _count_expected_messages(messages, distinct_subscriptions)
        .join(
            _count_committed_on_time(
                messages, commits, distinct_subscriptions, deadline
            ),
            keys,
            "left",
        )
        .select(
            *keys, "owed", (F.col("owed") - F.zeroifnull("in_time")).alias("missed")
        )
    )


def _instant_and_minute(time_col: str) -> tuple[Column, Column]:
    return F.unix_micros(time_col).alias("instant"), to_batch_id(
        time_col, SECONDS_PER_MINUTE
    ).alias("minute")


def _count_expected_messages(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Count messages per subscription and minute, excluding those that arrived before the subscription began."""
    keys = ["topic", "minute"]
    starts = subscriptions.select(
        *_SUBSCRIPTION_KEYS, *_instant_and_minute("subscribed_at")
    )
    arrivals = count_messages(
        join_skewed(messages, starts, keys, "left_semi"),
        [*keys, "instant"],
        "too_early",
    )
    early_counts = aggregate_as_of(
        starts,
        arrivals,
        keys,
        "instant",
        {"too_early": F.sum},
        inclusive=False,
        blocks=TIME_BLOCK_BITS,
    )
    excluded_count = F.zeroifnull(
        F.when(F.col("minute") == F.col("first_minute"), F.col("too_early"))
    )
    return (
        starts.join(early_counts, [*keys, "instant"])
        .withColumnRenamed("minute", "first_minute")
        .join(count_messages(messages, keys, "arrived"), "topic")
        .filter(
            (F.col("minute") >= F.col("first_minute"))
            & (F.col("arrived") > excluded_count)
        )
        .select(
            *_SUBSCRIPTION_KEYS,
            "minute",
            (F.col("arrived") - excluded_count).alias("owed"),
        )
    )


def _count_committed_on_time(
    messages: DataFrame, commits: DataFrame, subscriptions: DataFrame, deadline: int
) -> DataFrame:
    """Count the expected messages committed within the deadline, per subscription and minute."""
    # Commits of the same offsets at most one deadline apart cover a contiguous window of arrival times. Merging
    # them first avoids join fan-out when a consumer repeatedly commits the same range.
    deadline_us = deadline * MICROS_PER_SECOND
    cells = (
        split_ranges_into_cells(join_skewed(commits, subscriptions, _SUBSCRIPTION_KEYS))
        .groupBy(
            "group_id",
            *CELL_KEY_COLUMNS,
            "from_offset",
            "until_offset",
            to_batch_id("committed_at", deadline).alias("slot"),
        )
        .agg(
            F.min(
                F.greatest(
                    F.unix_micros("committed_at") - deadline_us,
                    F.unix_micros("subscribed_at"),
                )
            ).alias("earliest"),
            F.max(F.unix_micros("committed_at") + deadline_us).alias("latest"),
        )
    )
    is_on_time = F.col("instant").between(F.col("earliest"), F.col("latest"))
    on_time_messages = join_messages_to_cells(
        messages, expand_to_finest_cells(cells, messages)
    ).filter(is_on_time)
    return count_messages(on_time_messages, [*_SUBSCRIPTION_KEYS, "minute"], "in_time")
