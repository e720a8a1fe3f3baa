"""Preview the top word counts of a running job."""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

ShowFn = Callable[[str], None]


def show_on_console(line: str) -> None:
    """Print to stderr, keeping stdout free for results."""
    print(line, file=sys.stderr)


def show_leaderboards(leaderboards_df: DataFrame, title: str, show: ShowFn) -> None:
    """Show each leaderboard as one line of ``word`` and ``cnt`` pairs ordered by ``place``, oldest batch first.

    Words are quoted because they may be empty or contain line breaks.
    """
    key_columns = [
        name for name in ("batch_id", "topic") if name in leaderboards_df.columns
    ]
    sorted_rows = (
        leaderboards_df.repartition(1)
        .sortWithinPartitions(*key_columns, "place")
        .toLocalIterator()
    )
    for key, rows in groupby(
        sorted_rows, key=lambda row: " ".join(str(row[name]) for name in key_columns)
    ):
        show(f"{title} {key}: " + " ".join(f"{row.word!r}={row.cnt}" for row in rows))
