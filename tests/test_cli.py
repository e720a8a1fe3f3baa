"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.support import create_arrow_table
from wordweir.cli import main
from wordweir.plans.catalog import QUERIES, get_query_sql
from wordweir.schemas import STORE_ENTRY_SCHEMA

LOG_ARGS = "--log {data}/message_log.parquet"
SUBSCRIPTION_ARGS = (
    LOG_ARGS
    + " --topic chatter --stored {data}/tree_nodes.parquet --subscribed-at 2025-03-14T23:55:30"
)
FLAT_STORE_ARGS = LOG_ARGS + " --stored {data}/kv_entries.parquet"

COMMANDS = {
    f"batch-counts {SUBSCRIPTION_ARGS} --group peek": get_query_sql("job_batch_counts"),
    f"running-counts {SUBSCRIPTION_ARGS} --group totals --checkpoint {{scratch}}/saved": get_query_sql(
        "job_running_counts"
    ),
    f"durable-counters {FLAT_STORE_ARGS} --group tally --topic notes": get_query_sql(
        "job_durable_counters"
    ),
    f"relay {FLAT_STORE_ARGS} --group relay-b --topic chatter --layout key": (
        "SELECT batch_id, 'chatter' AS topic, partition_id, msg_offset, msg_value "
        f"FROM ({get_query_sql('job_relay_key_offsets')})"
    ),
    f"archive {LOG_ARGS} --topic notes --topic alerts --topic lookups": get_query_sql(
        "source_from_earliest"
    ),
    "backfill --data {data}": get_query_sql("word_count_backfill"),
    "migrate-offsets --data {data}": get_query_sql("offsets_migrate_layout"),
    "reset-offsets --data {data} --time 2025-03-15T00:59+01:00": get_query_sql(
        "offsets_reset_to_time"
    ),
    "rewind-counters --data {data} --time 2025-03-14T23:56 --group tally --topic notes": get_query_sql(
        "counter_rewind"
    ),
}


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_exports_expected_result(spark, sample_dir, tmp_path, command):
    args = [arg.format(data=sample_dir, scratch=tmp_path) for arg in command.split()]
    main([*args, "--output", f"{tmp_path}/job", "--export", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), COMMANDS[command], sample_dir
    )


def test_list_prints_query_names_and_query_prints_result(spark, sample_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "payload_audit", "--data", sample_dir])
    assert "longest_word" in capsys.readouterr().out


def test_overwritten_table_directory_is_reported_as_stale(
    spark, sample_dir, location, capsys
):
    for _ in range(2):
        main(["backfill", "--data", sample_dir, "--output", location])
    first_output_dir = (
        capsys.readouterr().out.splitlines()[0].removeprefix("wrote topic_totals to ")
    )
    main(["stale-folders", location, "--keep", "1"])
    assert capsys.readouterr().out == f"file:{first_output_dir}\n"


def test_malformed_store_exits_with_readable_error(spark, inbox, tmp_path, location):
    pq.write_table(
        create_arrow_table([("g:t:0", "x")], STORE_ENTRY_SCHEMA),
        store_path := tmp_path / "store.parquet",
    )
    options = [
        "--log",
        inbox.source.path,
        "--stored",
        str(store_path),
        "--output",
        location,
    ]
    with pytest.raises(
        SystemExit, match="malformed offsets of group 'g': 'g:t:0' = 'x'"
    ):
        main(["durable-counters", "--group", "g", "--topic", "t", *options])
