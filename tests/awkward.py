"""Generate small test tables covering every edge case allowed in the inputs.

All names, texts and malformed bytes are synthetic.
"""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import Message, create_arrow_table, at
from wordweir.schemas import TABLE_SCHEMAS

PARTITIONS = {
    "chatter": (0, 1, 2, 10),
    "chatter2": (0,),
    "notes": (0, 1, 2),
    "notes2": (0,),
    "alerts": (0,),
    "lookups": (3,),
    "a:b": (0, -1),
    "x/y": (0,),
    "": (0,),
    'Q"\\\n\U0001f600': (7,),
}
GROUPS = ["g", "G", "g:a", "h/i", "wordcount", "", "ü", "￿", "\U00010000", "notes"]
WORDS = (
    ["ta"] * 12
    + ["ren"] * 5
    + ["", "", "Ta", "ta,", "é", "é", "a:0", "x\ty", "z\n", "　", "￿", "😀"]
)
KEYS = [None, "", "hub", "hub", "hub", "Hub", "hub ", "k1", "k2"]
INVALID_NUMBERS = ["", "-5", "+5", " 5", "5 ", "5\n", "1.5", "1" * 19, "٥"]
INVALID_PARTITIONS = ["x", "07", "", "1\n", "1234567890", "-0"]
INVALID_UTF8 = [
    b"\xff",
    b"\xe9",
    b"\xe4\xb8",
    b"\xf0\x9f\x98",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf4\x90\x80\x80",
]
PRE_EPOCH_TIMESTAMPS = [
    datetime.fromisoformat(f"{day}+00:00")
    for day in ("1969-12-31 23:59:58.5", "1600-01-01 00:00:00.000001")
]


def write_tables(output_dir: Path, seed: int, num_files: int = 3) -> None:
    """Write all tables. Streaming tables get duplicate rows and are shuffled across ``num_files`` files."""
    rng = Random(seed)
    messages = _generate_messages(rng)
    kv_entries, tree_nodes = _generate_stores(rng, messages)
    streaming_tables = {
        "message_log": messages,
        "raw_messages": _generate_raw_messages(rng),
        "offset_commits": _generate_commits(rng, messages),
        "subscriptions": _generate_subscriptions(rng, messages),
    }
    for name, rows in streaming_tables.items():
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 30
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(num_files):
            pq.write_table(
                create_arrow_table(rows[part::num_files], TABLE_SCHEMAS[name]),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    documents = [(doc_id, _generate_value(rng)) for doc_id in range(60)]
    for name, rows in {
        "kv_entries": kv_entries.items(),
        "tree_nodes": tree_nodes.items(),
        "documents": documents,
    }.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )


def _generate_value(rng: Random, frequent_word: str = "doc") -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, None, "", " ", "   "])
    return " ".join(
        rng.choices(
            [*WORDS, *[frequent_word] * 4, f"w{rng.randrange(40)}"], k=rng.randint(1, 9)
        )
    )


def _generate_messages(rng: Random) -> list[Message]:
    """Generate messages with small and huge offset gaps, out-of-order arrivals and many boundary timestamps."""
    messages = []
    for topic, partitions in PARTITIONS.items():
        for partition in partitions:
            offset = (
                -70
                if partition < 0
                else rng.choice([0, 60, 2**16 - 20, 2**22 - 20, 5 * 10**9])
            )
            num_messages = (
                rng.choice([2, 40, 90]) if topic not in ("chatter", "notes") else 70
            )
            for index in range(num_messages):
                seconds = 5 * (
                    index * 120 // num_messages + rng.randint(-3, 3)
                ) + rng.choice([0, 0, -1e-6, 2.5])
                sent_at = rng.choice(
                    [
                        None,
                        at(seconds),
                        at(seconds - 65),
                        at(seconds - 120),
                        at(9000),
                        *PRE_EPOCH_TIMESTAMPS,
                    ]
                )
                message = Message(
                    topic,
                    partition,
                    offset,
                    rng.choice(KEYS),
                    _generate_value(rng, topic),
                    at(seconds),
                    sent_at,
                )
                if index and rng.random() < 0.25:
                    delay = at(rng.choice([0, 12, 20, 30, 30.000001])) - at(0)
                    message = messages[-1]._replace(
                        msg_offset=offset, arrived_at=messages[-1].arrived_at + delay
                    )
                messages.append(message)
                offset += rng.choices([1, 2, 64, 200, 10**12], [80, 12, 3, 3, 2])[0]
    messages.append(
        Message("alerts", 1, 5, "k1", "ta early", PRE_EPOCH_TIMESTAMPS[0], None)
    )
    messages.append(Message("chatter", 5, 63, None, " ", at(86_400), None))
    return messages


def _generate_raw_messages(rng: Random) -> list[tuple]:
    fragments = [
        b"ta",
        b" ",
        b" ",
        b"\x00",
        "﻿".encode(),
        "�".encode(),
        "世".encode(),
        *INVALID_UTF8,
    ]

    def generate_payload() -> bytes | None:
        return (
            None
            if rng.random() < 0.1
            else b"".join(rng.choices(fragments, k=rng.randint(0, 5)))
        )

    return [
        (
            rng.choice("ab"),
            0,
            offset,
            generate_payload(),
            generate_payload(),
            at(offset),
        )
        for offset in range(200)
    ]


def _generate_commits(rng: Random, messages: list[Message]) -> list[tuple]:
    """Generate consecutive offset ranges with rewinds and skips, including empty, inverted and very large ranges."""
    commits, commit_id = [], -500
    for _ in range(45):
        group = rng.choice(GROUPS)
        layout = rng.choice(["key", "key", "path", "path", "other"])
        topic_partition = rng.choice(messages)[:2]
        partition_messages = [
            message for message in messages if message[:2] == topic_partition
        ]
        topic, partition = topic_partition if rng.random() < 0.9 else ("gone", 4)
        start = rng.randrange(len(partition_messages))
        for _ in range(rng.randint(1, 14)):
            end = min(
                max(start + rng.choice([0, 1, 3, 8, 8, 20, -2]), 0),
                len(partition_messages) - 1,
            )
            low = partition_messages[start].msg_offset
            high = partition_messages[end].msg_offset + rng.choice([0, 0, 0, 1])
            if rng.random() < 0.05:
                low, high = rng.choice(
                    [(0, 10**18), (-(10**18), high), (low, low + 10**6)]
                )
            committed_at = partition_messages[start].arrived_at + (
                at(rng.choice([0, 20, 60, -60, 60.000001, -200, 100])) - at(0)
            )
            commit_id += rng.choice([1, 1, 2, 70_000])
            commits.append(
                (commit_id, layout, group, topic, partition, low, high, committed_at)
            )
            start = min(
                max(end + rng.choice([0, 0, 0, -6, 2]), 0), len(partition_messages) - 1
            )
    return commits


def _generate_subscriptions(rng: Random, messages: list[Message]) -> list[tuple]:
    pairs = [
        (group, topic)
        for group in GROUPS
        for topic in [*PARTITIONS, "b", "gone"]
        if rng.random() < 0.6
    ]
    chain = rng.sample(range(100), 12)
    pairs += [
        (f"link{group_id}", f"link{index + step}")
        for index, group_id in enumerate(chain)
        for step in (0, 1)
    ]
    return [
        (
            *pair,
            rng.choice(["key", "key", "path", "path", "other"]),
            rng.choice([None, "smallest", "largest", "SMALLEST"]),
            rng.choice(
                [
                    at(-9000),
                    at(90_000),
                    rng.choice(messages).arrived_at,
                    at(rng.randrange(600)),
                ]
            ),
        )
        for pair in [*pairs, ("alone", "own")]
    ]


def _generate_stores(
    rng: Random, messages: list[Message]
) -> tuple[dict[str, str], dict[str, str | None]]:
    """Generate key-value and tree stores with malformed entries. Groups that run jobs get valid offsets and counters."""
    kv_entries = {
        f"wordcount:{word}": rng.choice(["0", "3", "3", "007", str(10**12)])
        for word in WORDS[::2]
    }
    kv_entries |= {
        f"wordcount:unused {index}": text for index, text in enumerate(INVALID_NUMBERS)
    }
    kv_entries |= {
        "wordcount:wordcount:1": "9",
        "Wordcount:ta": "1",
        "plain": "1",
        "auditor:gone:0": "x",
    }
    kv_entries |= {
        "relay-b:chatter:02": "1",
        "relay-b:chatter2:x": "x",
        "auditor:notes:01": "0",
    }
    tree_nodes = {
        "/consumers": "kept",
        "/consumers/g/owners/notes/0": "5",
        "/consumers/g/offsets/notes/0/child": "5",
    }
    tree_nodes |= {
        f"/consumers/{group}/offsets/chatter/lock": "x"
        for group in ("peek", "totals", "relay-a")
    }
    for group in [*GROUPS, "peek", "totals", "relay-a", "relay-b", "tally", "auditor"]:
        for topic, partitions in PARTITIONS.items():
            for partition in (
                *partitions,
                99,
                *(rng.sample(INVALID_PARTITIONS, 1) if group in GROUPS else ()),
            ):
                offsets = [
                    abs(message.msg_offset)
                    for message in messages
                    if message[:2] == (topic, partition)
                ] or [1]
                values = [
                    str(offset)
                    for offset in (
                        *rng.choices(offsets, k=6),
                        0,
                        offsets[-1] + 1,
                        10**17,
                    )
                ]
                values += [
                    f"0{offsets[0]}",
                    *(rng.sample(INVALID_NUMBERS, 3) if group in GROUPS else ()),
                ]
                value = rng.choice(values)
                if rng.random() < 0.75:
                    kv_entries[f"{group}:{topic}:{partition}"] = value
                if rng.random() < 0.75:
                    tree_nodes[f"/consumers/{group}/offsets/{topic}/{partition}"] = (
                        rng.choice([None, value, *values[:4]])
                    )
    return kv_entries, tree_nodes
