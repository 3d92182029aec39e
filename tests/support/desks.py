"""Small help desk test datasets, written as Parquet. All names and text are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskclock.schema import (
    ASSIGNED,
    CREATED,
    OPENED,
    RAW_ACCOUNTS,
    RAW_AGENTS,
    RAW_CONVERSATIONS,
    RAW_EVENTS,
    RESOLVED,
)

INPUT_SCHEMAS = {
    "accounts": RAW_ACCOUNTS,
    "agents": RAW_AGENTS,
    "support_conversations": RAW_CONVERSATIONS,
    "conversation_events": RAW_EVENTS,
    "conversation_updates": f"{RAW_CONVERSATIONS}, batch_no int",
    "event_updates": f"{RAW_EVENTS}, batch_no int",
    "landing_files": "file_id bigint, file_path string, source_table string, header_line string",
    "landing_records": "record_id bigint, file_id bigint, body string",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
LARGE_ID = 2**62 + 1


def to_arrow_schema(ddl: str) -> pa.Schema:
    columns = [column.split() for column in ddl.split(",")]
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows using the given input table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables; omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def at(time_of_day: str | None) -> str | None:
    """Return a timestamp string for the given time on the example dataset's date."""
    return time_of_day and f"2025-03-03 {time_of_day}"


def event(
    event_id, conversation_id, event_type, timestamp, user_id=None, **overrides
) -> dict:
    return {
        "id": event_id,
        "instance": 1,
        "account_id": 1,
        "inbox_id": 1,
        "conversation_id": conversation_id,
        "event_type": event_type,
        "user_id": user_id,
        "created_at": timestamp,
        "updated_at": timestamp,
    } | overrides


def snapshot(conversation_id, **overrides) -> dict:
    return {
        "id": conversation_id,
        "instance": 1,
        "account_id": 1,
        "inbox_id": 1,
        "team_name": "Support",
        "status": "resolved",
        "resolution_level": "N1",
        "created_at": at("10:00"),
        "updated_at": at("13:00"),
    } | overrides


def make_example_dataset() -> dict[str, list[dict]]:
    """Build six conversations that can be verified by hand. User 1 is the AI; 99 is unknown."""
    journeys = {
        (1, 1): [
            (CREATED, "10:00", None),
            (ASSIGNED, "10:01", 1),
            (RESOLVED, "10:21", None),
        ],
        (1, 2): [
            (CREATED, "10:00", None),
            (ASSIGNED, "10:02", 1),
            (ASSIGNED, "10:12", None),
            (ASSIGNED, "10:20", 10),
            (RESOLVED, "11:00", None),
            (OPENED, "12:00", None),
            (ASSIGNED, "12:05", 11),
            (RESOLVED, "12:35", None),
        ],
        (1, 3): [(ASSIGNED, "10:05", 10), (RESOLVED, "10:45", None)],
        (1, 5): [
            (CREATED, "10:00", None),
            (ASSIGNED, "10:03", 99),
            (ASSIGNED, "10:10", 10),
        ],
        (2, 1): [
            (CREATED, "10:00", None),
            (ASSIGNED, "10:06", 10),
            (ASSIGNED, "10:30", None),
        ],
    }

    def make_reply_times(first: str, first_human: str | None) -> dict:
        return {
            "first_reply_created_at": at(first),
            "first_human_reply_created_at": at(first_human),
        }

    return {
        "accounts": [
            {"instance": 1, "account_id": 1, "account_name": "Acme"},
            {"instance": 2, "account_id": 1, "account_name": "Borealis"},
        ],
        "agents": [
            {
                "id": user_id,
                "instance": instance,
                "user_id": user_id,
                "is_ai_agent": user_id == 1,
            }
            for instance, user_id in [(1, 1), (1, 10), (1, 11), (2, 10)]
        ],
        "support_conversations": [
            snapshot(1, **make_reply_times("10:02", None)),
            snapshot(2, resolution_level="N2", **make_reply_times("10:03", "10:35")),
            snapshot(3, resolution_level="N2", **make_reply_times("10:04", "10:04")),
            snapshot(4),
            snapshot(5, resolution_level="N2", status="open"),
            snapshot(1, instance=2, status="open"),
        ],
        "conversation_events": [
            event(
                10 * conversation_id + step,
                conversation_id,
                event_type,
                at(time),
                user_id,
                instance=instance,
            )
            for (instance, conversation_id), steps in journeys.items()
            for step, (event_type, time, user_id) in enumerate(steps)
        ],
    }


def make_dirty_dataset(
    seed: int, num_conversations: int = 160
) -> dict[str, list[dict]]:
    """Generate a dirty, skewed dataset in which one conversation has a third of the events.

    It includes tied and unparseable timestamps, null and conflicting keys, 64-bit ids, DST
    transitions, a conversation with dozens of snapshots, and three incremental batches of new,
    stale and corrected rows.
    """
    rng = random.Random(seed)
    choice = rng.choice
    tenants = [(1, 1), (1, 2), (1, LARGE_ID), (2, 1), (2, 3), (2, 4), (2, 5)]
    user_ids = [None, None, 1, 1, 10, 11, 12, 13, 99, LARGE_ID]
    teams = ["Billing", '#1, "A" team', "Nuit\r\nblanche", "\tTabs\\", " ", None]
    # Dates near DST transitions and month ends.
    start_dates = [
        datetime(2025, *day) for day in [(3, 8), (3, 29), (3, 31), (4, 5), (4, 30, 23)]
    ]
    gaps = [0, 0, 0.2, 0.9, 45, 600, 1800, 1800.000001, 3600, 20_000, 86_400, 400_000]

    def maybe_corrupt(value, *anomalies):
        return choice(anomalies) if rng.random() < 0.08 else value

    def format_dirty_timestamp(time: datetime) -> str | None:
        text = time.isoformat(" ", "microseconds")
        parseable = [
            text,
            text,
            f" {text} ",
            text.replace("-", "/"),
            f"{time.isoformat()}+02:00",
        ]
        unparseable = [None, "", "n/a", "2025", "10:42:07", "2025-02-30 10:00:00"]
        return maybe_corrupt(choice(parseable), text[:10], text[:16], *unparseable)

    def make_snapshot(key: dict, created_at: datetime) -> dict:
        return key | {
            "inbox_id": maybe_corrupt(1, 2, None),
            "inbox_name": choice(["Chat", "chat", " Chat ", "", None]),
            "team_name": choice(teams),
            "assignee_id": choice(user_ids),
            "contact_id": maybe_corrupt(choice([0, rng.randrange(25)]), None, LARGE_ID),
            "contact_inbox_id": maybe_corrupt(rng.randrange(25), None),
            "status": choice(["resolved", " Resolved", "open", "", None]),
            "cached_label_list": choice(
                ["vip, Refund,,refund", "café,CAFÉ,cafe", " ,", "vip", None]
            ),
            "resolution_level": choice(["N1", "n1　", "N2", " ", None]),
            "created_at": format_dirty_timestamp(created_at),
            "updated_at": format_dirty_timestamp(
                created_at + timedelta(hours=rng.randrange(12))
            ),
            "first_reply_created_at": format_dirty_timestamp(
                created_at + timedelta(seconds=choice(gaps) - 30)
            ),
            "first_human_reply_created_at": format_dirty_timestamp(
                created_at + timedelta(seconds=choice(gaps))
            ),
        }

    snapshots, events = [], []
    for index in range(num_conversations):
        instance, account_id = tenants[index % len(tenants)]
        tenant = {"instance": instance, "account_id": account_id}
        conversation_id = 100_000 + index // len(tenants)
        time = choice(start_dates) + timedelta(minutes=30 * rng.randrange(3) ** 5)
        num_versions = 40 if index == 1 else maybe_corrupt(1, 0, 2)
        snapshots += [
            make_snapshot(tenant | {"id": conversation_id}, time)
            for _ in range(num_versions)
        ]
        num_events = 2 * num_conversations if index == 0 else rng.randrange(9)
        for step in range(num_events):
            event_type = (
                choice([ASSIGNED] * 4 + [RESOLVED] * 2 + [OPENED]) if step else CREATED
            )
            events.append(
                tenant
                | {
                    "id": maybe_corrupt(
                        len(events), len(events) - 1, rng.randrange(50)
                    ),
                    "event_type": maybe_corrupt(
                        event_type, f" {event_type.upper()}", CREATED, "note", "", None
                    ),
                    "inbox_id": maybe_corrupt(1, 2, None),
                    "user_id": choice(user_ids),
                    "conversation_id": maybe_corrupt(
                        conversation_id, conversation_id, None
                    ),
                    "created_at": format_dirty_timestamp(time),
                    "updated_at": format_dirty_timestamp(
                        time + timedelta(seconds=2 * choice([*gaps, -5]))
                    ),
                }
            )
            time += timedelta(seconds=choice(gaps[: 9 if index == 0 else None]))

    def split_into_batches(
        rows: list[dict], mutable_columns: list[str]
    ) -> tuple[list[dict], list[dict]]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        initial_rows = rows[len(rows) // 8 :]
        late_rows = rows[: len(rows) // 8]
        corrections = [
            row
            | {
                name: choice(rows)[name]
                for name in [choice(mutable_columns), choice(mutable_columns)]
            }
            for row in rng.choices(rows, k=len(rows) // 6)
        ]
        return initial_rows, [
            row | {"batch_no": choice([1, 2, 5])} for row in late_rows + corrections
        ]

    snapshots, snapshot_updates = split_into_batches(
        snapshots, ["status", "team_name", "updated_at"]
    )
    mutable_event_columns = ["created_at", "updated_at", "user_id", "conversation_id"]
    events, event_updates = split_into_batches(events, mutable_event_columns)
    account_rows = [
        (1, 1, "Acme", "America/Toronto", 22, 6),
        (1, 1, " Acme ", "America/Toronto ", 22, 6),
        (1, 2, 'Two, "names"', "Europe/Dublin", 1, 18),
        (1, 2, "Two names", "Australia/Lord_Howe", 2, 17),
        (1, LARGE_ID, None, "+02:00", 9, 18),
        (2, 1, "Acme", "Asia/Kathmandu", 0, 24),
        (2, 3, "Ünïcode 会社", "Europe/Madrid", 3, 9),
        (2, 4, "", None, None, 25),
    ]
    account_columns = [column.split()[0] for column in RAW_ACCOUNTS.split(",")]
    agent_rows = [
        (1, "Bot", True),
        (1, " Bot", False),
        (10, "Zoe", False),
        (10, "Émile", None),
        (11, None, None),
        (12, "Zoe", False),
        (13, "", False),
        (LARGE_ID, "Max", False),
    ]
    return {
        "accounts": [dict(zip(account_columns, row)) for row in account_rows],
        "agents": [
            {
                "id": record_id,
                "instance": instance,
                "user_id": user_id,
                "agent_name": name,
            }
            | {"is_ai_agent": is_ai, "agent_role": choice(["AGENT ", None])}
            | {"active_at": format_dirty_timestamp(start_dates[0])}
            for instance in (1, 2)
            for record_id, (user_id, name, is_ai) in enumerate(agent_rows)
        ],
        "support_conversations": snapshots,
        "conversation_events": events,
        "conversation_updates": snapshot_updates,
        "event_updates": event_updates,
        **make_dirty_landing_data(),
    }


def make_dirty_landing_data() -> dict[str, list[dict]]:
    """Build landed files with deliberately corrupted records."""
    events_table = "conversation_events"
    conversations_table = "conversations"
    files = [
        (
            "a/Events.CSV",
            events_table,
            "id,account_id,user_id,event_type,created_at,flag",
            [
                "1,2,3, Conversation_Opened ,2025/03/09 02:30,TRUE",
                "10.0,1e2,10.5,,2025-03-09, false",
                '-10.5, 7 ,abc,"",2025,true',
                "abc,xyz,1,x,,",
                "1,9223372036854775808,1,x,,",
                "9223372036854775807.4,-9223372036854775808,1e-999,x,,",
                "1e999, ,1,x,,",
                "\t1,1,1,x,,",
                "+.5,5.,0x10,x,,",
                "1,2,3",
                "1,2,3,4,5,6,7",
                "",
                None,
            ],
        ),
        (
            "b/events.jsonl",
            events_table,
            None,
            [
                '{"id":1e2,"user_id":10.50,"instance":-0,"account_id":"7","event_type":""}',
                '{"id":1,"id":2,"event_type":"a\\u00e9\\"\\\\","relay":{"id":9,"tries":[1,2]}}',
                ' {"\\u0069d" : 12345678901234567890123, "user_id" : null, "inbox_id" : true} ',
                '{"id":{"x":[1,"}"]},"user_id":2.0,"relay":[],"fake":"{}","ID":5}',
                '{"fake":"[1]","created_at":"2025-03-09T10:00:00.1234567Z"}',
                "{}",
                '{"id":1,"event_type":"cut',
                '{"id":1,',
                '{"id":1} trailing',
                '{"id":1},{"id":2}',
                '{"id":tru,"user_id":1}',
                "{'id':1}",
                '[{"id":1}]',
                "42",
                "null",
                "",
                None,
            ],
        ),
        (
            "b/events_2.json",
            events_table,
            None,
            ['{"id":3,"relay":"plain"}', '{"relay":{"a":1}}'],
        ),
        ("c/events.ndjson", events_table, None, []),
        ("events.csv.bak", events_table, "id", ["1"]),
        (
            "2025 snapshots.csv",
            conversations_table,
            '"team_name";id;"a;b";status',
            [
                '"Line\nbreak; ""quoted""";1;x; Open ',
                'back\\slash;2;5" disk;""',
                '"";;;',
                '"never closed;3;x;y',
                "too;few",
            ],
        ),
        ("会話.csv", conversations_table, "id|uuid\tx,y", ["1|2\t3,4", "1,2"]),
        ("tabs.v2.csv", conversations_table, "id\tinbox_name", ["4\ta,b;c|d"]),
        (
            "_bars_.csv",
            conversations_table,
            "id|inbox_name|rating",
            ['5|"a|b"|2.5', "6|c|3"],
        ),
        ("headless.csv", conversations_table, None, ["1,2"]),
        ("empty.csv", "agents", "id,user_id", []),
        ("notes.txt", None, None, ["hello"]),
    ]
    bodies = [
        (file_id, body) for file_id, (*_, lines) in enumerate(files) for body in lines
    ]
    return {
        "landing_files": [
            {
                "file_id": file_id,
                "file_path": path,
                "source_table": table,
                "header_line": header,
            }
            for file_id, (path, table, header, _) in enumerate(files)
        ],
        "landing_records": [
            {"record_id": record_id, "file_id": file_id, "body": body}
            for record_id, (file_id, body) in enumerate([*bodies, (999, "of no file")])
        ],
    }
