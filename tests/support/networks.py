"""Test datasets, stored as Parquet tables and also exposed as plain Python values."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from graphweft.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "TIMESTAMP_LTZ": pa.timestamp("us", "UTC"),
}


class Network:
    """A dataset directory with an in-memory view of its follower graph."""

    def __init__(self, directory: Path):
        self.folder = directory
        self.dir = str(directory)

    def sql(self, query):
        """Run a DuckDB query against the dataset's tables and return the relation."""
        connection = duckdb.connect()
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            path = self.folder / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query)

    def rows(self, table):
        return self.sql(f"FROM {table}").fetchall()

    def deliver(self, table, rows):
        """Append rows to a table as a new Parquet part file."""
        fields = [field.split() for field in SCHEMAS[table].split(", ")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
        )
        records = [dict(zip(schema.names, row)) for row in rows]
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)

    @cached_property
    def edges(self):
        return self.rows("follow_edges")

    @cached_property
    def ids(self):
        return {row[0] for row in self.rows("people")} | {
            i for e in self.edges for i in e[:2]
        }

    @cached_property
    def links(self):
        return {(src, dst) for src, dst, _ in self.edges if src != dst}

    @cached_property
    def followees(self):
        return group_by_key(self.links)

    @cached_property
    def followers(self):
        return group_by_key((dst, src) for src, dst in self.links)

    @cached_property
    def neighbours(self):
        return group_by_key(self.links | {(dst, src) for src, dst in self.links})


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def write_network(directory, **tables):
    network = Network(directory)
    for name in SCHEMAS:
        network.deliver(name, tables.get(name, []))
    return network


def at(**offset):
    return START_TIME + timedelta(**offset)


def make_event(event_id, src, dst, time, kind="follow", weight=1, delay=timedelta()):
    return (
        event_id,
        src,
        dst,
        kind,
        weight if kind == "follow" else None,
        time,
        time + delay,
    )


def make_archive_rows(**files):
    """Build line archive rows from ``name=[lines]`` keyword arguments."""
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def generate_dirty_tables(seed=7):
    """Generate tables for about sixty accounts, covering dirty data and edge cases.

    All names and lines, including the corrupted ones, are synthetic test data.
    """
    rng = random.Random(seed)
    accounts = list(range(1, 49))
    return {
        "people": _generate_people(rng, accounts),
        "follow_edges": _generate_follows(rng, accounts),
        "referral_edges": _generate_referrals(rng, accounts),
        "edge_lines": _generate_edge_lines(rng),
        "name_lines": _generate_name_lines(),
        "graph_nodes": _generate_nodes(rng, accounts),
        "follow_events": _generate_events(rng, accounts),
        "profile_updates": _generate_updates(rng, accounts),
        "route_requests": _generate_requests(rng, accounts),
        "landmarks": [
            (2, "music"),
            (4, "music"),
            (4, "music"),
            (4, "Music"),
            (80, "alone"),
        ]
        + [(99, "music"), (98, "nobody"), (10, None)],
    }


_NAMES = [None, "", " Ola ", "Ola", "ola", 'Ru, "Jr."', "Line\nbreak\r"]
_NAMES += ["Zoë", "\uff21", "\U0001f331"]
_AGES = [
    None,
    -1,
    0,
    29,
    30,
    30,
    31,
    44,
    44,
    120,
    121,
    INT_MAX,
    INT_MIN,
    *range(18, 70, 4),
]


def _generate_people(rng, accounts):
    person_ids = [
        *accounts[:-3],
        80,
        81,
        -5,
        LONG_MIN,
        *rng.choices(accounts[:20], k=15),
        *[3] * 20,
    ]
    rows = [(i, rng.choice(_NAMES), rng.choice(_AGES)) for i in person_ids]
    return rows + rows[25:30]


def _generate_follows(rng, accounts):
    pairs = [(rng.choice(accounts), rng.choice(accounts)) for _ in range(70)]
    pairs += [(i, 1) for i in accounts if i % 3]
    pairs += [(hub, i) for hub in (2, 4, 6, 8) for i in rng.sample(accounts, 30)]
    pairs += [(i, hub) for hub in (2, 4, 6) for i in rng.sample(accounts, 9)]
    pairs += [
        (bot, i) for bot in range(50, 56) for i in (1, 3, 5, 7, 9, 11, 20 + bot % 3)
    ]
    pairs += [(70, 71), (71, 72), (72, 71), (73, 72), (75, 75), (9, 9), (9, 9)]
    pairs += [(7, LONG_MAX), (LONG_MIN, 7), (LONG_MIN, LONG_MAX)]
    rows = [
        (*pair, rng.choice([None, 0, 1, 1, 2, 3, 5, 6, 9, INT_MAX])) for pair in pairs
    ]
    negative_weight_rows = [(5, 60, -4), (11, 60, 1), (60, 61, INT_MIN)]
    return rows + rows[:10] + [(12, 13, INT_MAX)] * 20 + negative_weight_rows


def _generate_referrals(rng, accounts):
    pairs = [
        (rng.choice(accounts[: i - 1]), i)
        for i in accounts[1:]
        for _ in range(1 + i % 2)
    ]
    pairs += [(5, i) for i in accounts[20:40]] + [(44, 44), (44, 90)]
    pairs += [(3, 91), (91, 92), (92, 93), (93, 91)]
    pairs += [(93, 94), (94, 95), (95, 96), (96, 95), (96, 97)]
    rows = [
        (*pair, rng.choice([None, -3, -1, 0, 1, 1, 2, 7, INT_MAX])) for pair in pairs
    ]
    return rows + rows[:8]


def _generate_edge_lines(rng):
    clean = [
        f"{rng.randint(1, 15)} {rng.choice([3, 3, *range(1, 16)])}" for _ in range(60)
    ]
    parseable = [
        "\t1 \t2 ",
        "+4 0005",
        "-3 2 more fields",
        "2 2",
        f"{LONG_MAX} {LONG_MIN}",
        "5 6 #",
    ]
    skipped = ["", " \t", "# comment", " #1 2"]
    malformed = [
        "7",
        "1,2",
        "1\u00a02",
        "a b",
        "1.0 2",
        "1e3 2",
        f"{LONG_MAX + 1} 1",
        "\u0661 2",
    ]
    malformed += ["1 2\r", "1 2\u2028", "1 #2", "+ 1"]
    files = {
        "a.txt": clean[:20] + parseable,
        "007": skipped + clean[20:],
        "_é/b c=%.txt": malformed,
    }
    return make_archive_rows(**files)


def _generate_name_lines():
    parseable = [
        "1,Ola",
        " 2 , padded ",
        "3,",
        "+004,Ru,extra",
        '5,"Ru, Jr."',
        "77,stray",
        "6,Zoë\r",
    ]
    malformed = [
        "id,name",
        "",
        "8",
        ",nameless",
        "\t9,tabbed",
        "1.5,half",
        "# 3,comment",
    ]
    return make_archive_rows(
        first=parseable + malformed, second=["1,Ola", "1,Other", *["3,again"] * 15]
    )


def _generate_nodes(rng, accounts):
    labels = [["user"]] * 5 + [["user", "bot"], ["user", "user", None]]
    labels += [["User"], [], [None], ["org"]]
    sexes = ["F", "F", "M", "M", None, "", "f", " M"]
    return [
        (i, *map(rng.choice, (labels, _NAMES, _AGES, sexes, [None, None, "", "about"])))
        for i in [*accounts[1:], 50, 51, 200, 201]
    ]


def _generate_events(rng, accounts):
    active_ids = [*accounts[:14], 70, 85, 86]
    kinds = ["follow"] * 4 + ["unfollow"] * 2 + ["mute", "FOLLOW"]
    events = [
        (
            rng.choice(active_ids),
            rng.choice([1, 1, *active_ids]),
            at(hours=6 * rng.randrange(40)),
            kind,
        )
        for kind in rng.choices(kinds, k=220)
    ]
    events += [(30, 31 + i % 7, at(minutes=5 * i), "follow") for i in range(14)]
    events += [
        (30, 20 + i, at(minutes=70, microseconds=1 + i), "follow") for i in range(10)
    ]
    events += [(31, 20 + i, at(seconds=i), "follow") for i in range(9)]
    events += [(40, 41, at(hours=5), "follow"), (87, 87, at(days=-20000), "follow")]
    events += [
        (41, 40, at(hours=29, microseconds=offset), "follow") for offset in (-1, 0, 1)
    ]
    events += [(2, i, at(days=12), "unfollow") for i in accounts[::3]]
    events += [(60, 61, at(days=7, microseconds=-1), "unfollow")]
    hour = timedelta(hours=1)
    delays = [0 * hour, hour, hour + timedelta(microseconds=1), 1000 * hour]
    rng.shuffle(events)
    rows = [
        make_event(
            event_id, *event, rng.choice([None, 0, 2, 5, 6, 9]), rng.choice(delays)
        )
        for event_id, event in enumerate(events)
    ]
    return rows + rows[:25]


def _generate_updates(rng, accounts):
    rows = [
        (
            update_id,
            rng.choice([*accounts[:25], 300, 301, 302]),
            rng.choice(_NAMES),
            rng.choice(_AGES),
            rng.random() < 0.35,
            at(days=rng.randint(0, 2)),
        )
        for update_id in range(50)
    ]
    return rows + rows[:6]


def _generate_requests(rng, accounts):
    sources = [2, 2, 4, 71, 99, None]
    targets = [*accounts, 99, *[None] * 5]
    pairs = [(rng.choice(sources), rng.choice(targets)) for _ in range(40)]
    pairs += [(80, 80), *[(2, 1)] * 19, *[(None, None)] * 19]
    return [(request_id, *pair) for request_id, pair in enumerate(pairs)]
