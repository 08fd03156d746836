"""Test datasets: the supplied sample and small generated ones, stored as Parquet tables.

All names, ids and malformed lines below are synthetic.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from carewalk.sources.schemas import DIRECTORY_WIDTH, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class Dataset:
    """A folder containing all tables. Model quality is only checked on `realistic` data."""

    folder: str
    realistic: bool = False

    def answer(self, sql: str) -> tuple[list[str], list[tuple]]:
        """Run a DuckDB query over the tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for table_name in TABLE_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{self.folder}/{table_name}.parquet'"
                )
            result = connection.sql(sql)
            return result.columns, result.fetchall()

    def rows(self, sql: str) -> list[tuple]:
        """Run a DuckDB query over the tables and return its rows."""
        return self.answer(sql)[1]

    def edges(self) -> list[tuple]:
        """Return the referral rows as (follower, target) tuples."""
        return self.rows("SELECT follower_id, user_id FROM referrals")


def to_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Convert rows to an Arrow table. `schema` is either a DDL string or a table name."""
    fields = (field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write one Parquet file with the table's declared schema."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(rows, table_name), path)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> Dataset:
    """Write every table to `folder`. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return Dataset(str(folder))


def make_npi(number: int) -> str:
    """Build a ten-digit provider id."""
    return f"9{number:09d}"


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp `day_offset` days after 2023-01-01, a Sunday."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_directory_line(
    provider_id: str,
    *,
    kind: str = "1",
    org: str = "",
    last: str = "Last",
    first: str = "First",
    middle: str = "",
    state: str = "XA",
    code: str = "C0",
) -> str:
    """Build a provider directory CSV line with 51 quoted fields."""
    fields = {
        1: provider_id,
        2: kind,
        5: org,
        6: last,
        7: first,
        8: middle,
        31: "Town",
        32: state,
    }
    values = ((fields | {48: code}).get(position, "") for position in range(1, 52))
    return ",".join('"' + value.replace('"', '""') + '"' for value in values)


def directory_row(line: str) -> list[str | None]:
    """Split a directory line into a row of the `providers` table."""
    fields = [field or None for field in line.split(",")]
    return (fields + [None] * DIRECTORY_WIDTH)[:DIRECTORY_WIDTH]


def make_dirty_tables() -> dict[str, list]:
    """Build small versions of all tables with every data quality issue the jobs must handle."""
    rng = random.Random(7)
    ids = [make_npi(number) for number in range(30)]
    referrals = _make_dirty_referrals(rng, ids)
    taxonomy = [
        *(
            (f"C{n}", f"Type {n % 3}", f"Class {n}", "Niche" if n % 2 else None)
            for n in range(5)
        ),
        ("C0", "Type 0", "Class 0", None),
        ("C1", "Type 0", "Reworded", None),
        ("C5", None, "Class 5", None),
        ("C6", "Type 1", None, None),
        (None, None, None, None),
    ]
    taxonomy_lines = [
        "C0\tType 0\tClass 0",
        "C1\tType 1\tClass 1\tNiche\tnote",
        'C2\t"Type 2"',
        "",
        "C9",
    ]
    return {
        "referrals": referrals,
        "providers": [directory_row(line) for line in _make_dirty_directory(rng, ids)],
        "taxonomy": taxonomy,
        "saved_ranks": _make_dirty_saved_ranks(rng, ids),
        "referral_lines": _make_dirty_referral_lines(rng, ids),
        "provider_lines": [
            (
                line_id,
                timestamp_at_day(7 * rng.randrange(4)),
                timestamp_at_day(rng.randrange(60)),
                line,
            )
            for line_id, line in enumerate(
                _make_dirty_directory(rng, ids[:12] * 3 + [make_npi(77)])
            )
        ],
        "taxonomy_lines": list(enumerate(taxonomy_lines)),
    }


def _make_dirty_referrals(rng: random.Random, ids: list[str]) -> list[tuple]:
    def make_path_edges(*nodes: int) -> list[tuple]:
        return [(make_npi(src), make_npi(dst)) for src, dst in zip(nodes, nodes[1:])]

    dirty_ids = [
        None,
        "",
        "#",
        f" {ids[0]}",
        "0000000000",
        "é",
        "\uff5e",
        "\U0001f3e5",
        'a"\tb',
    ]
    edges = [
        *((rng.choice(ids), rng.choice(ids)) for _ in range(170)),
        *((provider_id, ids[0]) for provider_id in ids),
        *[(ids[1], ids[2])] * 40,
        *((rng.choice(ids), dirty_id) for dirty_id in dirty_ids * 2),
        *((dirty_id, rng.choice(ids)) for dirty_id in dirty_ids * 2),
        *((ids[n], make_npi(dst)) for n in range(6) for dst in (40, 41)),
        *make_path_edges(50, 51, 52, 53, 3),
        *make_path_edges(4, 55, 56, 57, 55),
        *make_path_edges(60, 61, 60),
        *make_path_edges(62, 62),
        (None, None),
        (None, make_npi(50)),
        (make_npi(63), None),
        (None, make_npi(64)),
    ]
    quantities = [1, 2, 3, 5, 20, 0, -4, None, INT_MAX]
    return [(target, follower, rng.choice(quantities)) for follower, target in edges]


def _make_dirty_directory(rng: random.Random, ids: list[str]) -> list[str]:
    last_names = [
        "Ash",
        "van der Berg",
        " padded ",
        "Østé",
        'O"Neil',
        "",
        "\U0001f3e5",
        "a\\b",
    ]
    lines = [
        make_directory_line(
            provider_id,
            kind=rng.choice(["1", "1", "2", ""]),
            org=rng.choice(["", "", "", "", "Clinic", "Clinic", "Care, Inc"]),
            last=rng.choice(last_names),
            middle=rng.choice(["", "q"]),
            state=rng.choice(["XA", "XA", "XB", "XB", "xb", ""]),
            code=rng.choice([f"C{number}" for number in range(8)]),
        )
        for provider_id in [
            *ids[:-3],
            *ids[:4],
            make_npi(55),
            make_npi(56),
            make_npi(57),
            "",
        ]
    ]
    malformed_lines = [
        '"NPI","Kind"',
        "",
        f'"{ids[5]}","1","unclosed',
        lines[6].replace('"First"', ""),
    ]
    return [*lines, lines[0], lines[7].replace('"Town"', 'To"wn'), *malformed_lines]


def _make_dirty_saved_ranks(rng: random.Random, ids: list[str]) -> list[tuple]:
    neighbour_ids = [*ids, None, make_npi(99)]
    rows = [
        (
            provider_id,
            rng.choice([None, 0.01, 0.01, rng.random()]),
            rng.choices(neighbour_ids, k=n % 7),
        )
        for n, provider_id in enumerate(ids[:25])
    ]
    rows_without_neighbours = [(make_npi(98), 0.3, None), (make_npi(97), 0.1, [None])]
    return [*rows, *rows_without_neighbours, (None, 0.2, ids[:3]), ("", 0.4, [""])]


def _make_dirty_referral_lines(rng: random.Random, ids: list[str]) -> list[tuple]:
    a, b = ids[:2]
    quantities = [
        "",
        "0",
        "+7",
        "-3",
        " 4",
        "007",
        "1.5",
        "n/a",
        "\u0663",
        INT_MAX,
        INT_MAX + 1,
    ]
    lines = [
        *(f"{rng.choice(ids[:12])},{rng.choice(ids[:12])},{n % 9}" for n in range(150)),
        *(f"{a},{b},{quantity}" for quantity in quantities),
        *[
            "",
            "to,from,count",
            a,
            f"{a},{b}",
            f",{b},1",
            f"{a},,1",
            f"{a};{b};1",
            f" {a},{b},1",
        ],
        *[f"{a},{b},1,resent", f"{make_npi(88)},{a},1", f'"{a}",{b},1'],
    ]
    rows = []
    for line_id, line in enumerate(lines):
        referred_day = rng.choice([0, 1, 90, 181, rng.uniform(0, 200)])
        received_day = referred_day + rng.choice([0, 0.5, 7, 7.001, 50])
        rows.append(
            (
                line_id,
                timestamp_at_day(referred_day) if line_id % 23 else None,
                timestamp_at_day(received_day),
                line,
            )
        )
    return rows + rng.sample(rows, 20)
