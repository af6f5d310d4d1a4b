"""Generate small test datasets with a high proportion of edge cases.

All names, contact details, card numbers, messages and malformed files are synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from cardmill.sources.column_map import TABLE_IDS
from cardmill.sources.tables import DELIVERED_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

MAPPED_TABLES = {
    table_id: (name, DELIVERED_COLUMNS[name]) for name, table_id in TABLE_IDS.items()
}
COLUMN_MAP = json.dumps(
    {
        **{
            key: {
                "table": name,
                "file": f"t{key}.csv",
                "columns": {f"{i:02}": c for i, c in enumerate(columns)},
            }
            for key, (name, columns) in MAPPED_TABLES.items()
        },
        "09": {"table": "never_delivered", "file": "t09.csv", "columns": {}},
        "90": {"table": "retired"},
        "draft": {"table": "notes", "file": "notes.txt", "columns": {"00": "note"}},
    }
)

EDGE_CASE_IDS = [
    "",
    " ",
    "abc",
    "1.5",
    "1e1",
    "-3",
    "0",
    "-0",
    "9223372036854775808",
    "9007199254740993",
    "٣",
    "0x1F",
]
EDGE_CASE_AMOUNTS = [
    "",
    "NaN",
    "inf",
    "1e999",
    "1,200.50",
    "$5",
    "5d",
    "-.5",
    "1.5e+03",
    "-0",
    "5.",
    " 7\t",
    "6e8",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024",
    "2024-02-30",
    "2024-01-01 24:00:00",
    "0000-01-01",
    "03/04/2024",
    "31.01.2024 08:00:00",
    "2024-01-11 12:00:00",
    "2024-01-11 11:59:59.999999",
    "2024-01-01T12:00",
    "2024-03-10 02:30:00.1234567",
    "2024-03-10T02:30:00+05:00",
    "2024-03-10 02:30Z",
    "1969-12-31 23:59:59.5",
    "2023-10-03 12:00:00",
    "2024-04-10 12:00:00",
    "2024-04-10 12:00:00.000001",
    "2031-01-01",
    "\u00a02024-02-29 ",
]
MESSAGES = [
    "Paid 12 to shop 4",
    'Said "no", twice',
    "two\nlines",
    "cr\rlf\r\nend",
    "back\\slash\\",
    "NULL",
    "",
    " x ",
    "Ошибка 7",
    "😀,😀",
    "#first",
    '"',
    "long " * 3000,
]


class RowGenerator:
    """Generate rows with frequent key collisions and boundary values for the business rules."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=(None,), odd_share=0.15):
        if self.random.random() < odd_share:
            return self.random.choice([*edge_cases, None, None])
        return self.random.choice(typical_values)

    def id(self, max_id):
        number = self.random.randint(1, max_id)
        variants = [f"{number}"] * 8 + [
            f"00{number}",
            f"{number}.0",
            f" {number}\t",
            f"+{number}",
        ]
        return self.pick(variants, EDGE_CASE_IDS, 0.08)

    def money(self, *typical_values):
        return self.pick([str(amount) for amount in typical_values], EDGE_CASE_AMOUNTS)

    def time(self):
        burst_ts = datetime(2024, 2, 29, 23, 40) + timedelta(
            minutes=self.random.randint(0, 40)
        )
        wide_range_ts = datetime(2023, 10, 1) + timedelta(
            hours=12 * self.random.randint(0, 440)
        )
        return self.pick([str(burst_ts), str(wide_range_ts)], EDGE_CASE_TIMESTAMPS)

    def word(self, *typical_values):
        word = self.random.choice(typical_values)
        return self.pick(
            [word],
            [
                word.upper(),
                f" {word} ",
                f"{word}\t",
                f"\u00a0{word}",
                "",
                " " * 49 + word,
            ],
            0.25,
        )

    def users(self):
        number = self.random.randint(1, 70)
        edge_case_emails = [
            "a@q.test",
            "a@@mail.test",
            " u1@mail.test",
            "U2@MAIL.TEST",
            "x" * 260 + "@mail.test",
            "",
        ]
        edge_case_phones = [
            "tel:999123",
            "+999 12 34 56",
            "٩٩٩١٢٣٤",
            "x" * 46 + "999123",
            "(999) 000001",
            "",
        ]
        return (
            self.id(40),
            self.pick(["Ana Test", " Zoë "], ["Иван", "", "\t名前"]),
            self.pick([f"+999{self.random.randint(1, 70):06}"], edge_case_phones, 0.3),
            self.pick([f"u{number}@mail.test"], edge_case_emails, 0.3),
            self.time(),
            self.time(),
            self.pick(
                ["False", "0", "no"],
                ["TRUE", "yes", "1", "y", "1.0", "yes\t", " " * 8 + "true"],
                0.3,
            ),
            self.money(0, 100, 100, 5000, 50000, 50000.25, 500000000, 500000001),
        )

    def cards(self):
        card_number = self.pick(
            [f"{self.random.randint(1, 150):016}"],
            ["", " ", "9" * 50 + "1", "9" * 50 + "2", "😀" * 50],
        )
        return (
            self.id(50),
            self.id(42),
            card_number,
            self.money(-5, 0, 100, 5000, 20000),
            self.time(),
            self.word("debit", "credit"),
            self.money(0, -1, 100, 7500, 20000),
            self.word("active", "active", "active", "blocked", "inactive", "expired"),
            self.pick(["False", "0", "True"], ["no", " false ", "0.0", ""]),
        )

    def transactions(self):
        return (
            self.id(1200),
            self.id(self.random.choice([4, 55])),
            self.id(self.random.choice([3, 55, 400])),
            self.money(-20, 0, 100, 100, 100, 100.25, 7500, 7500, 15000, 15000.25),
            self.word("completed", "completed", "completed", "failed", "pending"),
            self.time(),
            self.word("payment", "payment", "transfer"),
        )

    def logs(self):
        return (
            self.id(900),
            self.id(1250),
            self.pick(MESSAGES),
            self.time(),
            self.word("INFO", "error", "error"),
        )

    def reports(self):
        return (
            self.id(40),
            self.word("daily", "daily", "weekly"),
            self.time(),
            self.id(9),
            self.id(9),
            self.money(9),
        )

    def scheduled_payments(self):
        due_at = self.pick(
            ["2024-04-10 12:00:00", "2024-04-11", "2024-05-01 08:00"],
            EDGE_CASE_TIMESTAMPS,
        )
        ids = self.id(150), self.id(55), self.id(55)
        return (
            *ids,
            self.money(-5, 50, 100, 9000),
            due_at,
            self.word("pending", "failed"),
        )

    def limit_changes(self):
        return (
            self.id(55),
            self.money(0, 100, 7500),
            self.time(),
            self.time(),
            self.pick(["ops", "2024-01-01"]),
        )

    def file(self, table_id):
        name, columns = MAPPED_TABLES[table_id]
        column_indices = [
            index for index in range(len(columns)) if self.random.random() > 0.03
        ]
        if self.random.random() < 0.3:
            self.random.shuffle(column_indices)
        header_variants = [
            "99-{code}",
            " {key}-{code}",
            "{key}-{code} ",
            "{name}",
            "{key}-42",
            "{key}-01",
            "a.b`c",
            "",
            "ID",
        ]
        header = [
            (self.pick(["{key}-{code}"], header_variants, 0.1) or "{code}").format(
                key=table_id, code=f"{i:02}", name=columns[i]
            )
            for i in column_indices
        ]
        records = [header]
        for _ in range(self.random.randint(0, 25)):
            row = getattr(self, name)()
            fields = [
                self.pick([row[i]], ["NA", "#N/A N/A"], 0.02) for i in column_indices
            ]
            records.append(fields[: self.pick([len(fields)], [0, 2], 0.1)])
        text = self.random.choice(["\n", "\r\n", "\r"]).join(
            map(_as_csv, records)
        ) + self.pick(["", "\n"], odd_share=0)
        content = text.encode(
            self.random.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
        )
        return self.pick(
            [content],
            [
                b"",
                b"\r\n\n",
                content + b"\n" + b"," * 12,
                content + b'\n1,"never\nends',
            ],
        )


def _as_csv(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_table(path, name, rows):
    """Write tuples to a Parquet file using the declared schema of table `name`."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_tables(seed=1):
    """Generate every input table as a list of tuples, keyed by table name."""
    generator = RowGenerator(seed)
    row_counts = {
        "users": 70,
        "cards": 90,
        "transactions": 1800,
        "logs": 1200,
        "reports": 50,
        "scheduled_payments": 200,
    }
    tables = {
        f"stg_{name}": [(3 * i, *getattr(generator, name)()) for i in range(count)]
        for name, count in row_counts.items()
    }
    files = [
        (f"t{key}.csv", generator.file(key))
        for key in list(MAPPED_TABLES) * 9 + ["03"] * 12
    ]
    files += [files[2], ("notes.txt", b'a\n"open'), ("T03.CSV", b"03-00\n1")]
    tables["landing_files"] = [(2 * i, *file) for i, file in enumerate(files)]
    tables["column_map"] = [("current", COLUMN_MAP), ("old", "[]")]
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 999999) + timedelta(hours=7 * step)
        for step in range(20)
    ]
    tables["retrieveinfo"] = [
        (
            5 * i,
            generator.pick(
                ["t01.csv", "t02.csv"], ["", ' a,"b" ', "#x", "two\r\nlines"]
            ),
            generator.pick(timestamps),
            generator.pick([3, 9]),
            generator.pick([3, 9]),
            generator.pick([0, 0, 1], [2, -1]),
            generator.pick(MESSAGES),
        )
        for i in range(80)
    ]
    tables["fraud_reviews"] = [
        (
            i // 2,
            generator.id(1250),
            generator.pick(timestamps),
            generator.pick([False] * 9 + [True]),
        )
        for i in range(300)
    ]
    log_files = {f"log {i}": generator.file("04") or b"" for i in range(12)}
    tables["log_file_blocks"] = split_into_blocks(
        log_files, generator.random, longest=400
    )
    return tables


def split_into_blocks(files, rng, longest):
    """Split files at random offsets into interleaved (block id, file name, bytes) rows. Blocks may be empty."""
    blocks = []
    for name, content in files.items():
        offsets = sorted(
            rng.choices(range(len(content) + 1), k=2 * len(content) // longest + 1)
        )
        blocks += [
            (i, name, content[start:end])
            for i, (start, end) in enumerate(pairwise([0, *offsets, len(content)]))
        ]
    return [(3 * i - 5, *block[1:]) for i, block in enumerate(sorted(blocks))]


def write_edge_case_folder(data_dir, seed=1):
    """Write each edge-case table shuffled across several files, so jobs cannot rely on storage order."""
    for name, rows in generate_edge_case_tables(seed).items():
        random.Random(seed).shuffle(rows)
        for part in range(3):
            write_table(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(data_dir)


def write_empty_folder(data_dir):
    """Write the column map and an empty Parquet file for every other table."""
    for name in SCHEMAS:
        write_table(
            data_dir / f"{name}.parquet",
            name,
            [("current", COLUMN_MAP)] if name == "column_map" else [],
        )
    return str(data_dir)
