"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import json
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq

from cardmill.definitions import expand_parser_macros
from cardmill.sources.column_map import KNOWN_TABLES
from cardmill.sources.landing import NULL_TOKENS
from cardmill.sources.tables import EXTRACT_COLUMNS
from tests.made_up import write_table
from tests.support import run_sql


@dataclass
class File:
    state: str
    encoding: str | None = None
    header: list[str] | None = None
    records: list[list[str]] = field(default_factory=list)
    fault: str | None = None
    fault_record: int | None = None


def parse_csv_bytes(content):
    """Parse CSV bytes with a character-by-character state machine."""
    if content is None:
        return File("missing")
    try:
        text, encoding = content.decode("utf-8-sig"), "UTF-8"
    except UnicodeDecodeError:
        text, encoding = content.decode("latin-1"), "ISO-8859-1"
    records = []
    fields = []
    value = []
    state = "start"
    was_quoted = False
    for char in text + "\n":
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                value.append(char)
        elif char == '"' and state in ("start", "after quote"):
            if state == "after quote":
                value.append(char)
            state, was_quoted = "quoted", True
        elif char not in ",\r\n":
            value.append(char)
            state = "plain"
        elif (
            char != ","
            and not fields
            and not was_quoted
            and not "".join(value).strip(" \t")
        ):
            value, state = [], "start"
        else:
            was_quoted = False
            fields.append("".join(value))
            value, state = [], "start"
            if char != ",":
                if records and len(fields) > len(records[0]):
                    return File(
                        "malformed",
                        encoding,
                        fault="surplus fields",
                        fault_record=len(records),
                    )
                records.append(fields)
                fields = []
    if state == "quoted":
        return File(
            "malformed", encoding, fault="open quote", fault_record=len(records)
        )
    return (
        File("readable", encoding, records[0], records[1:])
        if records
        else File("empty", encoding)
    )


def by_suffix(header, table_id, codes):
    return codes.get(header.rpartition("-")[2], header)


def by_key(header, table_id, codes):
    prefix, separator, code = header.partition("-")
    return (
        codes[code]
        if separator and prefix == table_id and code in codes
        else header.strip()
    )


class Landing:
    """The landing files and column map of a data directory."""

    def __init__(self, data_dir):
        column_maps = pq.read_table(Path(data_dir) / "column_map.parquet").to_pylist()
        self.map = json.loads(
            next(row["body"] for row in column_maps if row["map_name"] == "current")
        )
        rows = (
            pq.read_table(Path(data_dir) / "landing_files.parquet")
            .sort_by("file_id")
            .to_pylist()
        )
        self.files = [
            (row["file_id"], row["file_name"], parse_csv_bytes(row["content"]))
            for row in rows
        ]
        self.contents = {row["file_id"]: row["content"] for row in rows}
        self.catalog = {
            key: entry
            for key, entry in self.map.items()
            if key.isdigit() and "columns" in entry
        }

    def files_of(self, table_id):
        return [
            (file_id, file)
            for file_id, name, file in self.files
            if name == f"t{table_id}.csv"
        ]

    def records(self, table_id, resolve_header):
        """Yield a table's records in file order, as dicts that return None for missing columns."""
        codes = self.map[table_id]["columns"]
        for file_id, file in self.files_of(table_id):
            for record_no, fields in enumerate(file.records, 1):
                record = defaultdict(
                    lambda: None,
                    file_id=file_id,
                    record_no=record_no,
                    encoding=file.encoding,
                )
                for header, value in zip(file.header, fields + [""] * len(file.header)):
                    record.setdefault(
                        resolve_header(header, table_id, codes),
                        None if value in NULL_TOKENS else value,
                    )
                yield record

    def rows(self, table_id, resolve_header, columns):
        return [
            tuple(record[name] for name in columns)
            for record in self.records(table_id, resolve_header)
        ]

    def as_staging(self, output_dir, resolve_header=by_suffix):
        """Write the six decoded tables as staging tables so that the SQL definitions can run against them."""
        for table_id, name in KNOWN_TABLES.items():
            rows = [
                (pos, *row)
                for pos, row in enumerate(
                    self.rows(table_id, resolve_header, EXTRACT_COLUMNS[name])
                )
            ]
            write_table(output_dir / f"stg_{name}.parquet", f"stg_{name}", rows)
        return str(output_dir)


def parse_with_sql(data_dir, records, select_exprs):
    """Evaluate SQL parsing expressions on records of five strings, exposed as columns `a` to `e`."""
    write_table(
        data_dir / "stg_logs.parquet",
        "stg_logs",
        [(pos, *record) for pos, record in enumerate(records)],
    )
    sql = f"SELECT {select_exprs} FROM stg_logs texts (place, a, b, c, d, e) ORDER BY place"
    return run_sql(data_dir, expand_parser_macros(sql))[1]


def components(edges):
    """Map each node in `edges` to the set of nodes in its connected component."""
    component_by_node = {}
    for a, b in edges:
        larger, smaller = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def page_rank(edges, iterations=20, damping=0.85):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = defaultdict(float)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def earliest_arrivals(edges):
    """Find each node's earliest arrival from (timestamp, edge_id, source, node, is_seed) edges.

    Edges are traversed in time order. A source of None does not propagate reachability.
    """
    arrivals = {}
    for timestamp, edge_id, source, node, is_seed in sorted(edges):
        if is_seed or (source in arrivals and arrivals[source][0] < timestamp):
            arrivals.setdefault(node, (timestamp, edge_id))
    return [(node, *arrival) for node, arrival in arrivals.items()]


def area_under_curve(scores_and_labels):
    """Compute ROC AUC from (score, label) pairs as the probability that a positive outscores a negative."""
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
