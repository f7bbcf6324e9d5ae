"""Synthetic test data, much of it intentionally malformed."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lexiloom.catalog import MODELLED_RELATIONS, PROFILED_RELATIONS, SEMANTIC_RELATIONS
from lexiloom.execution.literals import literal_table
from lexiloom.sources.tables import NUMBERED_LINES_SCHEMA, SCHEMAS, table_path

# A dump that covers each filter and join boundary case once, with two malformed lines at the end.
DUMP = """\
// a comment may mention eid=0|n="x"|t=1|w=1
rtid=6|name="r_isa"|long_label="générique"|info="hyperonyme"
rtid=9|name="r_has_part"|long_label=" partie "|info="a|b"
rtid=15|name="r_lieu"|long_label="lieu"|info=""
rtid=0|name="r_other"|long_label="autre"|info="non sémantique"

eid=1|n="chat"|t=1|w=500
eid=2|n="animal"|t=1|w=900
eid=3|n="queue"|t=1|w=50
eid=4|n="chat"|t=2|w=60|extra="félin"
eid=5|n="pomme de terre"|t=1|w=80
eid=6|n="forêt"|t=777|w=-5
eid=7|n="maison"|t=8|w=70
eid=8|n="toit"|t=999|w=70
eid=9|n="Chat"|t=1|w=12.9
eid=10|n="a|"b""|t=1|w=1
rid=1|n1=1|n2=2|t=6|w=100
rid=2|n1=4|n2=2|t=6|w=51
rid=3|n1=1|n2=3|t=9|w=50
rid=4|n1=2|n2=6|t=15|w=25
rid=5|n1=1|n2=6|t=15|w=24
rid=6|n1=2|n2=1|t=6|w=-30
rid=7|n1=1|n2=2|t=0|w=200
rid=8|n1=5|n2=6|t=15|w=90
rid=9|n1=1|n2=7|t=15|w=90
rid=10|n1=1|n2=8|t=15|w=90
rid=11|n1=1|n2=404|t=6|w=90
rid=12|n1=1|n2=2|t=13|w=90
rid=13|n1=3|n2=3|t=9|w=60.5
rid=14|n1=1|n2=2|t=9|w=30
rid=15|n1=9|n2=2|t=6|w=90
rid=16|n1=1|n2=x|t=6|w=90
eid=11|n=""|t=1|w=5
"""

VECTORS = """\
6 3
chat 1.0 0.0 0.5
animal 0.8 0.1 0.4
queue 0.0 1.0 -0.5
forêt -1.0 0.2 0.0
maison 0.3 -0.7 1e-1
toit 0.2 -0.6 0.3
cassé 0.1 nan 0.3
"""

EDGE_CASE_WORDS = [
    *(
        "chat",
        "Chat",
        "été",
        "007",
        "7",
        "a,b",
        'dit"on',
        '"cité"',
        "back\\",
        '\\"',
        "#tag",
    ),
    *(
        "x|y",
        "mi\u00a0temps",
        "🐈",
        "\uffee",
        "null",
        "source_name",
        "tab\tulé",
        "l'an",
        "a.b",
    ),
]
_OTHER_NAMES = [
    None,
    "",
    " ",
    " chat ",
    "ÉTÉ",
    "e\u0301te\u0301",
    "pomme de terre",
    "absent",
    "zz",
]
_LABELS = (
    ["0"] * 14
    + ["1"] * 6
    + ["2", "3", "00", "1.0", " 1", "-1", "", "?", "1234567890", None]
)
_WEIGHTS = [None, -7.0, 0.0, 24.0, 24.5, 25.0, 50.0, 50.5, 51.0, 51.0, 80.0, 120.0]
_CODES = [0, 6, 6, 6, 9, 9, 10, 15, 17, 41, 42, 53, 54, 70, 119]

EDGE_CASE_DUMP_LINES = [
    "",
    "// rid=1|n1=1|n2=2|t=6|w=90",
    "  rid=1|n1=1|n2=2|t=6|w=90",
    'rtid=7|name="r_short"',
    'rtid=8|name="r_x"|long_label="x"|info=',
    'rtid=8|name="|long_label="x"|info="y"',
    'rtid=x|name="r_x"|long_label="x"|info="y"',
    'rtid=" 11\t"|nom__=r_bare|0123456789=""twice""|info=" cut|here"|more',
    'rtid=9|name="r_holo"|long_label="renamed"|info="eid=1"',
    'eid=900|n=""|t=1|w=5',
    'eid=-901|n="minus"|t=1|w=5',
    'eid=99999999999999999999|n="huge"|t=1|w=5',
    'eid=902|n="huge"|t=1|w=99999999999999999999',
    'text eid=903|n="w=3"|t=9|w=7 "|t=-1|w=-80.9 text',
    'eid=904|n="line\u2028break"|t=1|w=0005',
    "rid=1|n1=1|n2=2|t=6",
    "rid=1|n1=1|n2=2|t=6|w=",
    'rid=1|n1=1|n2=2|t=6|w=""',
    "rid=1|n1=+1|n2=2|t=6|w=30",
    "rid=1|n1=1.0|n2=2|t=6|w=30",
    "rid=1|n1=\u0661|n2=2|t=6|w=30",
    "rid=9223372036854775808|n1=1|n2=2|t=6|w=30",
    *(
        f"rid=2|n1=1|n2=2|t=6|w={w}"
        for w in ("NaN", "37,5", "1e999", ".5", "5.", "1f", ' "5"')
    ),
    'rid=-9223372036854775808|🐈🐈=1|xx="2|t= 6\t"|w=+1.2e2|v=2',
]

EDGE_CASE_FEATURE_LINES = [
    "",
    " \t",
    "{}",
    "null",
    "7",
    '[{"r_isa":"1"}]',
    '{"r_isa":"1"} trailing',
    '{"r_isa":"1"}{"r_isa":"0"}',
    '{"r_isa":"1"},{"r_isa":"0"}',
    '{"r_isa":"1"}]}',
    "{'r_isa':'1'}",
    '{"r_isa":"1","sourceFeatures":{"type":1,"values":[0.1,',
    ' {"r_isa":2,"r_holo":true,"r_lieu":1.5,"corrupt":"x","source_name":"\\u00e9\\"t\\\\"} ',
    '{"r_isa":"1","sourceFeatures":"text","destinationFeatures":{"type":2,"values":[1]}}',
    '{"sourceFeatures":{"type":0,"size":4,"indices":[3,1],"values":[0.5,-2]}}',
    '{"sourceFeatures":{"type":1,"values":[3]},"destinationFeatures":7}',
    '{"sourceFeatures":{"type":0,"size":2,"indices":[],"values":[]}}',
]


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Return the lines as a ``(line_no, line)`` DataFrame."""
    return literal_table(spark, enumerate(lines, start=1), NUMBERED_LINES_SCHEMA)


def write_rows(path: Path | str, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table``."""
    types = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema(
        [(name, types.get(dtype, pa.list_(pa.float64()))) for name, dtype in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a complete data directory; tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_rows(table_path(str(data_dir), table), table, tables.get(table, []))
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small, dense tables with nulls, duplicates, ties, homonyms and one high-degree node."""
    rng = random.Random(5)
    names = EDGE_CASE_WORDS * 2 + _OTHER_NAMES
    ids = [*range(1, len(names)), 2**40]
    nodes = [
        (
            node_id,
            name,
            rng.choice([1] * 8 + [2, 777, 8, 999, None]),
            rng.choice(_WEIGHTS),
        )
        for node_id, name in zip(ids, names)
    ]
    nodes[0] = (1, "chat", 1, 80.0)
    endpoint_ids = [*ids, -3, 404]
    edges = [
        (
            i,
            rng.choice(endpoint_ids),
            rng.choice([1, *rng.sample(endpoint_ids, 2)]),
            *map(rng.choice, (_CODES, _WEIGHTS)),
        )
        for i in range(900)
    ]
    # One semantic code is undeclared, two share a name, and one name differs only in case.
    declared = {
        **SEMANTIC_RELATIONS,
        0: "r_other",
        54: "r_make",
        42: "R_ISA",
        17: "r.`odd`",
    }
    relation_types = [
        (code, name, None, "") for code, name in declared.items() if code != 119
    ]
    return {
        "graph_nodes": [*nodes, (500, "chat", 1, 50.0), (501, None, None, None)],
        "graph_edges": edges + rng.sample(edges, 60) + [(900, 2, 1, 6, 60.0)] * 300,
        "relation_types": relation_types,
        "dump_lines": _number_and_shuffle_lines(
            rng, _make_dump_lines(rng, relation_types, nodes, edges)
        ),
        "vector_lines": _number_and_shuffle_lines(rng, _make_vector_lines(rng)),
        "pair_rows": [_make_pair_row(rng, row_no) for row_no in range(160)],
        "feature_rows": [
            (*_make_pair_row(rng, row_no), _make_features(rng), _make_features(rng))
            for row_no in range(120)
        ],
        "feature_lines": [
            (line_no, rng.choice(["train", "test"]), line)
            for line_no, line in _number_and_shuffle_lines(
                rng, _make_feature_lines(rng)
            )
        ],
    }


def _number_and_shuffle_lines(
    rng: random.Random, lines: list[str]
) -> list[tuple[int, str]]:
    return rng.sample([(3 * i + 1, line) for i, line in enumerate(lines)], len(lines))


def _make_dump_lines(
    rng: random.Random, relation_types: list, nodes: list, edges: list
) -> list[str]:
    lines = [
        f'rtid={code}|name="{name}"|long_label="x"|info=""'
        for code, name, *_ in relation_types
    ]
    renamed = [
        (node[0], rng.choice(EDGE_CASE_WORDS), rng.choice([1, 8]), 60)
        for node in nodes[3::4]
    ]
    for node_id, name, node_type, weight in nodes + renamed:
        lines.append(f'eid={node_id}|n="{name}"|t={node_type}|w={weight}')
    reweighted = [
        (edge[0] + rng.choice([0, 5000]), *edge[1:4], 77) for edge in edges[380:440]
    ]
    for edge in edges[:400] + reweighted:
        lines.append("rid={}|n1={}|n2={}|t={}|w={}".format(*edge))
    return rng.sample(lines, len(lines)) + EDGE_CASE_DUMP_LINES


def _make_vector_lines(rng: random.Random) -> list[str]:
    def make_vector_text(dim: int = 300) -> str:
        return " ".join(f"{rng.gauss(0, 1):.3f}" for _ in range(dim))

    return [
        "20 300",
        *(f"{word} {make_vector_text()}" for word in EDGE_CASE_WORDS[:-1]),
        "",
        "-5 7",
        "seul",
        f" {make_vector_text()}",
        f"a.b {make_vector_text(299)}",
        f"chat {make_vector_text(299)} 1e-3  ",
        f"chat {make_vector_text(301)}",
        f"été nan {make_vector_text(299)}",
        f"été 1e999 {make_vector_text(299)}",
        f"été  {make_vector_text(299)}",
        "007" + " 0.0" * 299 + " -0.0",
    ]


def _make_pair_row(rng: random.Random, row_no: int) -> tuple:
    names = EDGE_CASE_WORDS + _OTHER_NAMES + [f"rare{row_no}", f"once{row_no}"] * 2
    pair = rng.choice(names), rng.choice(["chat", *rng.sample(names, 2)])
    labels = [rng.choice(_LABELS) for _ in MODELLED_RELATIONS]
    return row_no, rng.choice(["train", "test"]), *pair, *labels


def _make_features(rng: random.Random) -> list | None:
    valid_vector = [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(20)]
    invalid_vectors = [
        None,
        valid_vector[1:],
        *([value, *valid_vector[1:]] for value in (None, float("nan"), -float("inf"))),
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.1 else valid_vector


def _make_feature_lines(rng: random.Random) -> list[str]:
    records = [
        {
            "source_name": word,
            **{
                name: rng.choice([*_LABELS, 0, 1, -1])
                for name in rng.sample(PROFILED_RELATIONS, 15)
            },
            "destinationFeatures": {"type": 1, "values": [rng.random(), 1, 1e-30]},
        }
        for word in EDGE_CASE_WORDS + _OTHER_NAMES
    ]
    return [json.dumps(record) for record in records] + EDGE_CASE_FEATURE_LINES
