import functools
import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from eventclass.llm.chat.dependencies import compute_dependency_order
from eventclass.llm.chat.json_schema import conforms_to_schema
from eventclass.llm.chat.tool_calls import CALL, RESULT, format_conversations
from eventclass.operators.relational import create_local_df
from eventclass.runtime.workspace import scratch_tables
from tests.llm.support import uses_python_worker, with_conflicting_columns

# All tools and chat turns are synthetic.
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "ping": {},
}
SCHEMA_CASES = [
    (
        {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
        ["1", "4.0"],
        ["0", "5", "1.5", '"2"', "true", "null"],
    ),
    (
        {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
        ['"aé"', "null"],
        ['"abc"', '"b"', "[]"],
    ),
    (
        {"enum": ["é", 1, {"b": 1, "a": 2}]},
        ['"\\u00e9"', "1.0", '{"a":2,"b":1}'],
        ['"1"', "{}"],
    ),
    (
        {"items": {"anyOf": [{"type": "boolean"}, {"const": 0}]}, "minItems": 1},
        ["[true,0]", "7"],
        ["[]", "[null]"],
    ),
    (
        {"properties": {"a.b": {"required": ["c"]}}, "additionalProperties": False},
        ["{}", '{"a.b":{"c":null}}'],
        ['{"a.b":{}}', '{"other":1}'],
    ),
    ({"properties": {"a": {"type": "string"}}}, ['{"a":""}'], ['{"a":null}']),
    (
        {"type": "integer"},
        ["1e10", "-3", "123456789012345678901234567890"],
        ["1e-3", "2.5", '"1"', "false"],
    ),
    (
        {
            "$defs": {"a/b": {"type": "string"}},
            "items": {"$ref": "#/$defs/a~1b", "minLength": 1},
        },
        ['["x","y"]'],
        ['["x",1]', '[""]'],
    ),
    (
        {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
        ["1", "2.5", '"x"'],
        ["3", "1.5"],
    ),
    (
        {"allOf": [{"minProperties": 1}, {"not": {"required": ["a"]}}]},
        ['{"b":1}'],
        ["{}", '{"a":1}', "1"],
    ),
    (
        {"prefixItems": [{"type": "string"}], "items": {"type": "null"}},
        ["[]", '["a",null]', "1"],
        ["[null]", '["a",1]'],
    ),
    (
        {"uniqueItems": True},
        ['[1,"1",null]', "{}"],
        ["[1,1.0]", '[{"a":1,"b":2},{"b":2,"a":1}]', "[null,null]"],
    ),
]


def make_chat_log_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def make_tool_call(call_id, *depends_on, name="ping", **arguments):
    return CALL, json.dumps(
        {"name": name, "id": call_id, "arguments": arguments, "depends_on": depends_on}
    )


def result(call_id, content="ok"):
    return RESULT, json.dumps({"id": call_id, "content": content})


def make_conversation_rows(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


@pytest.mark.parametrize(("schema", "valid", "invalid"), SCHEMA_CASES)
def test_json_schema_validation(spark, schema, valid, invalid):
    values_df = create_local_df(
        spark, [(text,) for text in [*valid, *invalid, None]], "text string"
    )
    assert [
        row.text
        for row in values_df.filter(
            conforms_to_schema(parse_json("text"), schema)
        ).collect()
    ] == valid


def test_unsupported_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="multipleOf"):
        conforms_to_schema(col("value"), {"multipleOf": 2})


@pytest.mark.parametrize(
    "reference", ["#", "#/items", "#/$defs/missing", "other.json#/a"]
)
def test_recursive_or_unresolvable_reference_raises(spark, reference):
    with pytest.raises(ValueError, match="reference"):
        conforms_to_schema(col("value"), {"items": {"$ref": reference}})


def test_dependency_order_matches_recursive_implementation(spark):
    rng = random.Random(0)
    parents = {
        node: set(rng.choices(range(max(0, node - 4), node), k=2))
        for node in range(1, 120)
    }
    times = [rng.randrange(1000) for _ in range(120)]

    @functools.cache
    def compute_expected(node):
        upstream = [compute_expected(parent) for parent in parents.get(node, ())]
        return max([0, *(depth + 1 for depth, _ in upstream)]), max(
            [times[node], *(due for _, due in upstream)]
        )

    edges = [
        (1, node, times[node], parent, times[parent])
        for node in parents
        for parent in parents[node]
    ]
    edges += [
        (None, node, 0, parent, 0)
        for node, parent in [(1, 0), (1, 2), (2, 1), (3, 2), (4, 0), (5, 5)]
    ]
    with scratch_tables(spark, "test") as checkpoint:
        edges_df = create_local_df(
            spark, edges, "graph int, node int, time long, parent int, parent_time long"
        )
        actual = compute_dependency_order(edges_df, checkpoint).collect()
    assert {row.node: (row.depth, row.due) for row in actual if row.graph} == {
        n: compute_expected(n) for n in range(120)
    }
    assert {row.node for row in actual if row.is_cyclic} == {1, 2, 3, 5}


def get_order_and_step_count(spark, pairs, get_time):
    """Return the dependency order and checkpoint count for a single graph of (node, parent) pairs."""
    edges = [
        (1, node, get_time(node), parent, get_time(parent)) for node, parent in pairs
    ]
    checkpointed_dfs = []
    edges_df = create_local_df(
        spark, edges, "graph int, node int, time long, parent int, parent_time long"
    )
    with scratch_tables(spark, "test") as checkpoint:

        def checkpoint_spy(df):
            checkpointed_dfs.append(df)
            return checkpoint(df)

        return {
            row.node: row
            for row in compute_dependency_order(edges_df, checkpoint_spy).collect()
        }, len(checkpointed_dfs)


def test_shared_root_dependency_does_not_prevent_pointer_doubling(spark):
    pairs = [(node, node - 1) for node in range(2, 65)] + [
        (node, 999) for node in range(1, 65)
    ]
    actual, steps = get_order_and_step_count(spark, pairs, lambda node: node % 999)
    assert (
        all(row.depth == row.due == node % 999 for node, row in actual.items())
        and steps <= 8
    )


def test_detects_short_cycle_in_large_graph_in_few_steps(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (4, 3)] + [(node, 999) for node in range(1, 900)]
    actual, steps = get_order_and_step_count(spark, pairs, lambda node: node % 999)
    assert {node for node, row in actual.items() if row.is_cyclic} == {
        1,
        2,
        3,
        4,
    } and steps <= 6


def test_detects_cycle_downstream_of_later_node(spark):
    actual, _ = get_order_and_step_count(
        spark, [(1, 2), (2, 1), (1, 9)], lambda node: node
    )
    assert {node: row.is_cyclic for node, row in actual.items()} == {
        1: True,
        2: True,
        9: False,
    }


def test_transcripts_are_ordered_and_canonical(spark):
    late_call = (
        CALL,
        '{ "id":"a", "name":"add", "arguments":"{\\"z\\": [{\\"y\\":1.50, \\"x\\":null}], \\"a\\": 1}" }',
    )
    rows = make_conversation_rows(
        1,
        ("user", 'é "\n'),
        result("b"),
        make_tool_call("b", "a"),
        late_call,
        result("a", [2]),
        ("assistant", "2"),
    )
    formatted_df = format_conversations(make_chat_log_df(spark, rows), TOOLS)
    expected = [
        {"role": "user", "content": 'é "\n'},
        {
            "role": CALL,
            "id": "a",
            "name": "add",
            "arguments": {"a": 1, "z": [{"y": 1.5, "x": None}]},
            "depends_on": [],
        },
        {"role": RESULT, "id": "a", "content": [2]},
        {"role": CALL, "id": "b", "name": "ping", "arguments": {}, "depends_on": ["a"]},
        {"role": RESULT, "id": "b", "content": "ok"},
        {"role": "assistant", "content": "2"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert formatted_df.collect() == [(1, 0, canonical_json, 6, [])]
    assert not uses_python_worker(formatted_df)


def test_reports_every_fault_type_without_dropping_messages(spark):
    cases = {
        "malformed": [(CALL, '{"id": "a')],
        "duplicate_id": [make_tool_call("a"), result("a"), result("a", "again")],
        "orphan_result": [result("a")],
        "missing_result": [make_tool_call("a")],
        "unknown_tool": [make_tool_call("a", name=None), result("a")],
        "invalid_arguments": [make_tool_call("a", name="add", a="1"), result("a")],
        "unknown_dependency": [make_tool_call("a", "b"), result("a")],
        "cyclic": [make_tool_call("a", "a"), result("a")],
    }
    rows = [
        row
        for conv_id, messages in enumerate(cases.values())
        for row in make_conversation_rows(conv_id, *messages)
    ]
    faults_df = (
        format_conversations(make_chat_log_df(spark, rows), TOOLS)
        .orderBy("conv_id")
        .select("faults.fault", "n_messages")
    )
    assert faults_df.collect() == [
        ([fault], len(messages)) for fault, messages in cases.items()
    ]


def test_handles_edge_case_rows_conflicting_columns_and_multiple_parts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, None, *make_tool_call("a")),
        (None, None, *result("a", long_text)),
        (1, 0, None, None),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "user", ""), (1, 1, "user", "tie"), (1, 10, "user", long_text)]
    messages = with_conflicting_columns(
        make_chat_log_df(spark, rows), "call_id", "body", "position", "faults", "part"
    )
    actual = (
        format_conversations(messages, {}, steps_per_part=3)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_messages) for row in actual] == [
        (None, 0, 2),
        (1, 0, 3),
        (1, 1, 1),
    ]
    assert json.loads(actual[0].transcript)[1]["content"] == long_text
    assert json.loads(actual[1].transcript)[0] == {"role": None, "content": None}


def test_splits_large_conversation_into_balanced_parts_even_within_a_turn(spark):
    messages = spark.range(30_000).selectExpr(
        "1 conv_id", "id % 3 * 200 turn", "'user' role", "string(id) text"
    )
    parts = (
        format_conversations(messages, {}, steps_per_part=1000)
        .orderBy("part")
        .collect()
    )
    assert [row.part for row in parts] == list(range(30)) and max(
        row.n_messages for row in parts
    ) < 1020
    turns = [
        int(message["content"]) % 3
        for row in parts
        for message in json.loads(row.transcript)
    ]
    assert turns == sorted(turns) and len(turns) == 30_000


def test_empty_input(spark):
    assert format_conversations(make_chat_log_df(spark, []), TOOLS).collect() == []
