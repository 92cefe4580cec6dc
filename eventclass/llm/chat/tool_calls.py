"""Link tool calls to their results and serialise conversations as canonical JSON.

The input has columns conv_id, turn, role and text. Two roles store JSON in text; all others are plain messages:

    tool_call    {"id": "c2", "name": "fetch", "arguments": {...}, "depends_on": ["c1"]}
    tool_result  {"id": "c2", "content": ...}

IDs are scoped to a conversation. Arguments may also be a JSON-encoded string, and ``depends_on`` is optional.
Canonical JSON has no whitespace and has sorted keys at every nesting level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    parse_json,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from eventclass.llm.chat.dependencies import compute_dependency_order
from eventclass.llm.chat.json_schema import conforms_to_schema
from eventclass.operators.relational import (
    with_column_no_pushdown,
    join_lookup,
    running_totals,
)
from eventclass.runtime.workspace import Keep, materialize, scratch_tables

CALL, RESULT = "tool_call", "tool_result"
_CALL_KEY = ["conv_id", "call_id"]
# For running step counts, long conversations are sliced by turn range and skewed turns are bucketed by content hash prefix.
_TURNS_PER_SLICE = 256
_CONTENT_BITS = 12


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per conversation step: a message, or a call with its result. ``tools`` maps names to schemas.

    Output columns are conv_id, ``position`` (the sort key), call_id, ``messages`` (canonical JSON) and ``faults``.
    Steps are ordered by turn, except that a call sorts after its dependencies. Null turns sort first, and ties are
    broken by content hash. Fault codes are malformed, duplicate_id (every occurrence after the first), orphan_result,
    missing_result, unknown_tool, invalid_arguments, unknown_dependency and cyclic. Messages with faults are retained,
    at their original turn if no other position applies.

    Duplicate rows are dropped, and rows with a null conv_id form one conversation. Null roles and texts are serialised
    as null. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(messages.sparkSession, "tool-calls") as checkpoint:
        parsed = checkpoint(
            _parse_messages(
                messages.select("conv_id", "turn", "role", "text").distinct(), tools
            )
        )
        tool_messages = parsed.filter(col("call_id").isNotNull())
        first_arrivals = tool_messages.groupBy(*_CALL_KEY, "role").agg(
            F.min("arrival").alias("first")
        )
        ranked = join_lookup(tool_messages, first_arrivals, [*_CALL_KEY, "role"])
        ranked = checkpoint(
            ranked.withColumn("is_first", col("arrival") == col("first")).drop("first")
        )
        calls, results = (
            ranked.filter(col("is_first") & (col("role") == role))
            for role in (CALL, RESULT)
        )
        duplicates = (
            ranked.filter(~col("is_first"))
            .drop("is_first")
            .withColumn("fault", lit("duplicate_id"))
        )
        standalone = parsed.filter(col("call_id").isNull()).unionByName(duplicates)
        steps = _build_steps(
            standalone, col("arrival"), lit(None), lit(None), ["json"], ["fault"]
        )
        return materialize(
            steps.unionByName(
                _join_calls_with_results(
                    _add_dependency_order(calls, checkpoint), results
                )
            ),
            "steps",
            compression="zstd",
        )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], steps_per_part: int = 4096
) -> DataFrame:
    """Serialise each conversation as a JSON array of messages, in the order defined by ``link_tool_calls``.

    Returns conv_id, part, transcript, n_messages and ``faults`` (call_id and fault, in order). To bound task memory,
    conversations are split at step boundaries into parts of about ``steps_per_part`` steps, numbered from 0.
    """
    faults = transform("faults", lambda fault: struct("call_id", fault.alias("fault")))
    sorted_steps = sort_array(
        collect_list(struct("position", "messages", faults.alias("faults")))
    )
    steps_with_part = _assign_parts(link_tool_calls(messages, tools), steps_per_part)
    parts = steps_with_part.groupBy("conv_id", "part").agg(sorted_steps.alias("steps"))
    json_messages = flatten("steps.messages")
    return parts.select(
        "conv_id",
        "part",
        concat(lit("["), array_join(json_messages, ","), lit("]")).alias("transcript"),
        array_size(json_messages).alias("n_messages"),
        flatten("steps.faults").alias("faults"),
    )


def _assign_parts(steps: DataFrame, steps_per_part: int) -> DataFrame:
    """Add a ``part`` column. Only conversations longer than one part need a running step count."""
    step_counts = steps.groupBy("conv_id").count()
    long_conv_ids = materialize(
        step_counts.filter(col("count") > steps_per_part).select("conv_id"),
        "long-conversations",
    )
    single_part, multi_part = (
        join_lookup(steps, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return single_part.withColumn("part", lit(0).cast("long")).unionByName(
        _assign_parts_by_step_count(multi_part, steps_per_part)
    )


def _assign_parts_by_step_count(steps: DataFrame, steps_per_part: int) -> DataFrame:
    """Derive each step's ``part`` from the number of preceding steps, without sorting an entire conversation."""
    hash_prefix = shiftright("position.arrival.content", 64 - _CONTENT_BITS)
    bucketed_steps = steps.withColumn(
        "cell", col("position").withField("arrival.content", hash_prefix)
    )
    turn_slice = expr(f"coalesce(cell.due div {_TURNS_PER_SLICE}, {-(2**63)}L)").alias(
        "slice"
    )
    buckets = bucketed_steps.select(
        "conv_id", "cell", turn_slice, lit(1).alias("steps")
    )
    running_counts = running_totals(buckets, ["conv_id"], "cell", {"so_far": "steps"})
    parts = running_counts.selectExpr(
        "conv_id", "cell", f"(so_far - steps) div {steps_per_part} AS part"
    )
    return join_lookup(bucketed_steps, parts, ["conv_id", "cell"]).drop("cell")


def _canonicalize(**fields: Column) -> Column:
    """Serialise fields as canonical JSON. Variant keys are already sorted, so only top-level keys need sorting."""
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse messages into conv_id, role, call_id, depends_on, ``json``, a message-level ``fault`` and an ``arrival`` sort key."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return try_variant_get("body", f"$.{name}", data_type)

    role, call_id, name, arguments = map(col, ("role", "call_id", "name", "arguments"))
    is_tool = role.isin(CALL, RESULT)
    raw_args = coalesce(get_field("arguments"), parse_json(lit("{}")))
    decoded_args = when(
        to_json(raw_args).startswith('"'), try_parse_json(raw_args.try_cast("string"))
    )
    dependency_ids = coalesce(
        get_field("depends_on", "array<string>"),
        array(get_field("depends_on", "string")),
    )
    parsed = with_column_no_pushdown(
        messages, "body", when(is_tool, try_parse_json("text"))
    ).withColumns(
        {
            "call_id": get_field("id", "string"),
            "name": get_field("name", "string"),
            "arguments": coalesce(decoded_args, raw_args),
            "depends_on": array_sort(array_distinct(array_compact(dependency_ids))),
        }
    )
    fault = when(call_id.isNull(), when(is_tool, "malformed")).when(
        role == RESULT, None
    )
    for tool, schema in tools.items():
        fault = fault.when(
            name == tool,
            when(~conforms_to_schema(arguments, schema), "invalid_arguments"),
        )
    call_json = _canonicalize(
        role=role,
        id=call_id,
        name=name,
        arguments=arguments,
        depends_on=col("depends_on"),
    )
    message_json = (
        when(call_id.isNull(), _canonicalize(role=role, content=col("text")))
        .when(
            role == RESULT,
            _canonicalize(role=role, id=call_id, content=get_field("content")),
        )
        .otherwise(call_json)
    )
    return parsed.select(
        *_CALL_KEY,
        "role",
        "depends_on",
        message_json.alias("json"),
        fault.otherwise("unknown_tool").alias("fault"),
        struct("turn", xxhash64("role", "text").alias("content")).alias("arrival"),
    )


def _add_dependency_order(calls: DataFrame, checkpoint: Keep) -> DataFrame:
    """Add ``depth``, ``due``, ``is_cyclic`` and ``dangles`` (true if the call depends on a nonexistent call)."""
    children = calls.selectExpr(
        "conv_id AS graph", "call_id AS node", "arrival.turn AS time", "depends_on"
    )
    parents = calls.selectExpr(
        "conv_id AS graph",
        "call_id AS parent",
        "arrival.turn AS parent_time",
        "true AS found",
    )
    dependencies = children.withColumn("parent", explode("depends_on")).drop(
        "depends_on"
    )
    edges = checkpoint(join_lookup(dependencies, parents, ["graph", "parent"], "left"))
    key_renames = dict(zip(["graph", "node"], _CALL_KEY, strict=True))
    order = compute_dependency_order(
        edges.filter("found"), checkpoint
    ).withColumnsRenamed(key_renames)
    dangling = (
        edges.filter("found IS NULL")
        .selectExpr(*key_renames, "true AS dangles")
        .distinct()
    )
    return join_lookup(
        join_lookup(calls, order, _CALL_KEY, "left"),
        dangling.withColumnsRenamed(key_renames),
        _CALL_KEY,
        "left",
    )


def _join_calls_with_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join calls with results. Each side has one row per ID, so the hash join has no hot keys."""
    join_key = struct(*_CALL_KEY).alias("key")
    keyed_results = results.select(
        join_key, col("json").alias("answer"), col("arrival").alias("answered")
    )
    joined = (
        calls.select(join_key, "*")
        .drop(*_CALL_KEY)
        .join(keyed_results.hint("shuffle_hash"), "key", "full")
    )
    faults = [
        when(isnull("json"), "orphan_result"),
        when(isnull("answer"), "missing_result"),
        "fault",
        when(col("dangles"), "unknown_dependency"),
        when(col("is_cyclic"), "cyclic"),
    ]
    arrival = coalesce("arrival", "answered")
    return _build_steps(
        joined.select("key.*", "*"),
        arrival,
        col("due"),
        col("depth"),
        ["json", "answer"],
        faults,
    )


def _build_steps(
    df: DataFrame,
    arrival: Column,
    due: Column,
    depth: Column,
    message_cols: list[str],
    fault_cols: list[Column | str],
) -> DataFrame:
    position = struct(
        coalesce(due, arrival["turn"]).alias("due"),
        coalesce(depth, lit(0).cast("long")).alias("depth"),
        arrival.alias("arrival"),
    )
    return df.select(
        "conv_id",
        position.alias("position"),
        "call_id",
        array_compact(array(*message_cols)).alias("messages"),
        array_compact(array(*fault_cols)).alias("faults"),
    )
