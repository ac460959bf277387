"""Chat transcripts with tool calls as canonical JSON lines.

Calls and their results are joined by identifier, put in an order in which every call
follows the results it builds on, checked against the tools' argument schemas and
written with sorted keys and no spare white space, so equal content gives equal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tool -> argument -> (JSON type, whether it is required).
Schemas = dict[str, dict[str, tuple[str, bool]]]

TYPES = {"integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*", "string": "STRING",
         "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def argument_problem(schemas: Schemas) -> F.Column:
    """What is wrong with the columns ``name`` and ``arguments``, or null.

    Arguments must be a JSON object with every required argument, each of its type, and
    none that the schema doesn't name.
    """
    parsed = F.try_parse_json("arguments")
    checks = F.when(F.col("name").isNull() | ~F.col("name").isin(*schemas), "unknown tool").when(
        F.coalesce(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(True)), "not an object")
    for tool, fields in schemas.items():
        called = F.col("name") == tool
        known = F.array(*map(F.lit, fields)).cast("array<string>")
        extra = F.size(F.array_except(F.json_object_keys("arguments"), known)) > 0
        checks = checks.when(called & extra, "unknown argument")
        for field, (kind, required) in fields.items():
            found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{field}']", "variant"))
            if required:
                checks = checks.when(called & found.isNull(), f"missing {field}")
            checks = checks.when(called & ~found.rlike(f"^({TYPES[kind]})$"), f"{field} is no {kind}")
    return checks


def call_order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, turn, depth, ordered, loop) for calls (conv_id, call_id, turn, after).

    ``depth`` counts the calls that one builds on, directly or through others, and
    ``turn`` becomes the latest turn among them, so (turn, depth) is a topological order.
    A reference to an unknown call is ignored.  Calls that build on themselves have
    ``loop`` set; they and those that build on them are not ``ordered``.  References are
    followed in doubling steps: chains of a million calls take twenty joins, and no
    conversation is held in one task.
    """
    total = calls.count()
    steps = calls.select("conv_id", "call_id", "turn", F.col("after").alias("next"),
                         F.lit(0).cast("long").alias("depth")).checkpoint()
    waiting = F.col("next").isNotNull() & (F.col("depth") <= total)
    while not steps.filter(waiting).isEmpty():
        other = steps.select(
            F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"),
            F.col("turn").alias("_turn"), F.col("next").alias("_next"),
            F.col("depth").alias("_depth"))
        steps = (steps.join(other, (F.col("conv_id") == F.col("_conv"))
                            & (F.col("next") == F.col("_call")), "left")
                 .select("conv_id", "call_id", F.greatest("turn", "_turn").alias("turn"),
                         F.col("_next").alias("next"),
                         F.when(F.col("_call").isNotNull(), F.col("depth") + F.col("_depth") + 1)
                         .otherwise(F.col("depth")).alias("depth")).checkpoint())
    # Whoever is left has gone more steps than there are calls, all equally many, so these
    # steps end on the calls of a loop, and on every one of them.
    loops = (steps.filter("next IS NOT NULL").select("conv_id", F.col("next").alias("call_id"))
             .distinct().withColumn("loop", F.lit(True)))
    return steps.join(loops, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "turn", "depth", F.col("next").isNull().alias("ordered"),
        F.coalesce("loop", F.lit(False)).alias("loop"))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame,
                 schemas: Schemas) -> DataFrame:
    """One row (conv_id, turn, step, kind, call_id, problem, line) per message, call and result.

    ``messages`` has conv_id, turn, role and text; ``calls`` conv_id, turn, call_id, name,
    arguments (JSON text) and after, the call whose result it uses or null; ``results``
    conv_id, call_id and content.  ``line`` is canonical JSON.  Sorted by turn and step, the
    lines of a conversation tell it in order: the turn's message, then its calls, each
    after the calls it builds on and before its own result.

    Nothing is dropped for being wrong: ``problem`` says what is, and is null otherwise.
    Problems are arguments against the schema, calls without a result, calls that build on
    themselves or on such calls, results without a call (in turn null), and calls or results without an
    identifier or with a repeated one.  Arguments that aren't JSON stay text.  Of different
    calls or results with one identifier the smallest are linked to each other; each further
    one has a row of its own, a call after the call it builds on and a result beside the
    linked one.  Calls or results that are equal in every field are one; repeated messages
    stay.  Nulls are left out of the lines.  Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = [*key, "turn", "name", "arguments", "after"]
    single = (calls.filter(linked).groupBy(key)
              .agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("c"))
              .select(*key, "c.*"))
    order = call_order(single).withColumnRenamed("turn", "placed")
    reply = results.filter(linked).groupBy(key).agg(F.min("content").alias("content"))
    answered = (single.drop("turn", "after").join(order, key).withColumn("called", F.lit(True))
                .join(reply.withColumn("answered", F.lit(True)), key, "full")
                .withColumnRenamed("placed", "turn"))
    parsed = F.try_parse_json("arguments")
    call = F.when(parsed.isNotNull(), F.to_json(F.struct(
        parsed.alias("arguments"), "call_id", "name"))).otherwise(
        F.to_json(F.struct("arguments", "call_id", "name")))
    result = F.to_json(F.struct("call_id", "content"))
    wrong = F.coalesce(F.when(F.col("loop"), "builds on itself").when(
        ~F.col("ordered"), "builds on a loop"), argument_problem(schemas),
                       F.when(F.col("answered").isNull(), "no result"))
    first = 2 * F.coalesce("depth", F.lit(0)) + 1
    events = answered.select(*key, "turn", F.explode(F.array_compact(F.array(
        F.when(F.col("called"), F.struct(first.alias("step"), F.lit("call").alias("kind"),
                                         wrong.alias("problem"), call.alias("line"))),
        F.when(F.col("answered"), F.struct(
            (first + 1).alias("step"), F.lit("result").alias("kind"),
            F.when(F.col("called").isNull(), "no call").alias("problem"),
            result.alias("line")))))).alias("e"))
    again = F.lit("repeated identifier").alias("problem")
    base = order.select("conv_id", F.col("call_id").alias("after"), "placed", "depth")
    more_calls = (calls.filter(linked).select(fields).subtract(single.select(fields))
                  .join(base, ["conv_id", "after"], "left")
                  .select(*key, F.greatest("turn", "placed").alias("turn"),
                          F.coalesce(2 * F.col("depth") + 3, F.lit(1)).alias("step"),
                          F.lit("call").alias("kind"), again, call.alias("line")))
    more_results = (results.filter(linked).select(*key, "content").subtract(reply)
                    .join(order, key, "left")
                    .select(*key, F.col("placed").alias("turn"), (first + 1).alias("step"),
                            F.lit("result").alias("kind"), again, result.alias("line")))
    columns = ["conv_id", "turn", "step", "kind", "call_id", "problem", "line"]
    no_id = F.lit("no identifier").alias("problem")
    return (events.select("conv_id", "turn", "e.step", "e.kind", "call_id", "e.problem", "e.line")
            .unionByName(more_calls).unionByName(more_results)
            .unionByName(messages.select(
                "conv_id", "turn", F.lit(0).cast("long").alias("step"), F.lit("message").alias("kind"),
                F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("problem"),
                F.to_json(F.struct("role", "text")).alias("line")))
            .unionByName(calls.filter(~linked).select(
                *key, "turn", F.lit(1).cast("long").alias("step"), F.lit("call").alias("kind"),
                no_id, call.alias("line")))
            .unionByName(results.filter(~linked).select(
                *key, F.lit(None).cast("long").alias("turn"), F.lit(2).cast("long").alias("step"),
                F.lit("result").alias("kind"), no_id, result.alias("line")))
            .select(columns))
