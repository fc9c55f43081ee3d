"""Tool calls of conversations, linked to their results, ordered, checked and written as JSON.

Everything here is DataFrame expressions and joins.  Calls meet their results by
conversation and call id.  A call may build on another one; following these
references by pointer doubling gives each call its step, with a number of joins
that grows with the logarithm of the longest chain.  Arguments are parsed as variants,
whose JSON form is canonical: keys in order, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.graph import stored

_KEY = ["conv_id", "call_id"]


def _arguments() -> Column:
    """The arguments as a variant; those that are no valid JSON as a string, so their text stays."""
    return F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"), F.try_parse_json(F.lit("null")))


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: how many calls come before each; null for calls that go in a circle."""
    ids = calls.select(*_KEY)
    parents = ids.select("conv_id", F.col("call_id").alias("up"))
    known = calls.where("builds_on IS NOT NULL").select(*_KEY, F.col("builds_on").alias("up")).join(parents, ["conv_id", "up"])
    links = stored(
        ids.join(known.select(*_KEY, "up"), _KEY, "left").withColumn("step", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")), "call-steps"
    )
    total, reach = links.count(), 1
    while reach <= total and not links.where("up IS NOT NULL").isEmpty():
        above = links.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        moved = links.where("up IS NOT NULL").join(above, ["conv_id", "up"]).select(*_KEY, F.col("next").alias("up"), (F.col("step") + F.col("more")).alias("step"))
        links = stored(links.where("up IS NULL").select(*_KEY, "up", "step").unionByName(moved), "call-steps")
        reach *= 2
    return links.select(*_KEY, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _argument_problems(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id, call_id, problem`` for calls whose arguments don't fit their tool's parameters."""
    calls.createOrReplaceTempView(view := f"calls_{id(calls)}")
    given = calls.sparkSession.sql(
        f"SELECT conv_id, call_id, name, key AS parameter, schema_of_variant(value) AS type FROM {view}, LATERAL variant_explode(parsed) WHERE schema_of_variant(parsed) LIKE 'OBJECT%'"
    )
    kind = (
        F.when(F.col("type") == "BIGINT", "integer")
        .when(F.col("type").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(F.col("type") == "STRING", "string")
        .when(F.col("type") == "BOOLEAN", "boolean")
        .when(F.col("type").startswith("ARRAY"), "array")
        .when(F.col("type").startswith("OBJECT"), "object")
        .otherwise("null")
    )
    rules = parameters.select("name", "parameter", F.col("type").alias("wanted"), F.coalesce("required", F.lit(False)).alias("required"))
    checked = given.withColumn("kind", kind).join(rules, ["name", "parameter"], "left")
    fits = (F.col("kind") == F.col("wanted")) | ((F.col("kind") == "integer") & (F.col("wanted") == "number"))
    found = checked.groupBy(*_KEY).agg(
        F.min(F.when(F.col("wanted").isNull(), F.col("parameter"))).alias("unexpected"),
        F.min(F.when(F.col("wanted").isNotNull() & ~fits, F.col("parameter"))).alias("mistyped"),
        F.count(F.when(F.col("required"), 1)).alias("n_required"),
    )
    needed = rules.groupBy("name").agg(F.count(F.when(F.col("required"), 1)).alias("needed"))
    return (
        calls.join(needed, "name", "left")
        .join(found, _KEY, "left")
        .select(
            *_KEY,
            F.when(F.col("needed").isNull(), "unknown tool")
            .when(~F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False)), "arguments are no JSON object")
            .when(F.coalesce("n_required", F.lit(0)) < F.col("needed"), "missing argument")
            .when(F.col("unexpected").isNotNull(), F.concat(F.lit("unexpected argument "), "unexpected"))
            .when(F.col("mistyped").isNotNull(), F.concat(F.lit("wrong type of "), "mistyped"))
            .alias("problem"),
        )
    )


def _first_calls(calls: DataFrame) -> DataFrame:
    first = F.min(F.struct("turn", "name", "arguments", "builds_on")).alias("c")
    return calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*_KEY).agg(first).select(*_KEY, "c.*")


def linked_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call, in an order in which every call follows those it builds on.

    * ``calls``: ``conv_id, turn, call_id, name, arguments`` (JSON text), ``builds_on`` (a call id or null)
    * ``results``: ``conv_id, turn, call_id, content``
    * ``parameters``: ``name, parameter, type, required``; a tool without parameters has one row with null ones

    Returns ``conv_id, step, turn, call_id, name, problem, message``.  ``message`` is canonical
    JSON of the call with its result; arguments that are no valid JSON stay in it as a string.  ``problem`` is null for a sound call; it names unfit
    arguments, a missing result, or a circle of calls, which has no step and comes first.
    Of calls, or results, that repeat an id in a conversation, the first by turn counts.  Calls
    without a conversation or an id are dropped, as nothing can refer to them, and so are
    results without a call; ``linked_messages`` keeps all of these.  Empty tables give an
    empty result.  Other columns are ignored.
    """
    calls = stored(_first_calls(calls), "tool-calls").withColumn("parsed", F.try_parse_json("arguments"))
    answers = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "content")).alias("r"))
    # A tool's row without a parameter only makes the tool known.
    linked = calls.join(answers, _KEY, "left").join(_steps(calls), _KEY).join(_argument_problems(calls, parameters), _KEY)
    problem = F.when(F.col("step").isNull(), "circle of calls").otherwise(F.coalesce("problem", F.when(F.col("r").isNull(), "no result")))
    text = F.struct(
        _arguments().alias("arguments"), F.col("call_id").alias("id"), "name", F.col("r.content").alias("result")
    )
    return linked.select(
        "conv_id", "step", "turn", "call_id", "name", problem.alias("problem"), F.to_json(text, {"ignoreNullFields": "false"}).alias("message")
    ).orderBy("conv_id", "step", "turn", "call_id")


def linked_messages(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """``linked_calls``, and a row for each call and result that it leaves out, so that none is lost.

    These rows have no step and come first in their conversation.  Their ``problem`` is ``no call``,
    ``repeated result``, ``repeated call`` or ``call without an id``.
    """
    given = ["conv_id", "turn", "call_id", "name", "arguments", "builds_on"]
    first = _first_calls(calls)
    more_calls = calls.select(given).exceptAll(first.select(given)).select(
        *given[:4],
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "call without an id").otherwise("repeated call").alias("problem"),
        _arguments().alias("arguments"),
        F.lit(None).cast("string").alias("result"),
    )
    given = ["conv_id", "turn", "call_id", "content"]
    ids = first.select(*_KEY, F.lit(True).alias("called"))
    used = results.groupBy(*_KEY).agg(F.min(F.struct("turn", "content")).alias("r")).join(ids, _KEY).select(*_KEY, "r.*")
    more_results = results.select(given).exceptAll(used.select(given)).join(ids, _KEY, "left").select(
        *given[:3],
        F.lit(None).cast("string").alias("name"),
        F.when(F.col("called"), "repeated result").otherwise("no call").alias("problem"),
        F.try_parse_json(F.lit("null")).alias("arguments"),
        F.col("content").alias("result"),
    )
    text = F.struct("arguments", F.col("call_id").alias("id"), "name", "result")
    more = more_calls.unionByName(more_results).select(
        "conv_id", F.lit(None).cast("long").alias("step"), "turn", "call_id", "name", "problem", F.to_json(text, {"ignoreNullFields": "false"}).alias("message")
    )
    return linked_calls(calls, results, parameters).unionByName(more).orderBy("conv_id", "step", "turn", "call_id")
