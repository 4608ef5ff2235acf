"""Tool calls linked to their results and written as canonical JSON.

Calls and results meet in a hash join on conversation and identifier.  A call may use the results
of others; calls are put in an order in which everything a call uses comes before it.  Arguments
are checked against the tools' schemas, and each call is written with its result as one JSON text
with sorted keys and no spare white space, so equal calls have equal texts.  All steps are
DataFrame expressions, and no conversation is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize

KEY = ["conv_id", "call_id"]


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of distinct calls (conv_id, call_id, uses); level 0 uses nothing.

    ``uses`` lists identifiers of the same conversation; unknown ones do not matter.  A call's
    level is one more than the highest among those it uses.  Calls that wait for each other in a
    circle, and those that wait for them, are left out.  There is one round for each level.
    """
    needs = calls.select(*KEY, F.explode(F.array_distinct("uses")).alias("needed")).join(
        calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
    needs = materialize(needs)
    done = materialize(calls.select(*KEY).join(needs, KEY, "left_anti").withColumn("level", F.lit(0)))
    newest, found, level = done, [done], 0
    while not needs.isEmpty() and not newest.isEmpty():
        level += 1
        ready = newest.select("conv_id", F.col("call_id").alias("needed"))
        waiting = materialize(needs.join(ready, ["conv_id", "needed"], "left_anti"))
        newest = materialize(needs.select(*KEY).distinct().join(waiting.select(*KEY).distinct(), KEY, "left_anti")
                             .withColumn("level", F.lit(level)))
        needs = waiting
        found.append(newest)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def kind(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.schema_of_variant(value)
    return (F.when(name == "BIGINT", "integer").when(name.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(name == "BOOLEAN", "boolean").when(name == "STRING", "string").when(name.startswith("ARRAY"), "array")
            .when(name.startswith("OBJECT"), "object").otherwise("null"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a variant of arguments under ``parameters`` (name, type, required), sorted."""
    given = F.coalesce(F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments).cast("map<string,variant>"),
                       F.create_map().cast("map<string,variant>"))
    names = F.map_keys(given)
    missing = F.transform(F.filter(parameters, lambda p: p.required & ~F.array_contains(names, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))
    unknown = F.transform(F.array_except(names, F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    wrong = F.transform(
        F.filter(parameters, lambda p: F.array_contains(names, p["name"]) & ~F.coalesce(
            (kind(given[p["name"]]) == p["type"]) | ((p["type"] == "number") & (kind(given[p["name"]]) == "integer")),
            F.lit(False))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(" "), p["name"]))
    return F.array_sort(F.concat(missing, unknown, wrong))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without a call.

    ``calls`` has conv_id, call_id, turn, name, arguments (JSON text) and uses (array of call ids);
    ``results`` has conv_id, call_id, turn and content; ``tools`` has name and parameters, an array
    of (name, type, required) with the JSON types as types.

    The result has conv_id, call_id, turn, level, status, errors and json.  Ordered by level and
    turn, a conversation's calls follow all they use.  ``status`` is, in this order of precedence:
    ``no call`` (a result alone), ``circular``, ``unknown tool``, ``bad json``, ``bad arguments``,
    ``no result``, or ``ok``.  A null ``uses`` is empty.  If an identifier is repeated in a
    conversation, its earliest call and its earliest result count (of equal turns the smallest
    text), the others are left out.  Rows with a null conversation or identifier are left out.
    """
    known = " is not null and ".join(KEY) + " is not null"
    first = lambda table, *rest: table.where(known).groupBy(*KEY).agg(
        F.min(F.struct("turn", *rest)).alias("first")).select(*KEY, "first.*")
    asked = materialize(first(calls, "name", "arguments", F.coalesce("uses", F.array().cast("array<string>")).alias("uses")))
    answered = first(results, "content").select(*KEY, F.col("turn").alias("answer_turn"), "content", F.lit(True).alias("answered"))
    placed = asked.join(levels(asked), KEY, "left").drop("uses").withColumn("called", F.lit(True))
    schemas = tools.where("name is not null").groupBy("name").agg(
        F.min(F.coalesce("parameters", F.array().cast("array<struct<name:string,type:string,required:boolean>>"))).alias("parameters"))
    linked = placed.join(answered, KEY, "full").join(schemas, "name", "left").withColumn("parsed", F.try_parse_json("arguments"))
    linked = linked.withColumn("errors", F.when(
        F.col("parsed").isNotNull() & F.col("parameters").isNotNull(), argument_errors(F.col("parsed"), F.col("parameters"))))
    status = (F.when(F.col("called").isNull(), "no call").when(F.col("level").isNull(), "circular")
              .when(F.col("parameters").isNull(), "unknown tool").when(F.col("parsed").isNull(), "bad json")
              .when(F.size("errors") > 0, "bad arguments").when(F.col("answered").isNull(), "no result").otherwise("ok"))
    # Struct fields are in the order of the alphabet, and variants write their keys in that order.
    text = F.to_json(F.struct("parsed", F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
                     .cast("struct<arguments:variant,id:string,name:string,result:string>"))
    return linked.select("conv_id", "call_id", F.coalesce("turn", "answer_turn").alias("turn"), "level",
                         status.alias("status"), "errors", text.alias("json"))
