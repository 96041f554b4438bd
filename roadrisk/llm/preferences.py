"""Preference examples from pairs of conversations.

A pair is a chosen and a rejected conversation, each an array of turns with
``role`` and ``text``.  The turns that both begin with are the prompt, which is
rendered once.  What follows becomes two completions.  Each completion comes
with the character spans that a loss may count: what the assistant wrote and the
mark that ends its turn.  Everything else, user turns in a completion included,
is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import let

TURNS = "array<struct<role:string,text:string>>"

TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns ``a`` and ``b`` both begin with, role and text equal."""
    shorter = F.least(F.size(a), F.size(b))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - F.lit(1))).otherwise(
        F.array().cast("array<int>"))
    different = F.filter(places, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    return F.coalesce(F.get(different, F.lit(0)), shorter)


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """``start`` and ``end`` (exclusive) of the unmasked characters of the
    rendered turns."""
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_opening(turn))
        end = start + F.char_length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))
    return F.aggregate(turns, empty, step)["spans"]


def format_preferences(pairs: DataFrame, chosen: str = "chosen",
                       rejected: str = "rejected") -> DataFrame:
    """``pairs`` with the two conversations replaced by ``prompt``,
    ``prompt_turns``, ``chosen`` and ``rejected`` (structs of ``text`` and
    ``spans``), and ``usable``: whether both completions have something to learn.

    A missing conversation counts as one without turns; missing roles and texts
    as empty.  When one conversation begins with all of the other, that one's
    completion is empty and the pair not usable."""
    def turns(name: str) -> Column:
        return F.coalesce(F.col(name).cast(TURNS), F.array().cast(TURNS))

    def completion(name: str) -> Column:
        rest = F.slice(turns(name), F.col("prompt_turns") + F.lit(1), F.size(turns(name)) + F.lit(1))
        return let(rest, lambda r: F.struct(rendered(r).alias("text"),
                                            trained_spans(r).alias("spans")))
    others = [F.col(c) for c in pairs.columns
              if c not in {chosen, rejected, "prompt", "prompt_turns", "usable"}]
    found = pairs.withColumn("prompt_turns", let(turns(chosen), lambda a: let(
        turns(rejected), lambda b: shared_turns(a, b))))
    return found.select(
        *others, rendered(F.slice(turns(chosen), F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns", completion(chosen).alias("chosen"), completion(rejected).alias("rejected")
    ).withColumn("usable", (F.size("chosen.spans") > 0) & (F.size("rejected.spans") > 0))
