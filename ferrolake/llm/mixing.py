"""Mixing sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words of its source up to and including it,
in a shuffled but repeatable order, divided by the source's weight.  Documents are sorted
by that time and taken until the budget is used up, so all sources advance at the pace of
their weights.  A source that runs out starts again, up to a number of passes; then the
others share what it leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolake.llm.storage import running_total
from ferrolake.session import stored

#: How often a document may be taken.
PASSES = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _place() -> Column:
    """A document's place in the shuffled order of its source: the same on every run."""
    return F.xxhash64("doc_id", "text")


def cyclic_weights(names: DataFrame, cycle: int = 3) -> DataFrame:
    """Give the sources in code point order, null last, the weights 1, 2, ... ``cycle``, 1, 2, ..."""
    ranked = running_total(names.select("source", F.col("source").isNull().alias("is_null"), F.lit(1).cast("bigint")
                                        .alias("value")), ["is_null", "source"], "ranked-sources")
    return ranked.select("source", ((F.col("running") - 1) % cycle + 1).alias("weight"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: each source's share by weight of all words, at most PASSES times its own.

    With the sources in the order in which they run out, every split into those that have run
    out and those that go on gives a lower bound of the pace; the right split gives the highest.
    """
    budget, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    full = F.col("source_size") * PASSES
    by_end = sources.select("source", "weight", "source_size", (full / F.col("weight")).alias("ends"))
    spent = running_total(by_end.withColumn("value", full), ["ends", "source"], "spent-words").drop("value")
    spent = running_total(spent.select("source", "weight", "source_size", "ends", F.col("running").alias("spent"),
                                       F.col("weight").alias("value")), ["ends", "source"], "spent-weights")
    left = F.lit(weights) - F.col("running") + F.col("weight")
    pace = spent.agg(F.max((F.lit(budget) - F.col("spent") + full) / left)).first()[0]
    return sources.select("source", "weight", "source_size",
                          F.least(full.cast("double"), F.col("weight") * F.lit(pace).cast("double")).alias("target"))


def _queues(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``running``, the words of all queues up to each row; equal rows may fall to several tasks."""
    queued = sizes.withColumns({"value": F.col("size"), "tie": F.monotonically_increasing_id()})
    return running_total(queued, ["source", "place", "tie"], "queues").drop("value", "tie")


def _cuts(mix: DataFrame, queued: DataFrame) -> DataFrame:
    """(cut_source, last_0, rows_0, last_1, ...): where each pass over a source ends.

    ``last`` is the last place that the pass takes from.  ``rows`` says how many of the equal rows
    at that place it takes, and is null if it takes all.
    """
    last = stored(mix.groupBy("source", "pass").agg(F.max("place").alias("place")), "last-places")
    same = last["source"].eqNullSafe(F.col("of_source")) & (last["place"] == F.col("at_place"))
    held = (queued.select(F.col("source").alias("of_source"), F.col("place").alias("at_place"))
            .join(last.select("source", "place").distinct(), same).groupBy("source", "place").agg(F.count("*").alias("held")))
    taken = (mix.select(F.col("source").alias("of_source"), F.col("place").alias("at_place"), F.col("pass").alias("of_pass"))
             .join(last, same & (F.col("pass") == F.col("of_pass"))).groupBy("source", "pass", "place")
             .agg(F.count("*").alias("taken")))
    both = taken.join(held.withColumnRenamed("source", "held_source").withColumnRenamed("place", "held_place"),
                      F.col("source").eqNullSafe(F.col("held_source")) & (F.col("place") == F.col("held_place")))
    part = F.when(F.col("taken") < F.col("held"), F.col("taken"))
    return both.groupBy(F.col("source").alias("cut_source")).agg(*[
        F.max(F.when(F.col("pass") == i, value)).alias(f"{name}_{i}")
        for i in range(PASSES) for name, value in (("last", F.col("place")), ("rows", part))])


def _number_equal_rows(rows: DataFrame) -> DataFrame:
    """Add ``number``, counting the rows at each place of a source from 1, without a task that holds them all."""
    marked = rows.withColumns({"value": F.lit(1).cast("bigint"), "tie": F.monotonically_increasing_id()})
    counted = running_total(marked, ["source", "place", "tie"], "equal-rows")
    first = counted.groupBy(F.col("source").alias("of_source"), F.col("place").alias("at_place")).agg(
        F.min("running").alias("first"))
    same = counted["source"].eqNullSafe(F.col("of_source")) & (counted["place"] == F.col("at_place"))
    return counted.join(first, same).select(*rows.columns, (F.col("running") - F.col("first") + 1).alias("number"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Add size, source_size, target, copies and taken to every row of ``docs`` (doc_id, text, source).

    The budget is the number of all words.  ``copies`` says how often the mix takes the
    document, ``taken`` how many words that makes.  ``weights`` (source, weight) defaults to
    :func:`cyclic_weights`.  A null source is a source of its own; a null text has size 0.
    Rows with equal id and text stand at the same place; if the mix takes some of them only, it
    may be any.  Columns of ``docs`` named like an added one are replaced.
    """
    sizes = stored(docs.select("source", _place().alias("place"), word_count(F.col("text")).alias("size")), "sizes")
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    weights = cyclic_weights(sources) if weights is None else weights
    sources = stored(source_targets(sources.join(weights, sources["source"].eqNullSafe(weights["source"]))
                                    .select(sources["source"], "source_size", "weight")), "targets")

    queued = _queues(sizes)
    start = queued.groupBy("source").agg(F.min(F.col("running") - F.col("size")).alias("start"))
    start = stored(start.join(sources, start["source"].eqNullSafe(sources["source"]))
                   .select(start["source"], "start", "source_size", "weight"), "queue-starts")
    finish = (F.col("pass") * F.col("source_size") + F.col("running") - F.col("start")) / F.col("weight")
    waiting = (queued.join(start, queued["source"].eqNullSafe(start["source"]))
               .select(queued["source"], "place", F.col("size").alias("value"), "running", "start", "source_size",
                       "weight", F.explode(F.array(*[F.lit(i) for i in range(PASSES)])).alias("pass"))
               .select("source", "place", "value", "pass", finish.alias("finish")))
    budget = sources.agg(F.sum("source_size")).first()[0]
    mix = running_total(waiting, ["finish", "source", "pass", "place"], "mix").where(F.col("running") <= F.lit(budget))
    ends = _cuts(mix, queued)
    limits = [f"{name}_{i}" for i in range(PASSES) for name in ("last", "rows")]
    cuts = stored(sources.join(ends, sources["source"].eqNullSafe(ends["cut_source"]), "left")
                  .select(sources["source"].alias("cut_source"), "source_size", "target", *limits), "cuts")

    made = ["size", "source_size", "target", "copies", "taken"]
    kept = docs.select(*[c for c in docs.columns if c not in made])
    rows = (kept.withColumns({"place": _place(), "size": word_count(F.col("text"))})
            .join(cuts, kept["source"].eqNullSafe(F.col("cut_source"))).drop("cut_source")
            .withColumn("number", F.lit(None).cast("bigint")))
    if not cuts.where(F.coalesce(*[f"rows_{i}" for i in range(PASSES)]).isNotNull()).isEmpty():
        split = F.coalesce(reduce(Column.__or__, [
            F.col(f"rows_{i}").isNotNull() & (F.col("place") == F.col(f"last_{i}")) for i in range(PASSES)]), F.lit(False))
        rows = rows.where(~split).unionByName(_number_equal_rows(rows.where(split).drop("number")))

    def takes(i: int) -> Column:
        at_end = (F.col("place") == F.col(f"last_{i}")) & F.coalesce(F.col("number") <= F.col(f"rows_{i}"), F.lit(True))
        return F.coalesce((F.col("place") < F.col(f"last_{i}")) | at_end, F.lit(False)).cast("int")

    return (rows.select(*kept.columns, "size", "source_size", "target", sum(map(takes, range(PASSES))).alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    return mix_sources(whole).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
