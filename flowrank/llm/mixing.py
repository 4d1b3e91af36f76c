"""Mix document sources to target weights by capped water-filling.

Each source gets a share of all words in proportion to its weight, but never more than a
set number of passes (epochs) over its own words. What a capped source cannot take is shared
out again among the others by weight, until no source is above its cap. A source's target is
then met by whole passes over all its documents and one partial pass over a seeded choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowrank.llm.storage import stored
from flowrank.operators.requests import global_order
from flowrank.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
COIN_BITS = 24
HALF = COIN_BITS // 2


def word_count(text: str = "text") -> Column:
    """Words of a text, split at ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _coin(seed: int) -> Column:
    """A seeded number of a document, the same in every run; copies of a row share it."""
    return F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(F.lit((1 << COIN_BITS) - 1))


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source_size`` and ``weight``.

    The targets add up to all words unless every source is capped. Each round is one
    aggregate over the source table, of which only two sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0  # words per unit of weight
    while True:
        capped = F.col("weight") * F.lit(level) >= cap
        total, fixed, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, cap)),
            F.sum(F.when(~capped, F.col("weight")))).first()
        if not weight:
            break
        higher = ((total or 0) - (fixed or 0.0)) / weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def rank_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its size, weighed by place in code point order, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = global_order(sources, [F.col("source").asc_nulls_last()], "place")
    choice = F.array(*[F.lit(float(w)) for w in weights])
    return ordered.select("source", "source_size",
                          choice[((F.col("place") - 1) % len(weights)).cast("int")].alias("weight"))


def repetition_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole passes per source, and the coin below which a document is taken once more.

    The cut is where the words of the documents below it come nearest to what whole passes
    leave open. It is found in two histograms, first of the upper and then, inside one
    bucket, of the lower half of the coin's bits, so no source's documents are ever sorted.
    """
    need = F.when(F.col("source_size") > 0,
                  F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
                  ).otherwise(0.0)
    plan = targets.select("source", "source_size", "target", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
    ).otherwise(0).alias("passes"), need.alias("need"))
    upper = F.shiftright("coin", HALF)
    w = Window.partitionBy("source").orderBy("upper")
    bucket = (sizes.groupBy("source", upper.alias("upper")).agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(w) - F.col("words"))
              .alias("h").join(plan.alias("p"), F.col("h.source").eqNullSafe(F.col("p.source")))
              .where("before <= need and need < before + words")
              .select(F.col("h.source").alias("b_source"), "upper", "before", "need"))
    w = Window.partitionBy("b_source").orderBy("coin")
    inside = (sizes.join(bucket, F.col("source").eqNullSafe(F.col("b_source")) & (upper == F.col("upper")))
              .groupBy("b_source", "need", "before", "coin").agg(F.sum("size").alias("words"))
              .withColumn("upto", F.col("before") + F.sum("words").over(w)))
    options = F.explode(F.array(
        F.struct(F.abs(F.col("upto") - F.col("words") - F.col("need")).alias("off"), F.col("coin").alias("cut")),
        F.struct(F.abs(F.col("upto") - F.col("need")).alias("off"), (F.col("coin") + 1).alias("cut"))))
    cuts = (inside.select("b_source", options.alias("o"))
            .groupBy("b_source").agg(F.min("o").alias("o")).select("b_source", F.col("o.cut").alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("b_source")), "left")
            .select("source", "source_size", "target", "passes", F.coalesce("cut", F.lit(0)).alias("cut")))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
             seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Sizes per document, and the plan per source: target, whole passes and coin cut."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), _coin(seed).alias("coin")),
                   "mix-sizes")
    targets = stored(water_fill(rank_weights(sizes, weights), max_epochs), "mix-targets")
    return sizes, stored(repetition_plan(sizes, targets), "mix-plan")


def _copies() -> Column:
    return (F.col("passes") + F.when(F.col("coin") < F.col("cut"), 1).otherwise(0)).cast("int")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
          seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as its source's plan takes it.

    All columns stay as they are, whatever their names. A document without words belongs to
    the mix like any other; a source without any words is left out. Null is a source too.
    """
    _, plan = mix_plan(docs, weights, max_epochs, seed)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       F.col("source").alias("d_source"), _coin(seed).alias("coin"))
    return (rows.join(plan, F.col("d_source").eqNullSafe(F.col("source")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies())))
            .select("row.*"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    sizes, plan = mix_plan(read_table(spark, tables, "documents", ["doc_id", "source", "text"]))
    plan = plan.withColumnRenamed("source", "p_source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("p_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"),
                    "source"))
