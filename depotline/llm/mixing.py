"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words, and each of its documents is due
target / size of the source copies: a whole number that it gets in any case, and
a fraction that becomes its probability of one copy more. The cube method draws
these last copies so that the words and the documents taken come out right, not
only on average. It moves the probabilities of a few documents at a time along a
direction that changes neither total, until one of them is zero or one. What is
left in the end is so small that every way of deciding it can be tried.

The moves run in groups of bounded size. The undecided rest of each group, at
most two documents, meets that of the other groups of its source in the next
pass, until one group per source is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.joins import broadcast_if_small
from depotline.operators.ranking import with_global_index
from depotline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and of one source at most.
SHARE = 1.5
MOST_COPIES = 2.0
GROUP_DOCUMENTS = 4096
#: Undecided documents for which all decisions are tried.
LANDING = 12


def source_targets(spark: SparkSession, sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """source, source_size and target of each source, null included.

    Sources take the weights in turn, by code point and null last. A source that
    would need more than ``most_copies`` of its words is held there, and the
    others share the excess by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_index(spark, totals, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight.cast("double")).withColumn("most", most_copies * F.col("source_size"))
    level, held = 0.0, -1
    while True:  # each pass holds at least one source more, or is the last
        over = F.col("most") <= F.lit(level) * F.col("weight")
        row = ranked.agg(
            F.count_if(over).alias("held"), F.sum(F.when(over, F.col("most"))).alias("taken"),
            F.sum(F.when(~over, F.col("weight"))).alias("open"), F.sum("source_size").alias("all"),
        ).first()
        if row["held"] == held or not row["open"]:
            break
        held, level = row["held"], (share * row["all"] - (row["taken"] or 0.0)) / row["open"]
    return ranked.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, stop: int = 2) -> np.ndarray:
    """Move the probabilities to zero or one, all but ``stop`` of them at most, keeping their sum and that of size * probability."""
    chance = chance.astype(float).copy()
    todo = [i for i in rng.permutation(len(chance)).tolist() if 0 < chance[i] < 1]
    p, x, draws = chance.tolist(), size.astype(float).tolist(), rng.random(len(chance) + 1).tolist()
    while len(todo) > max(stop, 2):
        i, j, k = own = todo[-3:]
        way = (x[j] - x[k], x[k] - x[i], x[i] - x[j])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        ahead = min((1 - p[n] if w > 0 else p[n]) / abs(w) for n, w in zip(own, way) if w)
        back = min((p[n] if w > 0 else 1 - p[n]) / abs(w) for n, w in zip(own, way) if w)
        step = ahead if draws[len(todo)] * (ahead + back) < back else -back
        for n, w in zip(own, way):
            p[n] += step * w
            if p[n] < 1e-9:
                p[n] = 0.0
            elif p[n] > 1 - 1e-9:
                p[n] = 1.0
        todo[-3:] = [n for n in own if 0 < p[n] < 1]
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that the words taken are closest to those due, then the documents."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    ways = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    words = np.abs(ways @ size[left] - chance[left] @ size[left])
    count = np.abs(ways.sum(axis=1) - chance[left].sum())
    chance = chance.copy()
    chance[left] = ways[np.lexsort((count, words))[0]]
    return chance


def balanced_sample(units: DataFrame, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """doc_id, source and drawn (0 or 1) of each unit (doc_id, source, size, chance); the same units are drawn each time."""
    schema = "doc_id bigint, source string, size bigint, chance double"

    def decide(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("doc_id", kind="stable")
        size, chance = own["size"].to_numpy(float), own["chance"].to_numpy(float)
        rng = np.random.default_rng([len(own), int(size.sum())])
        last = bool(own["last"].iloc[0])
        chance = fly(chance, size, rng, LANDING if last else 2)
        own["chance"] = land(chance, size) if last else chance
        return own[["doc_id", "source", "size", "chance"]]

    done, left = [], units.select(F.col("doc_id").cast("bigint"), "source", F.col("size").cast("bigint"), "chance")
    level = 0
    while True:
        groups = left.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / group_documents).alias("groups"))
        groups = broadcast_if_small(groups.withColumnRenamed("source", "of").checkpoint())
        dealt = left.join(groups, left["source"].eqNullSafe(groups["of"])).select(
            *left.columns, (F.col("groups") == 1).alias("last"),
            F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("groups")).alias("part"),
        )
        moved = dealt.groupBy("source", "part").applyInPandas(decide, schema).checkpoint()
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(moved.where(~undecided))
        left, level = moved.where(undecided), level + 1
        if left.isEmpty():
            break
    drawn = done[0]
    for more in done[1:]:
        drawn = drawn.union(more)
    return drawn.select("doc_id", "source", F.col("chance").cast("int").alias("drawn"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """doc_id, source, size (words), source_size, target (of its source), copies and taken (words) of each row.

    A null text has no words. Rows that share doc_id and source are taken
    together. Documents without words are taken like others and add nothing.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    targets = broadcast_if_small(source_targets(spark, sizes, weights, share).withColumnRenamed("source", "of").checkpoint())
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    due = F.when(F.abs(due - F.round(due)) < 1e-9, F.round(due)).otherwise(due)
    planned = (
        sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", (due - F.floor(due)).alias("chance"))
    )
    drawn = balanced_sample(planned).toDF("id", "from", "drawn")
    return (
        sizes.join(drawn, sizes["doc_id"].eqNullSafe(drawn["id"]) & sizes["source"].eqNullSafe(drawn["from"]))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", (F.floor(due) + F.col("drawn")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix takes them."""
    mix = mix_documents(docs, weights, share).where("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source").alias("from"), "copies").distinct()
    taken = docs.join(mix, docs["doc_id"].eqNullSafe(mix["id"]) & docs["source"].eqNullSafe(mix["from"]))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return taken.select(*(docs[c] for c in docs.columns), copy.alias("copy_number")).select(docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    mix = mix_documents(read_table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
