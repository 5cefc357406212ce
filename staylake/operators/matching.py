"""Greedy one-to-one matching that resolves many pairs per iteration.

A pair whose endpoints are each other's best candidate is always part of the greedy matching
(Preis, "Linear time 1/2-approximation algorithm for maximum weighted matching", 1999).
Interchangeable members are grouped into classes, so only pairs of classes need to be enumerated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, materialize_and_count
from staylake.operators.ranking import top_n_per_group, with_running_totals


def match_greedily(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Match members in order of cost, left id and right id, skipping those already matched.

    ``members`` maps each ``id`` to its ``class``. ``pairs`` gives the ``cost`` of matching any
    member of a ``left`` class to any member of a ``right`` class; no class may appear on both
    sides. Returns the matched ids as ``left`` and ``right``.
    """
    pairs = materialize(pairs)
    candidates = pairs.select(
        F.inline(
            F.array(
                _match_candidate("left", "right", True),
                _match_candidate("right", "left", False),
            )
        ),
        "cost",
    )
    eligible_members = members.join(candidates, "class", "semi").withColumn(
        "one", F.lit(1)
    )
    unmatched = materialize(
        with_running_totals(eligible_members, ["class"], ["id"], ["one"]).select(
            "class", "id", F.col("one_before").alias("rank")
        )
    )
    match_dfs = [
        unmatched.select(F.col("id").alias("left"), F.col("id").alias("right")).limit(0)
    ]
    while True:
        class_heads = unmatched.groupBy("class").agg(
            F.min("id").alias("head"), F.min("rank").alias("taken")
        )
        candidates, num_candidates = materialize_and_count(
            candidates.select("class", "partner", "is_left", "cost")
            .join(class_heads.select("class", "taken"), "class")
            .join(
                class_heads.select(F.col("class").alias("partner"), "head"), "partner"
            )
        )
        if not num_candidates:
            return reduce(DataFrame.union, match_dfs)
        matches = materialize(_match_mutual_best(candidates, unmatched))
        match_dfs.append(matches.select("left.id", "right.id"))
        unmatched = materialize(
            unmatched.join(
                matches.select(F.inline(F.array("left", "right"))),
                ["class", "id"],
                "anti",
            )
        )


def _match_candidate(class_col: str, partner_col: str, is_left: bool) -> Column:
    return F.struct(
        F.col(class_col).alias("class"),
        F.col(partner_col).alias("partner"),
        F.lit(is_left).alias("is_left"),
    )


def _match_mutual_best(candidates: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pair the unmatched members of classes that are each other's best candidate, in id order.

    Pairing stops once a competing class with equal cost has a smaller unmatched id (``rival``).
    """

    def value_at_rank(rank: int, name: str) -> Column:
        return F.max(F.when(F.col("position") == rank, F.col(name)))

    is_tie = value_at_rank(1, "cost") == value_at_rank(2, "cost")
    best_pairs = (
        top_n_per_group(candidates, ["class"], ["cost", "head"], 2)
        .groupBy("class", "is_left", "taken")
        .agg(value_at_rank(1, "partner"), F.when(is_tie, value_at_rank(2, "head")))
        .toDF("class", "is_left", "taken", "partner", "rival")
    )
    reversed_pairs = best_pairs.select("partner", "class", "rival").toDF(
        "class", "partner", "rival"
    )
    is_left = F.col("is_left")
    member = F.struct("class", "id")
    left_class = F.when(is_left, F.col("class")).otherwise(F.col("partner"))
    return (
        unmatched.join(
            best_pairs.drop("rival").join(reversed_pairs, ["class", "partner"]), "class"
        )
        .where(F.isnull("rival") | (F.col("id") < F.col("rival")))
        .groupBy(left_class, F.col("rank") - F.col("taken"))
        .agg(
            F.max(F.when(is_left, member)).alias("left"),
            F.max(F.when(~is_left, member)).alias("right"),
        )
        .select("left", "right")
        .dropna()
    )
