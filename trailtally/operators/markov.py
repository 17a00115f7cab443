"""Compute removal effects in an absorbing Markov chain from a table of transition counts.

The chain is stored as distinct transitions, so its size depends on the number of states, not journeys. The states
to remove are sharded across tasks, and each task solves the sparse chain once per state in its shard.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.operators.markov_solver import START_STATE, solve_removals
from trailtally.workspace import checkpoint_eagerly

STATES_PER_TASK = 64

_STATE_PREFIX = ">"


def compute_removal_effects(
    transitions: DataFrame, states_per_task: int = STATES_PER_TASK
) -> DataFrame:
    """Return the conversion probability at baseline and with each ``state`` treated as a non-converting exit.

    ``transitions`` counts the ``steps`` of complete journeys from a ``source`` (null at the start) to a ``target``
    (null at the end, where ``converts`` gives the outcome). The table is replicated to every shard, so the number
    of shards is capped at the number of shuffle partitions.
    """
    steps = checkpoint_eagerly(
        transitions.select(
            F.coalesce(
                F.concat(F.lit(_STATE_PREFIX), "source"), F.lit(START_STATE)
            ).alias("source"),
            F.concat(F.lit(_STATE_PREFIX), "target").alias("target"),
            F.coalesce("converts", F.lit(False)).alias("converts"),
            F.col("steps").cast("double"),
        )
    )
    num_partitions = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        1,
        min(
            math.ceil(steps.select("source").distinct().count() / states_per_task),
            num_partitions,
        ),
    )
    effects = (
        steps.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        .withColumn(
            "to_remove", F.pmod(F.xxhash64("source"), num_shards) == F.col("share")
        )
        .repartition(4 * num_shards, "share")
        .groupBy("share")
        .applyInArrow(
            solve_removals,
            "state string, base_probability double, probability_without double",
        )
    )
    return effects.withColumn("state", F.substr("state", F.lit(len(_STATE_PREFIX) + 1)))
