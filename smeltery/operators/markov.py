"""Markov chain absorption probabilities, computed from aggregated transition counts.

The linear system is solved exactly by state elimination: a transition into an eliminated state is
replaced by that state's exit transitions. Each iteration eliminates a block of a chain's lowest-degree
states, whose matrix is inverted in one task, plus every other state with a lower degree than all its
neighbours. The iteration count therefore depends only on the state graph, not on how long walks cycle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize

BLOCK_STATES = 1000

_STATE_KEYS = ["chain", "state"]
_NEXT_STATE_KEYS = ["chain", "next_state"]


def reach_probability(
    transitions_df: DataFrame,
    chain: str,
    target_state: str,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Return the ``visits`` and the ``probability`` of ever reaching ``target_state`` for each ``chain`` and ``state``.

    ``transitions_df`` holds transition counts from completed walks. It has the string columns ``chain``,
    ``state`` and ``next_state`` (null where a walk ends) and a ``count``, with one row per combination.
    """
    # Wrap the chain in an array to make the join key null-safe.
    counts_df = materialize(
        transitions_df.select(
            F.array(chain).alias("chain"), "state", "next_state", "count"
        )
    )
    visits_df = counts_df.groupBy(*_STATE_KEYS).agg(F.sum("count").alias("visits"))
    with_visits_df = skew_join(
        counts_df.filter(F.col("state") != target_state), visits_df, _STATE_KEYS
    )
    steps = materialize(
        with_visits_df.select(
            *_STATE_KEYS,
            "next_state",
            (F.col("count") / F.col("visits")).alias("share"),
        )
    )
    exits_by_iteration = []
    while not steps.isEmpty():
        exits_by_iteration.append(materialize(_exits(steps, block_states)))
        steps = materialize(_eliminate_states(steps, exits_by_iteration[-1]))

    solved_df = visits_df.filter(F.col("state") == target_state).select(
        *_STATE_KEYS, F.lit(1.0).alias("probability")
    )
    for exits_df in reversed(exits_by_iteration):
        solved_exits_df = skew_join(
            exits_df,
            solved_df.withColumnRenamed("state", "next_state"),
            _NEXT_STATE_KEYS,
        )
        solved_df = materialize(
            solved_df.union(
                solved_exits_df.groupBy(*_STATE_KEYS).agg(
                    F.sum(F.col("share") * F.col("probability"))
                )
            )
        )
    probability = F.least(F.zeroifnull("probability"), F.lit(1.0)).alias("probability")
    return visits_df.join(solved_df, _STATE_KEYS, "left").select(
        F.col("chain")[0].alias(chain), "state", "visits", probability
    )


def _exits(steps: DataFrame, block_states: int) -> DataFrame:
    """Select the states to eliminate in one iteration and return their exit probabilities.

    A walk exits when it ends or first reaches a state that is not being eliminated.
    """
    endpoints_df = steps.select(
        "chain", F.posexplode(F.array("state", "next_state")).alias("end", "state")
    )
    degrees_df = (
        endpoints_df.groupBy(*_STATE_KEYS)
        .agg(F.count("*").alias("degree"), F.min("end").alias("end"))
        .filter("end = 0")
    )
    ranks_df = materialize(
        degrees_df.select(
            *_STATE_KEYS, F.struct("degree", F.xxhash64("state"), "state").alias("rank")
        )
    )
    row_number = F.row_number().over(Window.partitionBy("chain").orderBy("rank"))
    block_df = (
        ranks_df.withColumn("place", row_number)
        .filter(F.col("place") <= block_states)
        .select(*_STATE_KEYS)
    )

    neighbours_df = skew_join(
        skew_join(steps, ranks_df, _STATE_KEYS),
        ranks_df.toDF(*_NEXT_STATE_KEYS, "next_rank"),
        _NEXT_STATE_KEYS,
        like=steps,
    )
    higher_rank_df = neighbours_df.filter("state != next_state").select(
        "chain", F.greatest("rank", "next_rank")["state"]
    )
    independent_df = ranks_df.join(
        block_df.union(higher_rank_df).distinct(), _STATE_KEYS, "left_anti"
    )
    self_loops_df = independent_df.join(
        steps.filter("state = next_state"), _STATE_KEYS, "left"
    )
    block_transitions_df = skew_join(
        skew_join(steps, block_df, _STATE_KEYS),
        block_df.toDF(*_NEXT_STATE_KEYS),
        _NEXT_STATE_KEYS,
        like=steps,
    )
    expected_visits_df = materialize(
        block_transitions_df.unionByName(
            block_df.withColumns({"next_state": F.col("state"), "share": F.lit(0.0)})
        )
        .groupBy("chain")
        .applyInPandas(
            _expected_visits,
            "chain array<string>, state string, via string, stays double",
        )
        .union(
            self_loops_df.select(*_STATE_KEYS, "state", 1 / (1 - F.zeroifnull("share")))
        )
    )
    outgoing_df = skew_join(
        steps,
        expected_visits_df.select(*_STATE_KEYS).distinct().toDF(*_NEXT_STATE_KEYS),
        _NEXT_STATE_KEYS,
        "left_anti",
    )
    exit_paths_df = skew_join(
        outgoing_df.withColumnRenamed("state", "via"),
        expected_visits_df,
        ["chain", "via"],
    )
    return exit_paths_df.groupBy(*_STATE_KEYS, "next_state").agg(
        F.sum(F.col("stays") * F.col("share")).alias("share")
    )


def _expected_visits(steps: pd.DataFrame) -> pd.DataFrame:
    """Compute a block's fundamental matrix: the expected visits to each state before exiting, per start state.

    This is the sum of all powers of the block's transition matrix; each squaring doubles the number of terms.
    No subtraction is involved, so entries for unreachable states remain exactly 0.
    """
    source_idx, states = pd.factorize(steps["state"])
    fundamental = np.eye(len(states))
    power = np.zeros((len(states), len(states)))
    np.add.at(
        power,
        (source_idx, states.get_indexer(steps["next_state"])),
        steps["share"].to_numpy(),
    )
    for _ in range(64):
        if not power.any():
            break
        fundamental = fundamental + power @ fundamental
        power = power @ power
    start_idx, via_idx = np.nonzero(fundamental)
    chains = [steps["chain"].iloc[0]] * len(start_idx)
    return pd.DataFrame(
        {
            "chain": chains,
            "state": states[start_idx],
            "via": states[via_idx],
            "stays": fundamental[start_idx, via_idx],
        }
    )


def _eliminate_states(steps: DataFrame, exits_df: DataFrame) -> DataFrame:
    """Remove the states in ``exits_df`` and redirect their incoming transitions to their exits."""
    remaining_df = skew_join(
        steps, exits_df.select(*_STATE_KEYS).distinct(), _STATE_KEYS, "left_anti"
    )
    redirected_df = skew_join(
        remaining_df,
        exits_df.toDF(*_NEXT_STATE_KEYS, "exit", "exit_share"),
        _NEXT_STATE_KEYS,
        "left",
        like=steps,
    )
    next_state = (
        F.when(F.col("exit_share").isNull(), F.col("next_state"))
        .otherwise(F.col("exit"))
        .alias("next_state")
    )
    return redirected_df.groupBy(*_STATE_KEYS, next_state).agg(
        F.sum(F.col("share") * F.coalesce("exit_share", F.lit(1.0))).alias("share")
    )
