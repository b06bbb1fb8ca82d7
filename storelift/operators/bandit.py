"""Replay of simulated tests under a bandit that sends visitors to the store that looks best so far."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCHEMA = "run_id bigint, n_users bigint, n_kept bigint, n_rewards bigint, kept_rate double, equal_rate double, pick string"


class UpperBoundBandit:
    """Names the store with the highest upper confidence bound; users whom the log sent elsewhere are passed over."""

    def __init__(self, stores: list[str]) -> None:
        self.kept = dict.fromkeys(sorted(stores), 0)
        self.rewards = dict.fromkeys(self.kept, 0)
        self.n_users = self.n_downloads = self.n_kept = 0
        self.named = self._best()

    def _best(self) -> str:
        """The first store without a kept user, otherwise the one with the highest bound; ties go to the smaller name."""
        for store, kept in self.kept.items():
            if not kept:
                return store
        spread = 2 * math.log(self.n_kept)
        return max(self.kept, key=lambda s: self.rewards[s] / self.kept[s] + math.sqrt(spread / self.kept[s]))

    def see(self, store: str, reward: int) -> None:
        self.n_users += 1
        self.n_downloads += reward
        if store == self.named:
            self.n_kept += 1
            self.kept[store] += 1
            self.rewards[store] += reward
            self.named = self._best()

    def result(self) -> tuple:
        n_rewards = sum(self.rewards.values())
        return (
            self.n_users, self.n_kept, n_rewards, n_rewards / self.n_kept, self.n_downloads / self.n_users,
            max(self.kept, key=self.kept.__getitem__),
        )


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run from users that arrive run by run and in order; holds the state of one run only."""
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    run_id = bandit = None
    for batch in batches:
        done = []
        for run, stores, store, reward in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if run != run_id:
                if bandit:
                    done.append((run_id, *bandit.result()))
                run_id, bandit = run, UpperBoundBandit(stores)
            bandit.see(store, reward)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if bandit:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (run_id, *bandit.result())], names)


def replay_bandit(profiles: DataFrame, winners: DataFrame) -> DataFrame:
    """Per finished run: what the bandit would have earned, next to an equal split, and whether it found the winner.

    ``profiles`` are the simulated users. A download counts for valid users only.
    Every decision depends on the ones before it, so a run is replayed by one
    task; its users pass through one at a time and runs spread over tasks.
    """
    reward = ((F.col("validity_score") == 1) & (F.col("n_conversion") > 0)).cast("int")
    users = profiles.filter("finished").select(
        "run_id", "first_hours", "first_row", F.col("variant").alias("store"), F.coalesce(reward, F.lit(0)).alias("reward")
    )
    # A run has a handful of stores.
    stores = F.collect_set("store").over(Window.partitionBy("run_id"))
    ordered = users.withColumn("stores", stores).sortWithinPartitions("run_id", "first_hours", "first_row")
    replayed = ordered.select("run_id", "stores", "store", "reward").mapInArrow(_replay, _SCHEMA)
    return replayed.join(winners.select("run_id", "winner"), "run_id", "left").select(
        *replayed.columns, (F.col("pick") == F.col("winner")).alias("agrees")
    )


def bandit_agreement(replayed: DataFrame) -> DataFrame:
    """Number of runs and the share in which the bandit's pick is the winner."""
    return replayed.agg(
        F.count(F.lit(1)).alias("n_runs"), F.try_divide(F.count_if("agrees"), F.count(F.lit(1))).alias("agreement")
    )
