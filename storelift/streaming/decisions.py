"""Streaming latest decision per (run, procedure, cutoff).

Each micro-batch leaves its latest decision per key; the latest of all batches
is taken on read, so a re-decision that arrives hours later replaces the
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelift.sources.picks import PICK_COLUMNS, DecisionsTable
from storelift.streaming.common import PICKS_SCHEMA, file_stream, run_to_end


def stream_latest_procedure_picks(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    table = DecisionsTable(spark, f"{out_dir}/decisions")
    run_to_end(
        file_stream(spark, source, PICKS_SCHEMA),
        lambda batch, epoch: table.load(batch, load_id=str(epoch)),
        f"{out_dir}/_checkpoint",
    )
    table.merge()
    return table.current().select(*PICK_COLUMNS)
