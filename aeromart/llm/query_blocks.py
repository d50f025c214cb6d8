"""Run queries against a large materialized table in broadcast blocks, without shuffling it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm.scratch import materialize_sequentially
from aeromart.runtime import materialized


def run_queries_in_blocks(
    queries: DataFrame,
    process_block: Callable[[Broadcast], DataFrame],
    max_block_rows: int,
    label: str,
) -> DataFrame:
    """Apply ``process_block`` to each block of queries and return the materialized union.

    Each block is a separate file, which enforces ``max_block_rows`` regardless of the data. It is
    broadcast as an Arrow table and released once its results are written. Empty input produces one
    empty block.
    """
    spark = queries.sparkSession
    repartitioned = queries.repartition(max(1, -(-queries.count() // max_block_rows)))

    def iter_results(blocks: DataFrame) -> Iterator[DataFrame]:
        for path in sorted(blocks.inputFiles()):
            block_df = blocks.filter(
                F.col("_metadata.file_name") == path.rpartition("/")[2]
            )
            broadcast_block = spark.sparkContext.broadcast(
                block_df.toArrow().combine_chunks()
            )
            yield process_block(broadcast_block)
            broadcast_block.destroy()

    with materialized(
        repartitioned, f"{label}-blocks", maxRecordsPerFile=max_block_rows
    ) as blocks:
        return materialize_sequentially(spark, iter_results(blocks), label)
