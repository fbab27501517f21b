"""Block nested-loop processing of all pairs of row blocks, without replicating the blocks.

A shuffle would write each block once per pairing, making disk usage quadratic in the input size.
Instead, each block is stored as a single row in its own file, and each task reads one split from
each side directly from storage.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from termkin.operators.sizing import get_task_count
from termkin.session import session_settings
from termkin.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def store_blocks(rows: DataFrame, prepare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Group by `block`, apply `prepare`, and materialize each result as one (block, data) row."""

    def serialize_block(block: pa.Table) -> pa.Table:
        table = prepare(block).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.table(
            {"block": block["block"][:1], "data": [sink.getvalue().to_pybytes()]}
        )

    blocks = rows.repartition(get_task_count(rows), "block").groupBy("block")
    with session_settings(
        rows.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}
    ):
        return materialize(
            blocks.applyInArrow(serialize_block, "block long, data binary")
        )


def map_block_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    condition: str = "true",
) -> DataFrame:
    """Materialize the output of `func` for each pair matching `condition` on block1 and block2."""

    def process_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["data1"], batch["data2"], strict=True):
                yield from func(
                    *(
                        pa.ipc.open_stream(payload.as_py()).read_all()
                        for payload in pair
                    )
                )

    right = right.toDF("block2", "data2").hint("shuffle_replicate_nl")
    pairs = left.toDF("block1", "data1").crossJoin(right).filter(condition)
    single_row_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    with session_settings(left.sparkSession, single_row_batch_conf):
        return materialize(
            pairs.select("data1", "data2").mapInArrow(process_pairs, schema)
        )
