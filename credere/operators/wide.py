"""Wide feature tables from long ones: values listed per key and slot become columns of the key's row.

A pivot aggregates a buffer as wide as the table for every key and shuffles wide rows when its result is joined. Here the narrow
rows of some keys come together, and their columns are filled in one go.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

CELLS = 5_000_000  # intended values in one group

Slots = dict[int, list[T.StructField]]  # the columns of each slot, in the order of its values


def _fill(key: str, slots: list[tuple[int, int]], schema: T.StructType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The task of one group: ``slots`` has the slot and position of every column after those of the base rows."""
    arrow = to_arrow_schema(schema)

    def run(base: pa.Table, long: pa.Table) -> pa.Table:
        if not base.num_rows:
            return arrow.empty_table()
        row = pc.index_in(long[key], value_set=base[key].combine_chunks()).to_pandas().to_numpy(dtype="float64", na_value=-1)
        slot, lists = long["_slot"].to_numpy(), pa.concat_arrays(long["_values"].chunks) if long.num_rows else None
        starts, values = (lists.offsets.to_numpy()[:-1], lists.values) if lists else (np.zeros(0, "int64"), pa.array([], pa.float64()))
        first = {}
        for s in dict.fromkeys(s for s, _ in slots):
            mine = (slot == s) & (row >= 0)
            first[s] = np.full(base.num_rows, -1)
            first[s][row[mine].astype("int64")] = starts[mine]
        columns = [values.take(pa.array(first[s] + i, mask=first[s] < 0)) for s, i in slots]
        base = base.select(arrow.names[:len(arrow.names) - len(slots)])
        return pa.table([*base.columns, *columns], names=arrow.names).cast(arrow)

    return run


def widened(base: DataFrame, long: DataFrame, key: str, slots: Slots, max_missing: float) -> DataFrame:
    """``base`` (a row per ``key``) with the columns of ``slots``, filled from ``long``: key, ``_slot`` int, ``_values`` array<double>.

    Columns whose missing share is strictly above ``max_missing`` are left out. Both tables are read twice.
    """
    n, most = base.count(), max(len(fields) for fields in slots.values())
    known = {r[0]: r[1:] for r in long.join(base.select(key), key, "left_semi").groupBy("_slot").agg(
        *[F.count(F.get("_values", F.lit(i))) for i in range(most)]).collect()}
    kept = [(s, i, f) for s, fields in slots.items() for i, f in enumerate(fields)
            if not n or (n - (known[s][i] if s in known else 0)) / n <= max_missing]
    schema = T.StructType([*base.schema.fields, *[f for _, _, f in kept]])
    groups = max(base.sparkSession.sparkContext.defaultParallelism, math.ceil(n * len(schema) / CELLS))
    group = F.pmod(F.hash(key), F.lit(groups)).alias("_group")
    run = _fill(key, [(s, i) for s, i, _ in kept], schema)
    return base.groupBy(group).cogroup(long.groupBy(group)).applyInArrow(run, schema)
