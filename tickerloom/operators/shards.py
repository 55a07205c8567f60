"""Query an index that is sharded across tasks, with any number of probes per shard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

Search = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def probe_shards(
    entries_df: DataFrame,
    probes_df: DataFrame,
    shard_cols: Sequence[str],
    build_index: Callable[[pa.Table], Search],
    schema: str,
) -> DataFrame:
    """Build an index of each shard's entries and query it with that shard's probes.

    ``shard_cols`` must be integer columns in both DataFrames. Unlike a cogroup, a task streams the
    probes and buffers only one shard's entries at a time. The caller must keep each shard small.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, buffer, search = None, [], None
        for batch in filter(len, batches):
            keys = np.stack(
                [batch[name].to_numpy() for name in (*shard_cols, "_is_probe")]
            )
            boundaries = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                *key, is_probe = keys[:, start].tolist()
                if key != current_key:
                    current_key, buffer, search = key, [], None
                if not is_probe:
                    buffer.append(batch[start:end])
                elif buffer:
                    search = search or build_index(
                        pa.Table.from_batches(buffer).combine_chunks()
                    )
                    yield from search(batch[start:end])

    union_df = entries_df.withColumn("_is_probe", lit(0)).unionByName(
        probes_df.withColumn("_is_probe", lit(1)), allowMissingColumns=True
    )
    sorted_df = union_df.repartition(*shard_cols).sortWithinPartitions(
        *shard_cols, "_is_probe"
    )
    return sorted_df.mapInArrow(search_partition, schema)
