"""Pack document pieces into training sequences, using a plan built from their length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on counts (Krell
et al., 2021). The size of the plan depends only on the capacity, not on the number of pieces. Each
piece is then assigned a slot by its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tillstream.plans.lineage import materialize
from tillstream.plans.skew import (
    MAX_SLICES,
    SLICES_PER_PARTITION,
    get_shuffle_partitions,
)

# Approximate per-row overhead of shuffling and sorting, expressed in tokens.
ROW_TOKENS = 256


class SlotRange(NamedTuple):
    """Slots in consecutive sequences for pieces of one length, starting at ``first_rank``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


class _OpenSequenceGroup(NamedTuple):
    """Consecutively numbered sequences that hold the same piece lengths so far."""

    free: int
    first: int
    number: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Assign pieces, longest first, to the fullest sequence that still has room."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    # Start with enough empty sequences for the worst case; the lowest ids are used first.
    open_groups = [_OpenSequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            best_fit_index = bisect_left(open_groups, length, key=attrgetter("free"))
            free_tokens, first_id, group_size = open_groups.pop(best_fit_index)
            # After receiving a piece, a sequence remains the best fit for as long as it has room.
            per_sequence = min(free_tokens // length, num_pieces - rank)
            num_used = min(group_size, (num_pieces - rank) // per_sequence)
            yield SlotRange(
                length, rank, first_id, num_used, per_sequence, capacity - free_tokens
            )
            rank += num_used * per_sequence
            insort(
                open_groups,
                _OpenSequenceGroup(
                    free_tokens - per_sequence * length, first_id, num_used
                ),
            )
            if num_used < group_size:
                insort(
                    open_groups,
                    _OpenSequenceGroup(
                        free_tokens, first_id + num_used, group_size - num_used
                    ),
                )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns, based on each piece's ``length`` in tokens.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. The result is
    independent of partitioning. The pieces are materialized once and shuffled once.

    Rows with a null or zero length are dropped, and a length above ``capacity`` raises an error.
    Duplicate rows each get their own slot. Existing columns with the output names are overwritten.
    """
    spark = pieces.sparkSession
    hashed = pieces.select(
        "length", xxhash64("*").alias("draw"), struct("*").alias("row")
    )
    non_empty = materialize(hashed.filter(col("length") != 0))
    histogram = dict(
        non_empty.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    slots = [slot_range._asdict() for slot_range in plan_best_fit(histogram, capacity)]
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    plan = spark.createDataFrame(pa.Table.from_pylist(slots, schema))

    slot_index = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    ranked = _rank_within_length(non_empty, histogram, capacity).join(
        broadcast(plan), "length"
    )
    assigned = ranked.filter(slot_index.between(0, col("sequences") * per_sequence - 1))
    row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", slot_index, per_sequence),
        )
        .withField(
            "offset", col("first_offset") + slot_index % per_sequence * col("length")
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew.

    The starting rank of each salt is broadcast, which takes at most ``capacity + MAX_SLICES`` rows.
    """
    num_slices = min(
        MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)
    )
    # Account for both bytes, which dominate for long pieces, and row count, for short ones.
    costs = [
        histogram.get(length, 0) * (length + ROW_TOKENS)
        for length in range(capacity + 1)
    ]
    total_cost = max(1, sum(costs))
    salt_counts = (1 + cost * num_slices // total_cost for cost in costs)
    salts_by_length = split(lit(",".join(map(str, salt_counts))), ",").cast(
        "array<int>"
    )
    salted = pieces.withColumn("part", pmod("draw", salts_by_length[col("length")]))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .withColumn("before", rank_offset)
        .drop("count")
    )
    local_rank = row_number().over(Window.partitionBy("length", "part").orderBy("draw"))
    numbered = salted.withColumn("place", local_rank).join(
        broadcast(offsets), ["length", "part"]
    )
    return numbered.withColumn("rank", col("before") + col("place") - 1)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into ``(sequence_id, ids, lengths, doc_ids)`` rows."""
    piece = struct("offset", "ids", "length", "doc_id")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.length").alias("lengths"),
        col("pieces.doc_id").alias("doc_ids"),
    )
