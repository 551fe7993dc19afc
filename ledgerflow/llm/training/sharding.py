"""Shuffle a corpus into equal-sized shards using only built-in Spark functions.

Implements the two-pass external shuffle (Rao, 1961; Sandelius, 1962). The first pass uses a seeded
hash to distribute rows into buckets that fit in memory. The second applies a Fisher-Yates shuffle
to each bucket. Concatenating the buckets gives a uniform permutation of the corpus, which is then
split into shards. Rows cross the network only once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    lag,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.functions.logic import record
from ledgerflow.llm.common.columns import (
    ROW_COLUMN,
    get_shuffle_partitions,
    unpack_row,
    pack_row,
    evaluate_once,
)
from ledgerflow.llm.common.texts import corpus_size, text_or_empty
from ledgerflow.scaling.running import OrderedGroups, running_sum
from ledgerflow.scaling.scratch import materialize
from ledgerflow.sources.folders import write_folder

BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 1 << 15
# Minimum bucket count, so that every task has work even on a small corpus.
MIN_BUCKETS = 1024


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to ``path`` and return the written rows.

    ``path`` must not already exist. Each shard is a ``shard=<n>`` partition directory whose files,
    sorted by name, hold its rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    return write_folder(
        shuffled, path, mode="errorifexists", partition_by=["shard"]
    ).rows


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a zero-based ``shard`` and a contiguous ``slot`` within it.

    Shard row counts differ by at most one. The order depends on the rows and the seed, not on input
    partitioning or the cluster. Every row gets its own slot, including duplicates and rows with a
    null text or id. Existing ``shard`` and ``slot`` columns are overwritten; all others are kept.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    total_rows, total_bytes = corpus_size(docs)
    num_buckets = max(
        MIN_BUCKETS, ceil(total_bytes / BUCKET_BYTES), ceil(total_rows / BUCKET_ROWS)
    )
    row_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    bucketed = docs.select(
        pack_row(), row_hash.alias("draw"), pmod(row_hash, num_buckets).alias("bucket")
    )
    shuffled = _shuffle_buckets(bucketed, num_buckets, seed)

    shard = expr(f"position * {num_shards} div {max(total_rows, 1)}L")
    shard_start = expr(f"(shard * {total_rows}L + {num_shards - 1}) div {num_shards}")
    return unpack_row(
        shuffled.withColumn("shard", shard.cast("int")),
        shard=col("shard"),
        slot=col("position") - shard_start,
    )


def fisher_yates_positions(targets: Column) -> Column:
    """Return each item's final position after a Fisher-Yates shuffle.

    Step ``i = 0, 1, ...`` swaps positions ``i`` and ``targets[i] <= i``. Spark arrays are
    immutable, so the swaps are traced rather than applied. Step ``i`` makes two moves: move ``i``
    puts the displaced item at position ``i``, and move ``n + i`` puts item ``i`` at its target. A
    moved item stays there until the next step that targets the same position, and then follows that
    step's first move. Pointer doubling resolves each of these chains to its last move.
    """

    def trace_swaps(targets: Column) -> Column:
        size = F.size(targets)
        return evaluate_once(
            concat(sequence(lit(0), size - 1), targets), resolve_positions
        )

    def resolve_positions(destinations: Column) -> Column:
        size = shiftright(F.size(destinations), 1)
        moves = transform(
            destinations,
            lambda dest, move: record(place=dest, step=move % size, move=move),
        )
        last_moves = aggregate(
            sequence(lit(0), F.ceil(log2(size))),
            evaluate_once(sort_array(moves), find_next_moves).cast("array<int>"),
            lambda pointers, _: transform(pointers, lambda move: pointers[move]),
        )
        return transform(
            F.slice(last_moves, size + 1, size), lambda move: destinations[move]
        )

    def find_next_moves(sorted_moves: Column) -> Column:
        def link_move(current: Column, index: Column) -> Column:
            successor = get(sorted_moves, index + 1)
            next_move = when(
                successor.place == current.place, successor.step
            ).otherwise(current.move)
            return record(move=current.move, onward=next_move)

        return sort_array(transform(sorted_moves, link_move))["onward"]

    return evaluate_once(targets, trace_swaps)


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Add each row's ``position`` in the global permutation.

    A bucket's positions depend on its size, not its contents. They are unioned in as separate rows
    and paired with the documents by sorting within the bucket, because a join would shuffle the
    documents a second time.
    """
    num_partitions = get_shuffle_partitions(bucketed.sparkSession)
    bucket_window = Window.partitionBy("task", "bucket")
    is_document = col(ROW_COLUMN).isNotNull()
    index_in_bucket = (
        row_number().over(bucket_window.orderBy(asc_nulls_last("draw"))) - 1
    )
    return (
        bucketed.unionByName(
            _compute_positions(bucketed, seed), allowMissingColumns=True
        )
        .withColumn(
            "task", expr(f"bucket * {num_partitions} div {num_buckets}").cast("int")
        )
        .repartitionById(num_partitions, "task")
        .withColumn("item", coalesce("item", index_in_bucket))
        .withColumn(
            "position", lag("position").over(bucket_window.orderBy("item", is_document))
        )
        .filter(is_document)
    )


def _compute_positions(bucketed: DataFrame, seed: int) -> DataFrame:
    """Compute the global ``position`` of the ``item``-th row of each ``bucket``."""
    counts = bucketed.groupBy("bucket").agg(
        count("*").alias("size"), lit(0).alias("corpus")
    )
    bucket_sizes = materialize(counts, "bucket-sizes").rows
    ordered_buckets = OrderedGroups(bucket_sizes, ["corpus"], ["bucket"])
    targets = transform(
        sequence(lit(0), col("size").cast("int") - 1),
        lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int"),
    )
    return (
        ordered_buckets.before(bucket_sizes, earlier=running_sum(col("size")))
        .repartition(get_shuffle_partitions(bucket_sizes.sparkSession), "bucket")
        .select(
            "bucket",
            "earlier",
            posexplode(fisher_yates_positions(targets)).alias("item", "at"),
        )
        .select("bucket", "item", (zeroifnull("earlier") + col("at")).alias("position"))
    )
