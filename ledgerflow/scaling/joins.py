"""Join strategies for skewed keys and low match rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerflow.scaling.hot_keys import HotKeys, find_hot_keys
from ledgerflow.scaling.scratch import materialize
from ledgerflow.session import BROADCAST_ROWS, KEY_FILTER_WORDS

SALT = "_salt"
LOOKUP_KINDS = ("inner", "left", "left_semi", "left_anti")
SPARSE_KINDS = ("left", "full", "left_semi", "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def is_broadcastable(df: DataFrame, row_count: int | None) -> bool:
    """Return whether ``row_count`` is known and within the broadcast threshold.

    Assumes fixed-width rows.
    """
    return row_count is not None and row_count <= BROADCAST_ROWS.get(df.sparkSession)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, an upper bound, is within the broadcast threshold."""
    return broadcast(df) if is_broadcastable(df, row_count) else df


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    dimension_rows: int | None = None,
    hot: HotKeys | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a skew-resistant many-to-one join of ``facts`` to ``dimension``.

    The dimension is broadcast if ``dimension_rows`` is within the broadcast threshold. Otherwise,
    hot keys are salted and only their dimension rows are replicated, once per salt value.

    Set ``salt_by`` to the columns that identify a fact row, if any, to preserve predicate pushdown
    and column pruning. By default the salt is a hash of the whole row and its partition ID, which
    distributes even exact duplicates. Unlike a random salt, both are deterministic across task
    retries.

    Adaptive query execution (AQE) alone is not enough: it does not split a skewed join when a side
    is aggregated on the join key immediately before or after. Pass ``hot`` when the hot keys are
    already known or can be detected from a source that is cheaper to scan than ``facts``.
    """
    if how not in LOOKUP_KINDS:
        raise ValueError(f"a lookup join is one of {LOOKUP_KINDS}, not {how!r}")

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, keys, how)
            if null_safe
            else left.join(right, keys, how)
        )

    if is_broadcastable(dimension, dimension_rows):
        return join(facts, broadcast(dimension), list(on))
    if hot is None:
        hot = find_hot_keys(facts, on)
    if not hot:
        return join(facts, dimension, list(on))

    # Hashes are type-dependent, so cast the keys on both sides to the fact table's types.
    is_hot = hot.holds([col(key).try_cast(facts.schema[key].dataType) for key in on])
    num_salts = when(is_hot, hot.blocks_of_largest).otherwise(1)
    salt_cols = salt_by or [spark_partition_id(), *facts.columns]
    salted = facts.withColumn(SALT, pmod(xxhash64(*salt_cols), num_salts).cast("int"))
    replicated = dimension.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return join(salted, replicated, [*on, SALT]).drop(SALT)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Each key sets two bits in a Bloom filter, which is broadcast as a table of at most
    ``KEY_FILTER_WORDS`` words. An undersized filter only adds false positives to the first result.
    """
    # Hashes are type-dependent, so cast the keys on both sides to their types in ``df``.
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys.columns)
    )

    def to_bitmask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(value, 64).cast("int")
        )

    word_index = pmod(shiftright(key_hash, 12), KEY_FILTER_WORDS.get(df.sparkSession))
    mask = to_bitmask(key_hash).bitwiseOR(to_bitmask(shiftright(key_hash, 6)))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    store_matches: bool = False,
) -> DataFrame:
    """Join using a Bloom filter so that only the ``left`` rows that may match are shuffled.

    Use when ``right`` has a small fraction of the keys in ``left`` but may be too large to
    broadcast. Both inputs are scanned twice, so they should be materialized or cheap to compute.
    With ``store_matches``, the candidate rows are joined and materialized eagerly, so filtering
    the result to matched rows does not rescan either input.
    """
    if how not in SPARSE_KINDS:
        raise ValueError(f"a sparse join is one of {SPARSE_KINDS}, not {how!r}")
    keys = right.select(*on)
    candidates, unmatched = split_by_bloom_filter(left, keys)

    def join_candidates(other: DataFrame, join_type: str) -> DataFrame:
        if null_safe:
            joined = join_null_safe(candidates, other, on, join_type)
        else:
            joined = candidates.join(other, list(on), join_type)
        return materialize(joined, "matches").rows if store_matches else joined

    # Spark would push a native semi or anti join below the Bloom filter and shuffle every row.
    if how == "left_semi":
        return join_candidates(keys.distinct(), "inner").select(*left.columns)
    if how == "left_anti":
        flagged = join_candidates(
            keys.distinct().withColumn("_found", lit(True)), "left"
        )
        return (
            flagged.filter(col("_found").isNull())
            .select(*left.columns)
            .union(unmatched)
        )
    return join_candidates(right, how).unionByName(unmatched, allowMissingColumns=True)
