"""Entity resolution across debtor name variants. The raw name is a debtor's only identifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from ledgerflow.functions.dates import CURRENT_PERIOD
from ledgerflow.functions.money import sum_money
from ledgerflow.functions.names import has_text, normalize_name
from ledgerflow.scaling.graphs import connected_components
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import lookup_join
from ledgerflow.scaling.scratch import materialize

# Each name explodes into dozens of patterns, so a task gets far fewer names than input size suggests.
NAMES_PER_TASK = 50_000
PIECE_WIDTHS = (2048, 48, 1)
PATTERN_HASH_COLUMNS = ("pattern_high", "pattern_low")


def map_name_variants(debts: DataFrame) -> DataFrame:
    """Map names that differ only in case or whitespace to their most frequent spelling."""
    spellings = materialize(_spellings(debts), "spellings").rows
    most_frequent = F.min(struct(-col("n_rows"), "namee"))["namee"]
    groups = spellings.groupBy("match_key").agg(
        most_frequent.alias("main_name"),
        count("*").alias("spellings"),
        sum_money("debt").alias("group_debt"),
    )
    return lookup_join(
        spellings.select("namee", "match_key"), groups, ["match_key"], "inner"
    ).select("namee", "match_key", "main_name", "spellings", "group_debt")


def compute_client_exposure(
    debts: DataFrame, clients: DataFrame, balances: DataFrame, balance_date: date
) -> DataFrame:
    """Enrich current debts with client balances where the normalised name matches just one client."""
    debtors = _sum_debt_by_key(debts.filter(col("period_type") == CURRENT_PERIOD))
    clients_by_name = clients.groupBy(
        normalize_name(col("client_name")).alias("match_key")
    ).agg(count("*").alias("matches"), F.min("client_id").alias("client_id"))
    kpis = ("ACT_OST", "PSV_OST")
    client_balances = (
        balances.filter((col("date_report") == balance_date) & col("kpi").isin(*kpis))
        .groupBy("client_id")
        .agg(
            *(
                sum_money("c_summ", where=col("kpi") == kpi).alias(kpi.lower())
                for kpi in kpis
            )
        )
    )
    # Join the balances before nulling out ambiguous ids, to avoid skew from null join keys.
    candidates = clients_by_name.join(client_balances, "client_id", "left")
    is_unique_match = col("matches") == 1
    return debtors.join(candidates, "match_key", "left").select(
        "match_key",
        "debt",
        coalesce("matches", lit(0)).alias("matches"),
        *(
            when(is_unique_match, col(name)).alias(name)
            for name in client_balances.columns
        ),
    )


def cluster_names(debts: DataFrame) -> DataFrame:
    """Cluster names transitively linked by single edits, and sum each cluster's current debt."""
    # The generated ids are non-deterministic, so materialize them before they are referenced.
    names_with_ids = _sum_debt_by_key(debts).withColumn(
        "node", monotonically_increasing_id()
    )
    names = materialize(names_with_ids, "names")
    repartitioned = names.rows.repartition(names.count // NAMES_PER_TASK + 1, "node")
    components = connected_components(find_typo_edges(repartitioned))
    members = names.rows.join(components, "node", "left").select(
        "match_key", "debt", coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min("match_key").alias("cluster_key"),
        count("*").alias("cluster_size"),
        sum_money("debt").alias("cluster_debt"),
    )
    hot_keys = find_hot_keys(components, ["component"])
    clustered = lookup_join(members, clusters, ["component"], "inner", hot=hot_keys)
    return clustered.drop("component", "debt")


def find_typo_edges(names: DataFrame) -> DataFrame:
    """Return node edges ``(a, b)`` that connect all ``match_key`` values at edit distance 1.

    Two names are one edit apart if and only if they share a pattern with a wildcard for at most one
    character. Names sharing a pattern are linked to its lowest node id rather than pairwise. They
    differ only in that character, so the alphabet size bounds each window partition.
    """
    min_node = F.min("node").over(Window.partitionBy(*PATTERN_HASH_COLUMNS))
    return _hash_wildcard_patterns(names).select(
        col("node").alias("a"), min_node.alias("b")
    )


def _hash_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each name with a wildcard at each character and insertion point.

    Hashing the whole name once per position would take quadratic time. Instead, the name is split
    into progressively smaller chunks, and each chunk's prefix and suffix are hashed once for all
    wildcard positions within it. ``covered`` is the number of characters the wildcard replaces.
    """
    text = col("text")
    start = col("start")
    wildcard_width = col("covered")
    seeds = [
        lit(seed).alias(hash_col) for seed, hash_col in enumerate(PATTERN_HASH_COLUMNS)
    ]
    chunks = names.select(
        "node",
        col("match_key").alias("text"),
        explode(lit([0, 1])).alias("covered"),
        *seeds,
    )
    for width in PIECE_WIDTHS:
        offsets = explode(sequence(lit(0), length(text) - wildcard_width, lit(width)))
        chunk_length = wildcard_width + (width - 1)
        prefix_and_suffix = (left(text, start), substr(text, start + chunk_length + 1))
        chunks = chunks.withColumn("start", offsets).select(
            "node",
            substr(text, start + 1, chunk_length).alias("text"),
            wildcard_width,
            *(
                xxhash64(hash_col, *prefix_and_suffix).alias(hash_col)
                for hash_col in PATTERN_HASH_COLUMNS
            ),
        )
    return chunks.select("node", *PATTERN_HASH_COLUMNS)


def _spellings(debts: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct, non-blank name, so that each is normalised only once."""
    is_current = col("period_type") == CURRENT_PERIOD
    return (
        debts.filter(has_text(col("namee")))
        .groupBy("namee")
        .agg(
            count("*").alias("n_rows"),
            sum_money("deb_dolg", where=is_current).alias("debt"),
        )
        .withColumn("match_key", normalize_name(col("namee")))
    )


def _sum_debt_by_key(debts: DataFrame) -> DataFrame:
    return _spellings(debts).groupBy("match_key").agg(sum_money("debt").alias("debt"))
