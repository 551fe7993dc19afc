"""Check the skew-handling utilities against plain Spark or brute-force implementations."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from tempfile import gettempdir
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    last,
    lit,
    spark_partition_id,
    when,
)

from ledgerflow.scaling.graphs import find_roots, connected_components, descendant_sums
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import (
    LOOKUP_KINDS,
    SPARSE_KINDS,
    join_null_safe,
    lookup_join,
    sparse_join,
)
from ledgerflow.scaling.running import (
    BLOCK,
    OrderedGroups,
    running_last,
    running_max,
    running_sum,
)
from ledgerflow.scaling.scratch import CHECKPOINT_DIR, materialize, scratch_path
from ledgerflow.session import KEY_FILTER_WORDS
from tests.helpers import assert_rows_equal, frame, settings

NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Return data with 1/3 of rows on one key, 1/6 on null, and extreme sort key outliers."""
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 6 == 1, None).otherwise(row_id)
    seq = (
        when(row_id == 0, -(2**62)).when(row_id == 3, 2**62).otherwise(row_id * row_id)
    )
    return spark.range(0, NUM_ROWS, numPartitions=64).select(
        key.alias("key"), seq.alias("seq")
    )


def get_max_group_size(df, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def test_hot_keys_are_detected_with_approximate_row_counts(skewed):
    sizes = sorted(find_hot_keys(skewed, ["key"]).sizes.values())
    assert sizes == pytest.approx([NUM_ROWS / 6, NUM_ROWS / 3], rel=0.3)
    assert not find_hot_keys(skewed, ["seq"])


def test_hot_key_group_is_split_into_small_blocks(skewed):
    ranked_df = OrderedGroups(skewed, ["key"], ["seq"]).through(
        skewed, n=running_sum(lit(1))
    )
    assert get_max_group_size(ranked_df, "key", BLOCK) < NUM_ROWS / 15
    distinct_ranks, max_rank = (
        ranked_df.filter("key = -1").agg(count_distinct("n"), F.max("n")).first()
    )
    assert distinct_ranks == max_rank == NUM_ROWS / 3


@pytest.mark.parametrize(
    "columns", [("key", "seq"), ("key",)], ids=["varied rows", "exact copies"]
)
def test_hot_join_key_is_distributed_across_partitions(spark, skewed, columns):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookup_join(
            skewed.select(*columns), spark.range(-1, 100).toDF("key"), ["key"]
        )
        assert get_max_group_size(joined_df, spark_partition_id()) < NUM_ROWS / 6
        assert joined_df.count() == NUM_ROWS


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", LOOKUP_KINDS)
def test_salted_join_matches_plain_join(spark, as_at_scale, how, null_safe):
    keys = [1] * 30 + [None] * 20 + [2] * 20 + [3, 4]
    fact_df = frame(
        spark, "key long, n int", [(key, n // 2) for n, key in enumerate(keys)]
    )
    dim_df = frame(
        spark, "key long, name string", [(1, "a"), (3, "b"), (None, "c"), (9, "d")]
    )
    expected_df = (join_null_safe if null_safe else DataFrame.join)(
        fact_df, dim_df, ["key"], how
    )
    assert_rows_equal(
        lookup_join(fact_df, dim_df, ["key"], how, null_safe=null_safe),
        expected_df.collect(),
    )


def test_salted_join_matches_int_and_long_keys(spark, as_at_scale):
    fact_df = frame(spark, "key int, n int", [(1, n) for n in range(30)])
    dim_df = frame(spark, "key long", [(1,), (2**40,)])
    assert lookup_join(fact_df, dim_df, ["key"], "inner").count() == 30


def test_salted_join_rejects_join_types_that_emit_replicated_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(("method", "last_row"), [("before", -1), ("through", 0)])
def test_running_aggregates_match_plain_window(spark, either_way, method, last_row):
    rng = Random(3)
    df = frame(
        spark,
        "key string, day date, name string, seq long, value decimal(18,2)",
        [
            (
                rng.choice([None, "hot", "hot", f"cold {seq % 40}"]),
                rng.choice([None, "2025-01-01", "2025-03-09"]),
                rng.choice([None, 'a"\\', "Я", "\N{GRINNING FACE}"]),
                seq,
                rng.choice([None] * 8 + [rng.randint(-5, 5)]),
            )
            for seq in range(300)
        ],
    )
    order_cols = ["day", "name", "seq"]
    value = col("value")
    window = Window.partitionBy("key").orderBy(*order_cols)
    window = window.rowsBetween(Window.unboundedPreceding, last_row)
    expected_cols = [
        agg.over(window) for agg in (F.sum(value), F.max(value), last(value, True))
    ]
    accumulate = getattr(OrderedGroups(df, ["key"], order_cols), method)
    result_df = accumulate(
        df, a=running_sum(value), b=running_max(value), c=running_last(value)
    )
    assert_rows_equal(
        result_df.select("seq", "a", "b", "c"),
        df.select("seq", *expected_cols).collect(),
    )


def random_parents(seed: int) -> dict[int, int | None]:
    rng = Random(seed)
    return {n: rng.choice([None, *range(120)]) for n in range(120)}


EDGE_SCHEMA = "node long, parent long"
HIERARCHY_CASES = {
    "nobody linked": {1: None, 2: None},
    "long chain": {n: n - 1 if n else None for n in range(130)},
    "long loop": {n: (n + 7) % 100 for n in range(100)},
    "loop of a power of two": {n: (n + 1) % 8 for n in range(8)},
    "long tail into a self-loop": {n: max(n - 1, 0) for n in range(40)} | {99: None},
    "star": {n: 0 if n else None for n in range(60)},
    "random": random_parents(1),
}


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_find_roots_matches_brute_force_traversal(spark, parents):
    edges_df = frame(spark, EDGE_SCHEMA, parents.items()).withColumn(
        "mark", -col("node")
    )
    paths = [get_ancestor_path(parents, node) for node in parents]
    expected = [
        (
            (path[0], path[-1], len(path) - 1, -path[-1])
            if parents[path[-1]] is None
            else path[:1]
        )
        for path in paths
    ]
    assert_rows_equal(find_roots(edges_df), expected)


@pytest.mark.parametrize("parents", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_descendant_sums_match_brute_force_traversal(spark, parents):
    edges_df = frame(spark, EDGE_SCHEMA, parents.items()).withColumn(
        "w", col("node") + 1
    )
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node)[1:]:
            expected[ancestor] += node + 1
    assert_rows_equal(descendant_sums(edges_df, ["w"]), expected.items())


def test_connected_components_of_path_star_and_clique(spark, either_way):
    path = [(n, n + 1) for n in range(150)]
    star = [(200, n) for n in range(201, 240)]
    clique = [(a, b) for a in range(300, 305) for b in range(300, 305)]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "a long, b long", path + star + clique)
    ).collect():
        nodes_by_component[component].append(node)
    expected = [range(151), range(200, 240), range(300, 305)]
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(nodes) for nodes in expected
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(5), "numbers", total=F.sum("id"))
    assert materialized.path.startswith(spark.conf.get(CHECKPOINT_DIR))
    assert (
        materialized.count,
        materialized.metrics["total"],
        materialized.rows.count(),
    ) == (5, 10, 5)


def mock_spark_without_shared_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert scratch_path(
        mock_spark_without_shared_dir("local[4]"), "anything"
    ).startswith(gettempdir())
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(mock_spark_without_shared_dir("yarn"), "anything")


@pytest.mark.parametrize("how", SPARSE_KINDS)
@pytest.mark.parametrize("words", [1, KEY_FILTER_WORDS.default])
def test_sparse_join_matches_plain_join_regardless_of_filter_saturation(
    spark, how, words
):
    large_df = frame(
        spark, "key long, n int", [(key, 1) for key in [*range(300), 7, 8, None, None]]
    )
    small_df = frame(
        spark, "key int, m int", [(key, 2) for key in [*range(0, 400, 7), 7, None]]
    )
    with settings(spark, {KEY_FILTER_WORDS.key: words}):
        assert_rows_equal(
            sparse_join(large_df, small_df, ["key"], how),
            large_df.join(small_df, "key", how).collect(),
        )
        assert_rows_equal(
            sparse_join(large_df, small_df, ["key"], how, null_safe=True),
            join_null_safe(large_df, small_df, ["key"], how).collect(),
        )
