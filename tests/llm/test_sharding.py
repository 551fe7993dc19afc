from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from ledgerflow.llm.training.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import LARGE_SCALE_CONF, assert_rows_equal, frame, settings
from tests.llm.corpora import (
    documents,
    has_conflicting_columns_intact,
    edge_case_documents,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)


def test_fisher_yates_positions_match_sequential_swaps(spark):
    rng = Random(0)
    swap_targets = [
        *product(*(range(step + 1) for step in range(5))),
        [0],
        [0, *range(299)],
    ]
    swap_targets += [
        [rng.randint(0, step) for step in range(size)] for size in (2, 64, 5000)
    ]
    df = frame(spark, "targets array<int>", zip(swap_targets))
    for targets, positions in df.withColumn(
        "at", fisher_yates_positions(col("targets"))
    ).collect():
        items = list(range(len(targets)))
        for step, target in enumerate(targets):
            items[step], items[target] = items[target], items[step]
        assert [items[position] for position in positions] == list(range(len(targets)))


def test_writes_each_row_once_to_balanced_shards_in_slot_order(spark, tmp_path):
    rows = [
        *((n, "same") for n in range(500)),
        *edge_case_documents(),
        (500, generate_text("long", 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 7)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert has_conflicting_columns_intact(written_df)

    size_counts = Counter()
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        size_counts[len(slots)] += 1
    assert size_counts == {73: 6, 74: 1}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(tmp_path / "shards"), 7)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    docs = spark.range(20_000).select(col("id").alias("doc_id"), lit("").alias("text"))

    def get_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, 4, seed)
        assert not uses_python_workers(shuffled_df)
        return shuffled_df.orderBy("shard", "slot").toArrow()["doc_id"].to_numpy()

    baseline_ids = get_shuffled_ids(docs, 1)
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 3}):
        assert (get_shuffled_ids(docs.repartition(5), 1) == baseline_ids).all()
    for other_ids in (
        np.arange(len(baseline_ids)),
        np.roll(baseline_ids, 1),
        get_shuffled_ids(docs, 2),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.03


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    written_df = write_shards(
        documents(spark, [(1, None)] * count), str(tmp_path / "shards"), 5
    )
    assert_rows_equal(written_df.select("slot"), [(0,)] * count)
