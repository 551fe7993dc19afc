"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

Two documents share an edge if their signatures match in at least one band and their exact weighted
Jaccard similarity meets the threshold. Clusters are the connected components of that graph.

Candidate pairs within an LSH bucket are never enumerated. Each member is first compared with the
bucket's centre (its most typical document), which connects most of a near-duplicate group of any
size. Only members still outside the bucket's largest cluster are then compared with the rest, in
tiles of bounded size. The result is the same as an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerflow.llm.common.columns import unpack_row, pack_row
from ledgerflow.llm.common.texts import select_text_bytes
from ledgerflow.llm.dedup.shingle_weights import (
    compute_signatures,
    compute_corpus_stats,
)
from ledgerflow.llm.dedup.weighted_minhash import (
    BandedSampler,
    WeightedSet,
    pairwise_weighted_jaccard,
    weighted_jaccard,
)
from ledgerflow.scaling.graphs import connected_components
from ledgerflow.scaling.hot_keys import find_hot_keys
from ledgerflow.scaling.joins import broadcast_if_small, lookup_join
from ledgerflow.scaling.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
EDGES_SCHEMA = "a long, b long"
# Target feature count and approximate document limit for each side of a comparison tile.
TILE_FEATURES = 1 << 18
TILE_DOCUMENTS = 128


def cluster_near_duplicates(
    docs_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    sampler: BandedSampler | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    ``class_id`` is the smallest id in the cluster, and that document is kept. Texts with identical
    word sequences always share a cluster. Texts shorter than a shingle can only match this way, so
    all null, empty and blank texts form one cluster. Rows with a null id are kept and not clustered.
    Rows sharing an id are treated as duplicates of one document. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    texts_df = select_text_bytes(docs_df)
    has_id = col("doc_id").isNotNull()
    stats = compute_corpus_stats(texts_df.filter(has_id), shingle_words)
    signatures_df = materialize(
        compute_signatures(stats, threshold, sampler or BandedSampler()), "signed"
    ).rows
    members_df = _bucket_members(signatures_df)

    components_df = connected_components(
        _find_edges_to_centres(members_df, signatures_df, threshold)
    )
    clusters_df = _relabel_clusters(
        signatures_df.withColumn("class", col("doc_id")), components_df
    )
    merges_df = connected_components(
        _find_cross_cluster_edges(members_df, clusters_df, threshold)
    )
    clusters_df = _relabel_clusters(clusters_df.select("doc_id", "class"), merges_df)

    null_id_df = texts_df.filter(~has_id).select("doc_id", "doc_id", lit(1), lit(True))
    return _propagate_to_exact_duplicates(stats.documents, clusters_df).union(
        null_id_df
    )


def drop_near_duplicates(
    docs_df: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, preserving all columns."""
    clusters_df = cluster_near_duplicates(docs_df, threshold)
    duplicates = materialize(
        clusters_df.filter(~col("kept")).select("doc_id"), "dropped"
    )
    duplicates_df = broadcast_if_small(duplicates.rows, duplicates.count)
    return unpack_row(
        docs_df.select(pack_row(), "doc_id").join(duplicates_df, "doc_id", "left_anti")
    )


def _bucket_members(signatures_df: DataFrame) -> DataFrame:
    """Return ``band``, ``doc_id`` and ``centre`` for each LSH bucket member except the centre."""
    bands_df = signatures_df.select("doc_id", "rarity", explode("bands").alias("band"))
    centre = F.min(struct("rarity", "doc_id"))["doc_id"].alias("centre")
    centres_df = (
        bands_df.groupBy("band")
        .agg(centre, count("*").alias("size"))
        .filter("size > 1")
    )
    members_df = lookup_join(
        bands_df, centres_df, ["band"], "inner", salt_by=["doc_id"]
    )
    non_centres_df = members_df.filter(col("doc_id") != col("centre")).select(
        "band", "doc_id", "centre"
    )
    return materialize(non_centres_df, "members").rows


def _find_edges_to_centres(
    members_df: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighted_sets = (
                _unpack_weighted_sets(batch["weighted"]),
                _unpack_weighted_sets(batch["central"]),
            )
            is_similar = np.array(
                [weighted_jaccard(*pair) >= threshold for pair in zip(*weighted_sets)],
                bool,
            )
            yield batch.select(["doc_id", "centre"]).filter(is_similar).rename_columns(
                ["a", "b"]
            )

    pairs_df = members_df.select("doc_id", "centre").distinct()
    weighted_sets_df = signatures_df.select("doc_id", "weighted")
    hot_keys = find_hot_keys(members_df, ["centre"])
    candidates_df = lookup_join(
        pairs_df.join(weighted_sets_df, "doc_id"),
        weighted_sets_df.toDF("centre", "central"),
        ["centre"],
        "inner",
        hot=hot_keys,
        salt_by=["doc_id"],
    )
    return candidates_df.mapInArrow(filter_similar_pairs, EDGES_SCHEMA)


def _find_cross_cluster_edges(
    members_df: DataFrame, clusters_df: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between clusters that have similar members in the same LSH bucket."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        row_docs = tile.filter(tile["is_row"])
        column_docs = tile.filter(tile["is_column"])
        labels = np.concatenate(
            [row_docs["class"].to_numpy(), column_docs["class"].to_numpy()]
        )
        weighted_sets = (
            list(_unpack_weighted_sets(side["weighted"]))
            for side in (row_docs, column_docs)
        )
        edges = []
        for i, similarities in enumerate(
            pairwise_weighted_jaccard(*weighted_sets) if len(column_docs) else ()
        ):
            for label in set(labels[len(row_docs) :][similarities >= threshold]) - {
                labels[i]
            }:
                edges.append((labels[i], label))
                labels[labels == label] = labels[i]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    other_block = col("other")
    return (
        _split_mixed_buckets(
            members_df, clusters_df.select("doc_id", "class", "features")
        )
        .join(clusters_df.select("doc_id", "weighted"), "doc_id")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .select(
            struct(
                "band", least("block", other_block), greatest("block", other_block)
            ).alias("tile"),
            (col("block") <= other_block).alias("is_row"),
            (col("block") >= other_block).alias("is_column"),
            "class",
            "weighted",
        )
        .groupBy("tile")
        .applyInArrow(find_tile_edges, EDGES_SCHEMA)
    )


def _split_mixed_buckets(members_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Assign a ``block`` to each member of a bucket that spans multiple clusters.

    Each member is compared with the first ``partners`` blocks. Members outside the bucket's largest
    cluster occupy the first blocks and are compared with all blocks. Members of the largest cluster
    do not need to be compared with each other.
    """
    cost = greatest("features", lit(TILE_FEATURES // TILE_DOCUMENTS))
    labeled_df = members_df.join(clusters_df, "doc_id").select(
        "band", "doc_id", "class", cost.alias("load")
    )
    labeled_df = materialize(labeled_df, "classed").rows
    mixed_buckets = (
        labeled_df.groupBy("band", "class")
        .agg(F.sum("load").alias("load"), bit_xor(xxhash64("doc_id")).alias("roll"))
        .groupBy("band")
        .agg(
            F.max(struct("load", "class"))["class"].alias("main"),
            ceil(F.max("load") / TILE_FEATURES).alias("main_blocks"),
            ceil((F.sum("load") - F.max("load")) / TILE_FEATURES).alias("stray_blocks"),
            bit_xor("roll").alias("roll"),
        )
        .filter("stray_blocks > 0")
        # Deduplicate by membership hash: buckets from different bands often have identical members.
        .dropDuplicates(["roll", "main"])
    )
    mixed_buckets = materialize(mixed_buckets, "mixed-buckets")
    is_minority = col("class") != col("main")
    minority_blocks = col("stray_blocks")
    doc_hash = F.hash("doc_id")
    block = when(is_minority, pmod(doc_hash, minority_blocks)).otherwise(
        minority_blocks + pmod(doc_hash, "main_blocks")
    )
    blocks_to_compare = minority_blocks + when(
        is_minority, col("main_blocks")
    ).otherwise(0)
    return lookup_join(
        labeled_df,
        mixed_buckets.rows,
        ["band"],
        "inner",
        dimension_rows=mixed_buckets.count,
        salt_by=["doc_id"],
    ).select(
        "band",
        "doc_id",
        "class",
        block.alias("block"),
        blocks_to_compare.alias("partners"),
    )


def _relabel_clusters(clusters_df: DataFrame, components_df: DataFrame) -> DataFrame:
    label_map_df = components_df.toDF("class", "merged")
    joined_df = lookup_join(
        clusters_df,
        label_map_df,
        ["class"],
        dimension_rows=label_map_df.count(),
        salt_by=["doc_id"],
    )
    return joined_df.withColumn("class", coalesce("merged", "class")).drop("merged")


def _propagate_to_exact_duplicates(
    docs_df: DataFrame, clusters_df: DataFrame
) -> DataFrame:
    """Propagate the cluster of each distinct text's lowest-id document to all rows with that text."""
    distinct_texts = (
        docs_df.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"))
        .join(clusters_df, "doc_id", "left")
        .filter("rows > 1 OR class IS NOT NULL")
        .withColumn("class", coalesce("class", "doc_id"))
    )
    distinct_texts = materialize(distinct_texts, "distinct-texts")
    cluster_stats_df = distinct_texts.rows.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.sum("rows").alias("class_size")
    )
    join_options = {"dimension_rows": distinct_texts.count, "salt_by": ["doc_id"]}
    digest_clusters_df = lookup_join(
        distinct_texts.rows, cluster_stats_df, ["class"], **join_options
    ).drop("doc_id")
    cluster_id = coalesce("class_id", "doc_id")
    return lookup_join(docs_df, digest_clusters_df, ["digest"], **join_options).select(
        "doc_id",
        cluster_id.alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (cluster_id == col("doc_id")).alias("kept"),
    )


def _unpack_weighted_sets(column: pa.Array) -> Iterator[WeightedSet]:
    return map(WeightedSet.unpacked, column.to_pylist())
