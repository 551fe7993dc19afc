"""Replace personal data (PII) with surrogates, using only built-in Spark functions.

Placeholders such as ``[EMAIL]`` would teach a model to generate placeholders. A surrogate resembles
the original value and preserves the text's meaning: entities map one-to-one to surrogates across
the corpus. Only documents that may contain PII are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerflow.functions.logic import first_matching_label, record
from ledgerflow.llm.cleaning.pii_kinds import (
    WORD_END,
    FORMATTED_KINDS,
    GIVEN_NAME_KIND,
    PII_KINDS,
    PERSON_PATTERN,
    PERSON_CUE_PATTERN,
    WORD_START,
    KeyedRandom,
    PiiKind,
)
from ledgerflow.llm.common.columns import ROW_COLUMN, unpack_row, pack_row
from ledgerflow.llm.common.texts import text_or_empty
from ledgerflow.scaling.joins import broadcast_if_small, lookup_join
from ledgerflow.scaling.scratch import materialize

MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Detects email and IPv4 addresses, phone, card, IBAN and social security numbers, secrets in
    assignments, and Latin or Cyrillic names that follow a title or start with a common given name.
    Once a name is detected in a text, each part of it is replaced throughout that text.

    Surrogates are generated from ``secret`` and cannot be traced back without it. They preserve the
    kind, format, script and, where the name indicates it, gender. No surrogate equals a real value
    in the corpus, except that given names are swapped with one another.

    Null, empty and PII-free texts are unchanged. Rows are processed by text alone, so duplicate
    rows and null ids need no special handling. All rows and other columns are preserved, except
    that an existing ``n_replaced`` column is overwritten.
    """
    text = text_or_empty()
    may_contain_pii = text.rlike(r"[\d@]") | (
        text.rlike(PERSON_CUE_PATTERN) & text.rlike(PERSON_PATTERN)
    )
    row_id = monotonically_increasing_id().alias("number")
    indexed_df = docs.filter(may_contain_pii).select(
        pack_row(), row_id, _build_pii_pattern(text).alias("pattern")
    )
    # Materialize so that the row ids stay stable across task retries.
    candidates_df = materialize(indexed_df, "suspects").rows
    original_text = col(f"{ROW_COLUMN}.text").cast("string")

    mentions_df = materialize(
        _extract_mentions(candidates_df, original_text), "mentions"
    ).rows
    surrogates_df = assign_surrogates(
        mentions_df.select("kind", "value").distinct(), secret
    )
    formatted_surrogate = _dispatch_by_kind(
        lambda kind: kind.write(col("mention"), col("surrogate"))
    )
    replacements_df = (
        lookup_join(
            mentions_df,
            surrogates_df,
            ["kind", "value"],
            "inner",
            salt_by=["number", "place"],
        )
        .groupBy("number")
        .agg(
            collect_list(record(place=col("place"), text=formatted_surrogate)).alias(
                "found"
            )
        )
    )
    non_pii_segments = split(original_text, col("pattern"))
    output_segments = zip_with(
        non_pii_segments, sort_array("found")["text"], lambda a, b: concat_ws("", a, b)
    )
    pseudonymized_df = unpack_row(
        candidates_df.join(replacements_df, "number", "left"),
        text=coalesce(array_join(output_segments, ""), original_text),
        n_replaced=zeroifnull(array_size("found")),
    )
    unchanged_df = docs.filter(~may_contain_pii).select(pack_row())
    return unpack_row(unchanged_df, text=original_text, n_replaced=lit(0)).union(
        pseudonymized_df
    )


def assign_surrogates(entities_df: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value`` pair.

    Each attempt generates one candidate per pending entity. On a collision, the entity with the
    smallest value keeps the candidate and the rest retry. An entity also retries if its candidate
    is already assigned or equals a real value (other than a given name).
    """
    key = hashlib.sha256(f"surrogates/{secret}".encode()).hexdigest()
    materialized_entities = materialize(entities_df, "entities")
    pending_df = materialized_entities.rows
    pending_count = materialized_entities.count
    real_values_df = pending_df.filter(col("kind") != GIVEN_NAME_KIND.name).toDF(
        "kind", "surrogate"
    )
    assigned_df = pending_df.withColumn("surrogate", col("value")).filter(lit(False))
    is_first_for_surrogate = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
    )

    for attempt in range(MAX_ATTEMPTS):
        candidates_df = pending_df.withColumn(
            "surrogate", _generate_surrogate(KeyedRandom(key, attempt))
        )
        surrogate_hash = xxhash64("kind", "surrogate").alias("hash")
        reserved_df = real_values_df.union(
            assigned_df.select("kind", "surrogate")
        ).select("*", surrogate_hash)
        candidate_hashes_df = broadcast_if_small(
            candidates_df.select(surrogate_hash), pending_count
        )
        collisions_df = reserved_df.join(candidate_hashes_df, "hash", "left_semi")
        ranked_df = (
            candidates_df.unionByName(
                collisions_df.drop("hash"), allowMissingColumns=True
            )
            .withColumn("won", is_first_for_surrogate)
            .filter(col("value").isNotNull())
        )
        attempt_result = materialize(ranked_df, "claims", lost=count_if(~col("won")))
        assigned_df = assigned_df.unionByName(
            attempt_result.rows.filter("won").drop("won")
        )
        pending_df = attempt_result.rows.filter(~col("won")).select("kind", "value")
        pending_count = attempt_result.metrics["lost"]
        if not pending_count:
            return assigned_df
    raise RuntimeError(
        f"{pending_count} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def _build_pii_pattern(text: Column) -> Column:
    """Build a per-row regex matching all formatted PII kinds and the names detected in ``text``."""
    detected_names = array_join(regexp_extract_all(text, lit(PERSON_PATTERN), 1), " ")
    name_parts = array_distinct(regexp_extract_all(detected_names, lit("[^ ]+"), 0))
    # Sort descending so that a compound name matches before its prefix.
    name_alternatives = array_join(sort_array(name_parts, asc=False), "|")
    formatted_pattern = "|".join(
        kind.context + kind.pattern for kind in FORMATTED_KINDS
    )
    name_pattern = concat(
        lit(r"|(?=\p{Lu})(?:"), nullif(name_alternatives, lit("")), lit(")")
    )
    return concat_ws(
        "",
        lit(f"{WORD_START}(?:{formatted_pattern}"),
        name_pattern,
        lit(f"){WORD_END}"),
    )


def _extract_mentions(candidates_df: DataFrame, text: Column) -> DataFrame:
    mention = col("mention")
    exploded_matches = posexplode(regexp_extract_all(text, col("pattern"), 0)).alias(
        "place", "mention"
    )
    kind_conditions = {
        kind.name: mention.rlike(f"^(?:{kind.pattern})$") for kind in PII_KINDS
    }
    return (
        candidates_df.select("number", exploded_matches)
        .withColumn("kind", first_matching_label(kind_conditions))
        .withColumn("value", _dispatch_by_kind(lambda kind: kind.value(mention)))
    )


def _generate_surrogate(rng: KeyedRandom) -> Column:
    return _dispatch_by_kind(lambda kind: kind.invent(col("value"), rng))


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in PII_KINDS)
    )
