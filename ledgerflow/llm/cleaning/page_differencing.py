"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages.

Pages with similar URLs on the same host share a template. Pages are therefore sorted by host and
path, each is aligned line by line with its neighbours, and the common lines are removed.

The sorted pages are range-partitioned into blocks, possibly splitting a large host, and the few
pages at each boundary are replicated to the adjacent block (flagged ``lent``). Each page's lines
are shuffled once, a task holds only a few pages in memory at a time, and the result does not depend
on the boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, groupby, islice, repeat, starmap
from operator import attrgetter
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.cleaning.html_lines import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    extract_page_lines,
)
from ledgerflow.llm.cleaning.line_alignment import find_lcs_indices
from ledgerflow.llm.common.columns import get_shuffle_partitions
from ledgerflow.scaling.ranking import top_n

# Number of pages compared on each side of a page, and of nearest neighbours in the majority vote.
NUM_NEIGHBOURS = 4
# A neighbour containing this fraction of a page's text is another version of it and does not vote.
VERSION_OVERLAP_THRESHOLDS = {ARTICLE: 0.5, UNMARKED: 0.9}
# Host and path are truncated to this length in the sort key, to limit the size of the boundaries.
SORT_KEY_CHARS = 512
ROWS_PER_BATCH = 256

HOST_AND_PATH_PATTERN = (
    r"^(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#]*)([^#]*)"
)
LINES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "key": pa.string(),
        "lent": pa.bool_(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "lines": pa.string(),
        "roles": pa.binary(),
    }
)
TEXTS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages_df: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each input row.

    A line is removed if most of the page's nearest neighbours contain it in the same order.
    Differencing misses boilerplate that varies between pages, such as ads and comments, and may
    remove a paragraph shared by two articles. With ``use_markup`` enabled, lines that the markup
    places outside the article are also removed, and article body text is removed only if all eight
    neighbours contain it. Text blocks are separated by a blank line.

    A null or empty page produces empty text. A page with no URL, or the only page on its host, is
    cleaned using markup alone. Duplicate rows and other versions of the same article never cause
    text to be removed. URL ties are broken by ``page_id``, which may be null. Other columns are
    ignored.
    """
    keyed_df = pages_df.select(
        _sort_key().alias("key"),
        col("page_id").cast("long"),
        _to_valid_utf8("url").alias("url"),
        coalesce(_to_valid_utf8("html"), lit("")).alias("html"),
    )
    num_partitions = get_shuffle_partitions(pages_df.sparkSession)
    broadcast_boundaries = pages_df.sparkSession.sparkContext.broadcast(
        _compute_block_boundaries(keyed_df.select("key"), num_partitions)
    )

    def parse_pages(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            lines, roles = extract_page_lines(row.pop("html"))
            roles = roles if use_markup else bytes([UNMARKED] * len(lines))
            row |= {"lines": "\n".join(lines), "roles": roles}
            for block, is_replica in _assign_blocks(
                row["key"], broadcast_boundaries.value
            ):
                yield row | {"block": block, "lent": is_replica}

    def clean_pages(rows: Iterable[dict]) -> Iterator[dict]:
        for (_, host), host_pages in groupby(
            map(_Page.of, rows), attrgetter("block", "host")
        ):
            for page, neighbours in _with_neighbours(host_pages):
                if not page.lent:
                    text = _remove_boilerplate(page, neighbours if host else [])
                    yield {"page_id": page.page_id, "url": page.url, "text": text}

    sorted_df = (
        _map_rows(keyed_df, parse_pages, LINES_SCHEMA)
        .repartitionById(num_partitions, "block")
        .sortWithinPartitions("block", "key", "lines")
    )
    return _map_rows(sorted_df, clean_pages, TEXTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )


class _BlockBoundary(NamedTuple):
    """A block starts at ``first``. Keys from ``lowest`` to ``highest`` go to both adjacent blocks."""

    lowest: str
    first: str
    highest: str


@dataclass(slots=True)
class _Page:
    block: int
    lent: bool
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[str]
    roles: bytes

    @staticmethod
    def of(row: dict) -> _Page:
        host, _, path = row.pop("key").rpartition(" ")[0].partition(" ")
        lines = row.pop("lines")
        return _Page(
            host=host, path=path, lines=lines.split("\n") if lines else [], **row
        )


def _to_valid_utf8(column_name: str) -> Column:
    return make_valid_utf8(col(column_name).cast("string"))


def _sort_key() -> Column:
    """Build a key from host, path with query, and id. The id lets one URL's pages span blocks."""
    url = regexp_replace(coalesce(_to_valid_utf8("url"), lit("")), r"[\x00-\x20]", "")
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    parts = (substring(part, 1, SORT_KEY_CHARS) for part in (lower(host), path))
    return concat_ws(" ", *parts, coalesce(col("page_id").cast("string"), lit("")))


def _compute_block_boundaries(
    keys_df: DataFrame, num_partitions: int
) -> list[_BlockBoundary]:
    """Return at most one boundary per partition, each centred in a run of consecutive keys."""
    partitioned_df = keys_df.repartitionByRange(num_partitions, "key").distinct()
    partitioned_df = partitioned_df.withColumn("range", spark_partition_id())
    boundary_keys_df = (
        top_n(partitioned_df, ["range"], [col("key")], 2 * NUM_NEIGHBOURS)
        .where("range > 0")
        .groupBy("range")
        .agg(sort_array(collect_list("key")).alias("run"))
        .where(size("run") == 2 * NUM_NEIGHBOURS)
    )
    return sorted(
        _BlockBoundary(keys[0], keys[NUM_NEIGHBOURS], keys[-1])
        for _, keys in boundary_keys_df.collect()
    )


def _assign_blocks(
    key: str, boundaries: Sequence[_BlockBoundary]
) -> Iterator[tuple[int, bool]]:
    """Yield ``(block, is_replica)`` for the page's primary block and any it is replicated to."""
    block = bisect_right(boundaries, key, key=lambda boundary: boundary.first)
    yield block, False
    if block > 0 and key <= boundaries[block - 1].highest:
        yield block - 1, True
    if block < len(boundaries) and key >= boundaries[block].lowest:
        yield block + 1, True


def _with_neighbours(pages: Iterable[_Page]) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each page with its neighbours, ordered by longest common path prefix first."""
    window = deque(repeat(None, 2 * NUM_NEIGHBOURS + 1), 2 * NUM_NEIGHBOURS + 1)
    indices_by_distance = sorted(
        range(len(window)), key=lambda index: abs(index - NUM_NEIGHBOURS)
    )
    for next_page in chain(pages, repeat(None, NUM_NEIGHBOURS)):
        window.append(next_page)
        if window[NUM_NEIGHBOURS]:
            page, *neighbours = filter(
                None, (window[index] for index in indices_by_distance)
            )
            yield page, _sort_by_path_similarity(page, neighbours)


def _sort_by_path_similarity(page: _Page, neighbours: list[_Page]) -> list[_Page]:
    return sorted(
        neighbours, key=lambda other: -len(commonprefix([page.path, other.path]))
    )


def _remove_boilerplate(page: _Page, neighbours: Sequence[_Page]) -> str:
    reference_pages = (
        other
        for other in neighbours
        if other.lines and not _is_page_version(page, other)
    )
    alignments = [
        find_lcs_indices(page.lines, other.lines) for other in reference_pages
    ]
    nearest_alignments = alignments[:NUM_NEIGHBOURS]
    nearest_votes = Counter(chain(*nearest_alignments))
    all_votes = Counter(chain(*alignments))

    def should_keep_line(index: int, role: int) -> bool:
        if role == ARTICLE:
            return all_votes[index] < 2 * NUM_NEIGHBOURS
        return role == UNMARKED and 2 * nearest_votes[index] <= len(nearest_alignments)

    return "\n\n".join(
        compress(page.lines, starmap(should_keep_line, enumerate(page.roles)))
    )


def _is_page_version(page: _Page, other: _Page) -> bool:
    other_lines = set(other.lines)
    content_lines = [
        line for line, role in zip(page.lines, page.roles) if role != FURNITURE
    ]
    shared_chars = sum(len(line) for line in content_lines if line in other_lines)
    threshold = VERSION_OVERLAP_THRESHOLDS[
        ARTICLE if ARTICLE in page.roles else UNMARKED
    ]
    return page.path == other.path or shared_chars >= threshold * sum(
        map(len, content_lines)
    )


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in Arrow batches of ``ROWS_PER_BATCH``."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        while output_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))
