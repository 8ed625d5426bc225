"""Index of all captures in a set of web archives, sorted by URL key and timestamp.

The index is built with an external merge sort. Each task sorts its captures into runs of index lines and splits them
into pages at fixed key boundaries. One task per key range then merges that range's pages with a loser tree. Pages
arrive in exactly the order the merge consumes them (forecasting; Knuth, volume 3, section 5.4.6), so only one page per
run is held in memory. Ranges are equally sized and a URL may span several, so it can have any number of captures.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
)

from shortlens.llm import urls
from shortlens.llm.blocks import Columns, map_batches
from shortlens.llm.kernels.arrays import to_list_array, places, run_offsets
from shortlens.operators.ordering import SLICE_COLUMN, Slices
from shortlens.scratch import materialize

_DETAIL_COLUMNS = (
    "record_id archive offset length record_type page_id url captured_at payload_digest refers_to_record stored_bytes"
).split()

_LINES_PER_BATCH = 8192


def build_capture_index(records: DataFrame, page_lines: int = 256) -> DataFrame:
    """Sort the rows of :func:`shortlens.llm.warc.read_archives`, excluding payloads, and materialize them in order.

    Adds ``url_key``, a digits-only ``timestamp`` and ``position``, a global, gapless, 1-based row number, so a URL's
    captures occupy a contiguous range of positions. Timestamp ties are broken by record id, and records without a URL
    share the key ``)/``.
    """
    details_df = records.select(*_DETAIL_COLUMNS)
    url_key = regexp_replace(urls.surt_key(col("url")), r"[\x00-\x20]", "%20")
    timestamp = regexp_replace(coalesce("captured_at", lit("")), r"\D", "")
    line = concat_ws(" ", url_key, timestamp, to_json(struct("*")))
    lines_df = materialize(details_df.select(line.alias("line")), "index-lines")
    ranges = Slices.of(lines_df, ["line"])
    start_positions = list(itertools.accumulate(ranges.sizes, initial=1))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            run = batch.sort_by("line")
            index_in_slice = places(run_offsets(run[SLICE_COLUMN].to_numpy()))
            page_offsets = run_offsets(
                run[SLICE_COLUMN].to_numpy(), index_in_slice // page_lines
            )
            prev_line_indices = pa.array(
                page_offsets[:-1] - 1, mask=index_in_slice[page_offsets[:-1]] == 0
            )
            yield run[SLICE_COLUMN].take(page_offsets[:-1]), run["line"].take(
                prev_line_indices
            ), to_list_array(run["line"], page_offsets)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages = (
            page
            for batch in batches
            for page in zip(batch["needed_after"], batch["lines"])
        )
        numbered_lines = enumerate(
            _merge_pages(pages), start_positions[TaskContext.get().partitionId()]
        )
        for chunk in itertools.batched(numbered_lines, _LINES_PER_BATCH):
            yield list(zip(*chunk))

    pages_df = map_batches(
        ranges.locate(lines_df),
        sort_runs,
        f"{SLICE_COLUMN} int, needed_after string, lines array<string>",
    )
    sorted_pages_df = pages_df.repartitionById(
        max(len(ranges.sizes), 1), SLICE_COLUMN
    ).sortWithinPartitions("needed_after")
    parts = split("line", " ", 3)
    index_df = map_batches(
        sorted_pages_df, merge_runs, "position long, line string"
    ).select(
        "position",
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        inline(array(from_json(parts[2], details_df.schema))),
    )
    return materialize(index_df, "capture-index")


def _merge_pages(pages: Iterator[tuple[pa.Scalar, pa.Scalar]]) -> Iterator[str]:
    """Merge paged runs. Expects every run's first page up front, then each page as its predecessor is exhausted."""
    first_pages, next_page = [], next(pages, None)
    while next_page and not next_page[0].is_valid:
        first_pages.append(next_page[1].as_py())
        next_page = next(pages, None)

    def iter_run(page: list[str]) -> Iterator[str]:
        nonlocal next_page
        yield from page
        while next_page and next_page[0].as_py() == page[-1]:
            page, next_page = next_page[1].as_py(), next(pages, None)
            yield from page

    return merge_by_loser_tree([iter_run(page) for page in first_pages])


def merge_by_loser_tree(sorted_runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge k sorted runs with about log2(k) comparisons per item.

    Each internal node stores the loser of its comparison. After the winner is emitted, the next item from the same run
    is compared only along the path from its leaf to the root.
    """
    num_runs = len(sorted_runs)
    heads = [next(run, None) for run in sorted_runs]

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_b] is None or (
            heads[run_a] is not None and heads[run_a] < heads[run_b]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sorted_runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
