"""Exact substring deduplication, using a suffix sort truncated at the minimum match length.

Suffixes are sorted on their first ``window`` bytes with a most-significant-digit radix sort. Those that still share a
group after the last pass are exactly the duplicate windows.

The first pass partitions the suffixes across the cluster. Partitioning on leading bytes would shuffle a full window for
every suffix, so the bucket key is instead the minimum hash of the window's fixed-length substrings (its minimizer).
Equal windows have the same key, and adjacent suffixes usually do too, so they are shuffled together as a *run*. Buckets
with a single non-periodic run are pruned before any text is shuffled. Oversized buckets are split using progressively
longer substrings, up to the whole window. Hashes are only used for bucketing: equality is always checked on bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from martshift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    map_rows,
    row_key,
    stored,
    unnest_documents,
    join_findings,
)
from martshift.llm.texts import (
    Ragged,
    chain,
    sliding_uint64,
    mix64,
    run_starts,
    slices,
    utf8,
)
from martshift.operators.joins import lookup, union_by_name, aggregate_by_key
from martshift.sources.workspace import Workspace

_DIGIT_BYTES = 8
# Number of suffixes hashed or sorted per batch, chosen so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15
_SORT_BYTES = 1 << 18

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, stop long"
_BUCKETED_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, bucket long, periodic boolean"


class _Run(NamedTuple):
    """Windows starting at consecutive byte offsets of a document, with the bytes they cover."""

    doc: int
    variant: int
    start: int
    stop: int
    bucket: int | None = None
    periodic: bool | None = None
    content: bytes | None = None


def remove_repeats(
    docs: DataFrame, window: int = 400, max_bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Returns ``docs`` with two columns added or replaced: ``removed``, the maximal removed byte ranges as
    ``(start, stop)``, and ``kept``, the remaining bytes. ``kept`` is binary because a range may end mid-character.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as matches, and
    ids may be null. ``max_bucket_bytes`` limits how much data is sorted together and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(*row_key(), col("text").cast("binary"))
        spans = _find_repeated_spans(texts, window, max_bucket_bytes, workspace)
        merged = map_rows(
            spans.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, "start"),
            _merge,
            _SPAN_SCHEMA,
        )
        removed = sort_array(collect_list(struct("start", "stop")))
        spans_by_doc = stored(
            aggregate_by_key(merged, ROW_KEY, {"removed": removed}), "repeats"
        )
    text_bytes = coalesce(col("row.text").cast("binary"), lit(b""))
    kept_bytes = arrow_udf(_remove_spans, "binary")(
        when(col("removed").isNotNull(), text_bytes), "removed"
    )
    return unnest_documents(
        join_findings(docs, spans_by_doc),
        removed=coalesce("removed", array()),
        kept=coalesce(kept_bytes, text_bytes),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, max_bucket_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover exactly the duplicate windows."""
    initial_length, *rebucket_lengths = sorted(
        {max(1, window // 3), window - window // 8, window - window // 64, window}
    )
    bucketed = workspace.keep(
        texts.mapInArrow(
            partial(_assign_buckets, window, initial_length), _BUCKETED_SPAN_SCHEMA
        ),
        "runs",
    )
    runs_agg = collect_list(struct("start", "stop", "bucket", "periodic", "load"))
    candidate_docs = lookup(
        texts,
        aggregate_by_key(_filter_candidate_runs(bucketed), ROW_KEY, {"runs": runs_agg}),
        ROW_KEY,
        "inner",
    )
    runs = workspace.keep(
        map_rows(
            candidate_docs,
            _extract_run_bytes,
            f"{_BUCKETED_SPAN_SCHEMA}, content binary, load long",
        ),
        "runs",
    )

    duplicate_spans, sortable_runs = [], []
    is_oversized = col("load") > max_bucket_bytes
    for length in rebucket_lengths:
        oversized_runs = runs.where(is_oversized).select(*_Run._fields)
        if oversized_runs.isEmpty():
            break
        sortable_runs.append(runs.where(~is_oversized))
        rebucketed = map_rows(
            oversized_runs,
            partial(_rebucket_runs, window, length),
            f"{_BUCKETED_SPAN_SCHEMA}, content binary",
        )
        rebucketed = workspace.keep(rebucketed, "runs")
        duplicate_spans.append(
            rebucketed.where("bucket IS NULL").select(*ROW_KEY, "start", "stop")
        )
        runs = workspace.keep(
            _filter_candidate_runs(rebucketed.where("bucket IS NOT NULL")), "runs"
        )
    buckets = (
        union_by_name(runs, *sortable_runs)
        .select(*_Run._fields)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return union_by_name(
        map_rows(buckets, partial(_sort_buckets, window), _SPAN_SCHEMA),
        *duplicate_spans,
    )


def _filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep the runs whose bucket may contain duplicate windows, adding the bucket's size in bytes as ``load``."""
    aggregations = {
        "load": F.sum(col("stop") - col("start")),
        "shared": expr("count(*) > 1 OR bool_or(periodic)"),
    }
    return lookup(
        runs,
        aggregate_by_key(runs, ["bucket"], aggregations).where("shared").drop("shared"),
        "bucket",
        "inner",
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = _DIGIT_BYTES if length >= _DIGIT_BYTES else 1
    digits = (
        sliding_uint64(data.tobytes())[: len(data) - width + 1] if width > 1 else data
    )
    return _reduce_sliding_windows(
        mix64(digits.astype(np.uint64)), width, length, chain
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, length: int, combine: np.ufunc
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` items to ``length`` items by repeated doubling."""
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_into_runs(
    texts: Ragged, window: int, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield columnar batches of runs: text index, start, stop, bucket, and whether the minimizer recurs in the run.

    If it does not recur, it is at a different offset in each window, so all of the run's windows are distinct.
    """
    split_points = np.sort(np.concatenate([texts.offsets, texts.offsets - window + 1]))
    for base in range(0, len(texts.values) - window + 1, _STRIDE):
        hashes = _substring_hashes(
            texts.values[base : base + _STRIDE + window - 1], length
        )
        min_hashes = _reduce_sliding_windows(hashes, 1, window - length + 1, np.minimum)
        is_start = run_starts(min_hashes)
        is_start[
            split_points[
                slice(*np.searchsorted(split_points, [base, base + len(min_hashes)]))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        bounds = np.append(starts, len(min_hashes))
        recurrences = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_start[1:]
        )
        periodic = np.diff(np.searchsorted(recurrences, bounds)) > 0
        text_indices = texts.owner_of(base + starts)
        text_offsets = texts.offsets[text_indices]
        stops = base + bounds[1:] + window - 1
        in_bounds = stops <= texts.offsets[text_indices + 1]
        columns = (
            text_indices,
            base + starts - text_offsets,
            stops - text_offsets,
            min_hashes[starts].view(np.int64),
            periodic,
        )
        yield tuple(column[in_bounds] for column in columns)


def _assign_buckets(
    window: int, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"]):
            if run_batches := list(
                _split_into_runs(utf8(batch["text"][rows]), window, length)
            ):
                text_indices, *columns = map(np.concatenate, zip(*run_batches))
                keys = [batch[name][rows].take(text_indices) for name in ROW_KEY]
                yield pa.record_batch([*keys, *columns], names=_Run._fields[:-1])


def _extract_run_bytes(holders: Iterator[tuple]) -> Iterator[tuple]:
    for doc, variant, text, runs in holders:
        for start, stop, bucket, periodic, bucket_bytes in map(dict.values, runs):
            yield doc, variant, start, stop, bucket, periodic, text[
                start:stop
            ], bucket_bytes


def _deduplicate_runs(runs: Iterable[_Run]) -> tuple[list[_Run], list[tuple]]:
    """Return the runs deduplicated by content, and the merged spans of all runs whose content is not unique."""
    runs_by_content, duplicate_spans = {}, set()
    for run in runs:
        if (first := runs_by_content.setdefault(run.content, run)) is not run:
            duplicate_spans.update((first[:4], run[:4]))
    return list(runs_by_content.values()), list(_merge(sorted(duplicate_spans)))


def _batch_run_groups(groups: Iterable[list[_Run]]) -> Iterator[list[_Run]]:
    """Combine groups of runs into batches of about ``_SORT_BYTES``, without splitting a group."""
    batch, batch_bytes = [], 0
    for group in groups:
        batch += group
        batch_bytes += sum(len(run.content) for run in group)
        if batch_bytes >= _SORT_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _rebucket_runs(window: int, length: int, rows: Iterator[tuple]) -> Iterator[_Run]:
    """Split runs into shorter ones with finer buckets. Duplicates found here are emitted with a null bucket."""

    def split_runs(runs: list[_Run]) -> Iterator[_Run]:
        for columns in _split_into_runs(
            utf8(pa.array([run.content for run in runs])), window, length
        ):
            for run_index, start, stop, bucket, periodic in zip(
                *(column.tolist() for column in columns)
            ):
                doc, variant, offset, *_, content = runs[run_index]
                yield _Run(
                    doc,
                    variant,
                    offset + start,
                    offset + stop,
                    bucket,
                    periodic,
                    content[start:stop],
                )

    for batch in _batch_run_groups([_Run(*row)] for row in rows):
        runs, duplicate_run_spans = _deduplicate_runs(batch)
        subruns, duplicate_subrun_spans = _deduplicate_runs(split_runs(runs))
        yield from subruns
        yield from (
            _Run(*span) for span in duplicate_run_spans + duplicate_subrun_spans
        )


def _sort_buckets(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sort each bucket's suffixes and yield the spans of duplicate windows. ``rows`` must be grouped by bucket."""
    buckets = (
        [_Run(*row) for row in bucket]
        for _, bucket in groupby(rows, itemgetter(_Run._fields.index("bucket")))
    )
    for batch in _batch_run_groups(buckets):
        runs, duplicate_spans = _deduplicate_runs(batch)
        yield from duplicate_spans
        contents = utf8(pa.array([run.content for run in runs]))
        is_bucket_start = run_starts(np.array([run.bucket for run in runs]))
        can_skip = _singleton_mask(is_bucket_start) & ~np.array(
            [run.periodic for run in runs]
        )
        counts = np.where(can_skip, 0, contents.lengths - window + 1)
        suffixes = np.arange(counts.sum()) + np.repeat(
            contents.offsets[:-1] - (counts.cumsum() - counts), counts
        )
        group_ids = np.repeat(is_bucket_start.cumsum(), counts)
        duplicates = np.sort(
            radix_sort(contents.values.tobytes(), suffixes, group_ids, window)
        )
        is_span_start = run_starts(
            duplicates - np.arange(len(duplicates))
        ) | run_starts(contents.owner_of(duplicates))
        first_offsets = duplicates[is_span_start]
        last_offsets = duplicates[np.roll(is_span_start, -1)]
        for run_index, first, last in zip(
            contents.owner_of(first_offsets), first_offsets, last_offsets
        ):
            run = runs[run_index]
            shift = run.start - contents.offsets[run_index]
            yield run.doc, run.variant, first + shift, last + window + shift


def radix_sort(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another in the same bucket, in sorted order.

    Each pass sorts only the groups whose members differ in the next digit, then drops singleton groups.
    """
    digit_at = sliding_uint64(data, ">").astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = run_starts(buckets)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[suffixes + offset] >> 8 * max(
            0, offset + _DIGIT_BYTES - depth
        )
        group_ids = is_group_start.cumsum()
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[group_ids[run_starts(digits) & ~is_group_start]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        order = indices[np.lexsort((digits[indices], group_ids[indices]))]
        suffixes[indices], digits[indices] = suffixes[order], digits[order]
        is_group_start |= run_starts(digits)
        has_match = ~_singleton_mask(is_group_start)
        suffixes = suffixes[has_match]
        is_group_start = is_group_start[has_match]
    return suffixes


def _singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element groups, given a mask of each group's first element."""
    return is_group_start & np.roll(is_group_start, -1)


def _merge(spans: Iterable[tuple]) -> Iterator[tuple]:
    """Merge overlapping or adjacent spans. The input must be sorted by row key and start."""
    for key, doc_spans in groupby(spans, itemgetter(0, 1)):
        *_, start, stop = next(doc_spans)
        for *_, next_start, next_stop in doc_spans:
            if next_start > stop:
                yield *key, start, stop
                start = next_start
            stop = max(stop, next_stop)
        yield *key, start, stop


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    cleaned_texts = [
        spans and remove_from_text(text.as_py(), spans)
        for text, spans in zip(texts, removed.to_pylist())
    ]
    return pa.array(cleaned_texts, pa.binary())
