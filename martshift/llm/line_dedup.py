"""Delete runs of lines that the corpus has had before, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every window of ``min_lines`` lines selects the least hash of its ``gram_lines``-line grams as a fingerprint, so two
equal windows are certain to select the same one. Positions are joined on their fingerprints, and each match is extended
backwards and forwards to the full length in every way possible. A longer repeat is a chain of such matches. Positions
that extend alike are compared with their earliest only, never in pairs, so boilerplate costs no more than other text.

A line can be a whole paragraph, so a run too short for a window is a fingerprint itself if it has ``min_words`` words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from martshift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    map_rows,
    row_key,
    broadcast_if_small,
    stored,
    make_text_udf,
    unnest_documents,
    join_findings,
)
from martshift.operators.joins import lookup, aggregate_by_key
from martshift.sources.workspace import Workspace

_HASH_BYTES = 8


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Delete each run of whole lines that has at least ``min_lines`` lines or ``min_words`` words and came before.

    Runs are ordered by ``doc_id`` and then by their first line. Words are separated by ASCII white space.
    Lines end at a line feed and are compared without the ASCII white space around them. Blank lines neither count nor
    interrupt a run, and are deleted with the line above them. The first occurrence of every line always stays.

    Returns ``docs`` with the remaining ``text`` and ``n_removed_lines`` (without blank ones), which replaces any column
    of that name. A text that loses every line becomes blank, and a null text stays null. Null ids come last. Rows equal
    in id and text are one document and get the same result; different texts under one id are ordered by their hash.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = map_rows(
            docs.where("text IS NOT NULL").select(
                *row_key(), col("text").cast("binary")
            ),
            partial(_fingerprints, min_lines, gram_lines, min_words),
            f"{ROW_KEY_SCHEMA}, fingerprint long, first_line int, context binary",
        )
        matches = workspace.keep(
            _extend_matches(workspace.keep(fingerprints, "fingerprints"), min_lines),
            "matches",
        )
        position = struct(*ROW_KEY, "start")
        earliest = aggregate_by_key(matches, ["run"], {"earliest": F.min(position)})
        later = lookup(matches, earliest, "run", "inner").where(
            position > col("earliest")
        )
        lines = later.withColumn(
            "line", explode(sequence("start", col("start") + _line_count("run") - 1))
        )
        findings = stored(
            aggregate_by_key(lines, ROW_KEY, {"lines": collect_set("line")}), "lines"
        )
    delete = make_text_udf(_delete_lines, "text binary, lines long")
    edited = delete(
        when(col("lines").isNotNull(), col("row.text").cast("binary")), "lines"
    )
    # Behind a generator, the function is not copied into a later filter on its result, to run in a second worker.
    return unnest_documents(
        join_findings(docs, broadcast_if_small(findings, "lines")).withColumn(
            "edited", explode(array(edited))
        ),
        text=coalesce(col("edited.text").cast("string"), "row.text"),
        n_removed_lines=col("edited.lines"),
    )


def winnow(hashes: list[int], window: int) -> set[int]:
    """The position of the least hash in each window; of equal ones the first."""
    starts = range(len(hashes) - window + 1)
    return {
        hashes.index(min(hashes[start : start + window]), start) for start in starts
    }


def _find_min_word_runs(
    word_counts: list[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Start and stop of each run under ``min_lines`` lines with ``min_words`` words, unless two such runs cover it."""
    before = [0, *accumulate(word_counts)]
    for length in range(1, min(min_lines, len(before))):
        for start, stop in enumerate(range(length, len(before))):
            spare = before[stop] - before[start] - min_words
            if 0 <= spare < max(word_counts[start], word_counts[stop - 1]):
                yield start, stop


def _fingerprints(
    min_lines: int, gram_lines: int, min_words: int, docs: Iterator[tuple]
) -> Iterator[tuple]:
    """Each selected gram with the hashes of the lines that it can be extended over, and each wordy run with its own."""
    reach = min_lines - gram_lines
    for doc, variant, text in docs:
        contents = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        lines = [xxhash.xxh3_64_digest(line) for line in contents]
        grams = [
            xxhash.xxh3_64_intdigest(b"".join(lines[start : start + gram_lines])) >> 1
            for start in range(len(lines) - gram_lines + 1)
        ]
        for position in winnow(grams, reach + 1):
            first = max(0, position - reach)
            yield doc, variant, grams[position], first, b"".join(
                lines[first : position + min_lines]
            )
        for start, stop in _find_min_word_runs(
            [len(line.split()) for line in contents], min_lines, min_words
        ):
            run = b"".join(lines[start:stop])
            # With the seed of the grams, a run that is also a selected gram would seem to recur.
            yield doc, variant, xxhash.xxh3_64_intdigest(run, seed=1) >> 1, start, run


def _extend_matches(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """For the positions whose fingerprint recurs, every ``run`` of ``min_lines`` lines around it, and its ``start``.

    A context of fewer lines is one run as it is.
    """
    recurring = fingerprints.groupBy("fingerprint").count().where("count > 1")
    shifts = sequence(lit(0), greatest(_line_count("context") - min_lines, lit(0)))
    matches = lookup(fingerprints, recurring, "fingerprint", "left_semi").withColumn(
        "shift", explode(shifts)
    )
    run = substring("context", col("shift") * _HASH_BYTES + 1, min_lines * _HASH_BYTES)
    return matches.select(
        *ROW_KEY, (col("first_line") + col("shift")).alias("start"), run.alias("run")
    )


def _line_count(hashes: str) -> Column:
    return (F.length(hashes) / _HASH_BYTES).cast("int")


def _delete_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    def edit(text: bytes, doomed: set[int]) -> tuple[bytes, int]:
        kept, number = [], -1
        for line in text.split(b"\n"):
            number += bool(line.strip())
            if number not in doomed:
                kept.append(line)
        return b"\n".join(kept), len(doomed)

    edits = [
        edit(text.as_py(), set(own)) if own else (None, 0)
        for text, own in zip(texts, lines.to_pylist())
    ]
    return pa.array(edits, pa.struct({"text": pa.binary(), "lines": pa.int64()}))
