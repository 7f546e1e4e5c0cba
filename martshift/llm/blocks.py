"""Count n-grams across a corpus and join the counts back to the documents that contain them.

A corpus has about as many distinct n-grams as words, so a join with one row per n-gram would shuffle ten times the
text size. Instead, documents are stored in blocks of a few megabytes. Each block sends one request row per shard of the
key space, with its distinct keys and counts compressed. The shard sums them and returns the totals in the same order.

The numbers of blocks and shards both grow with the corpus. An all-to-all exchange would produce a quadratic number of
rows, and the shard of a hot key would receive a request from every block. Fan-out is therefore limited to a few hundred
shard ranges per sender. Within a range, each *relay* merges the requests of a subset of senders, forwards them to
narrower ranges, and routes the responses back. Each group then holds about one shard's keys, regardless of corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from martshift.llm.texts import release_memory, slices, utf8
from martshift.operators.joins import union_by_name
from martshift.sources.workspace import Workspace

BLOCK_BYTES = 4 << 20
SHARD_KEYS = 2_000_000
FAN_OUT_BITS = 9

CountLookup = Callable[[np.ndarray], np.ndarray]

_MESSAGE_SCHEMA = "part string, block long, shard long, size long, counts binary"
_REQUEST_SCHEMA = f"{_MESSAGE_SCHEMA}, keys binary"
_RESPONSE_SCHEMA = f"{_MESSAGE_SCHEMA}, occurrences long, distinct long"

# Values are large and already compressed. By default, Parquet buffers 100 rows before checking the page size.
_BLOB_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class ShardedCounts:
    """Per-shard count responses for all blocks. Keys were compared without their lowest ``dropped_bits`` bits."""

    answers: DataFrame
    dropped_bits: int

    def totals(self) -> tuple[int, int]:
        """Return the total number of key occurrences and the number of distinct keys."""
        occurrences, distinct = self.answers.agg(
            F.sum("occurrences"), F.sum("distinct")
        ).first()
        return occurrences or 0, distinct or 0


@dataclass(frozen=True)
class Blocks:
    """Documents stored in compressed blocks. All documents in a block belong to the same ``part`` of the corpus."""

    stored: DataFrame
    workspace: Workspace
    parts: tuple[str, ...] | None = None

    @classmethod
    def pack(
        cls,
        docs: DataFrame,
        workspace: Workspace,
        part: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> "Blocks":
        """Pack documents into blocks and materialise them, so a retried task sees the same keys on every attempt."""
        docs_df = docs.select(
            col("doc_id").cast("long"), col("text").cast("binary"), part.alias("part")
        )
        blocks_df = docs_df.mapInArrow(
            partial(_serialise_blocks, block_bytes),
            "part string, docs long, words long, payload binary",
        )
        return cls(
            _keep(
                blocks_df.withColumn("block", monotonically_increasing_id()), workspace
            ),
            workspace,
        )

    def only(self, *parts: str) -> "Blocks":
        """Return a view of the blocks filtered to ``parts``."""
        return replace(self, parts=parts)

    def size(self) -> tuple[int, int]:
        """Return the document count and an upper bound on the word count."""
        doc_count, word_count = (
            self._own(self.stored).agg(F.sum("docs"), F.sum("words")).first()
        )
        return doc_count or 0, word_count or 0

    def count(
        self,
        keys_of: Callable[[pa.Array], np.ndarray],
        parts: Sequence[str],
        key_bits: int,
        keys_per_word: int = 1,
    ) -> ShardedCounts:
        """Count the 64-bit hashes from ``keys_of(texts)`` in ``parts``, and look up the counts for every block's keys.

        Keys are compared on ``key_bits`` bits within a shard. A key's collision probability is therefore at most
        ``SHARD_KEYS / 2 ** key_bits`` regardless of corpus size, until all 64 bits are in use.
        """
        shard_bits = max(3, (self.size()[1] * keys_per_word // SHARD_KEYS).bit_length())
        key_bits = min(key_bits, 64 - shard_bits)
        dropped_bits = 64 - shard_bits - key_bits
        blocks_df = self._own(self.stored).select(
            "part", "block", col("part").isin(*parts), "payload"
        )
        first_round_bits, *remaining_bits = _plan_shuffle_rounds(shard_bits)
        requests_df = blocks_df.mapInArrow(
            partial(
                _emit_count_requests,
                keys_of,
                64 - dropped_bits - first_round_bits,
                dropped_bits,
            ),
            _REQUEST_SCHEMA,
        )
        return ShardedCounts(
            _resolve_requests(requests_df, remaining_bits, key_bits, self.workspace),
            dropped_bits,
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        counts: Sequence[ShardedCounts],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(ids, texts, *lookups)`` to each block, and append the block's ``part`` to the output rows.

        ``func`` receives one lookup per entry in ``counts``. Each takes all the block's keys and returns their counts.
        """
        dropped_bits = [sharded.dropped_bits for sharded in counts]

        def process_block(block: pa.Table, answers: pa.Table) -> pa.Table:
            docs = _deserialise_block(block["payload"][0])
            lookups = [
                partial(
                    _lookup_counts, answers.filter(pc.field("number") == index), bits
                )
                for index, bits in enumerate(dropped_bits)
            ]
            result = func(docs["doc_id"], docs["text"], *lookups)
            return result.append_column(
                "part", pa.repeat(block["part"][0], len(result))
            )

        responses_df = union_by_name(
            *[
                sharded.answers.withColumn("number", lit(index))
                for index, sharded in enumerate(counts)
            ]
        )
        cogrouped = (
            self._own(self.stored)
            .groupBy("block")
            .cogroup(self._own(responses_df).groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, f"{schema}, part string")

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows if self.parts is None else rows.where(col("part").isin(*self.parts))


def _keep(frame: DataFrame, workspace: Workspace) -> DataFrame:
    path = workspace.path("blocks")
    frame.write.options(**_BLOB_PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _plan_shuffle_rounds(shard_bits: int) -> list[int]:
    """Split the shard ID bits as evenly as possible across the fewest shuffle rounds that the fan-out limit allows."""
    num_rounds = -(-shard_bits // FAN_OUT_BITS)
    return [(shard_bits + index) // num_rounds for index in range(num_rounds)]


def _resolve_requests(
    questions: DataFrame,
    bits_per_round: Sequence[int],
    key_bits: int,
    workspace: Workspace,
) -> DataFrame:
    """Materialise one response per request. A request's ``shard`` is a range that later rounds narrow to one shard."""
    if not bits_per_round:
        return _keep(
            questions.groupBy("shard").applyInArrow(_serve_requests, _RESPONSE_SCHEMA),
            workspace,
        )
    round_bits, *remaining_bits = bits_per_round

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, _, totals = _sum_counts_by_key(requests)
        sender = {"part": requests["part"][0], "block": requests["relay"][0]}
        return pa.table(
            _build_shard_requests(
                sender,
                keys,
                totals,
                key_bits + sum(remaining_bits),
                requests["shard"][0].as_py() << round_bits,
            )
        )

    with Workspace(workspace.spark) as relay_workspace:
        questions = _keep(
            questions.withColumn(
                "relay", pmod(xxhash64("block"), lit(1 << sum(bits_per_round)))
            ),
            relay_workspace,
        )
        request_groups = questions.groupBy("shard", "relay")
        responses_df = _resolve_requests(
            request_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
            remaining_bits,
            key_bits,
            relay_workspace,
        )
        response_groups = responses_df.withColumn(
            "range", shiftright("shard", round_bits)
        ).groupBy("range", "block")
        return _keep(
            request_groups.cogroup(response_groups).applyInArrow(
                _relay_responses, _RESPONSE_SCHEMA
            ),
            workspace,
        )


def _serialise_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for part in batch["part"].unique():
            part_docs = batch.filter(pc.equal(batch["part"], part)).drop_columns("part")
            for row_slice in slices(part_docs["text"], block_bytes):
                docs = part_docs[row_slice]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
                    writer.write_batch(docs)
                word_count = len(docs) + np.count_nonzero(
                    utf8(docs["text"]).values <= ord(" ")
                )
                payload = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {
                        "part": [part],
                        "docs": [len(docs)],
                        "words": [word_count],
                        "payload": [payload],
                    }
                )


def _deserialise_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    release_memory()
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _emit_count_requests(
    keys_of: Callable, key_bits: int, dropped_bits: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, block_id, is_counted, payload in zip(*batch.columns):
            keys, counts = np.unique(
                keys_of(_deserialise_block(payload)["text"]) >> dropped_bits,
                return_counts=True,
            )
            if len(keys):
                yield _build_shard_requests(
                    {"part": part, "block": block_id},
                    keys,
                    counts * is_counted.as_py(),
                    key_bits,
                )


def _build_shard_requests(
    sender: dict,
    keys: np.ndarray,
    counts: np.ndarray,
    key_bits: int,
    shard_offset: int = 0,
) -> pa.RecordBatch:
    """Partition sorted keys into one request row per shard. A key's shard is ``shard_offset + (key >> key_bits)``."""
    shards, starts = np.unique(keys >> key_bits, return_index=True)
    keys_by_shard = np.split(keys & ((1 << key_bits) - 1), starts[1:])
    counts_by_shard = np.split(counts, starts[1:])
    return pa.record_batch(
        {name: pa.repeat(value, len(shards)) for name, value in sender.items()}
        | {
            "shard": shard_offset + shards.astype(np.int64),
            "size": [len(shard_keys) for shard_keys in keys_by_shard],
            "counts": [
                _compress_ints(shard_counts) for shard_counts in counts_by_shard
            ],
            "keys": [
                _compress_ints(np.ediff1d(shard_keys, to_begin=shard_keys[0]))
                for shard_keys in keys_by_shard
            ],
        }
    )


def _decode_request_keys(questions: pa.Table) -> np.ndarray:
    return np.concatenate(
        [deltas.cumsum() for deltas in _decompress_ints(questions, "keys")]
    )


def _sum_counts_by_key(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each requested key's index into them, and the total count per distinct key."""
    keys, inverse = np.unique(_decode_request_keys(questions), return_inverse=True)
    return (
        keys,
        inverse,
        np.bincount(
            inverse, np.concatenate(_decompress_ints(questions, "counts"))
        ).astype(np.int64),
    )


def _serve_requests(questions: pa.Table) -> pa.Table:
    _, inverse, totals = _sum_counts_by_key(questions)
    return _build_responses(
        questions, totals[inverse], totals.sum(), np.count_nonzero(totals)
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    summary_counts = (
        pc.sum(answers[name]).as_py() for name in ("occurrences", "distinct")
    )
    return _build_responses(
        questions,
        _lookup_counts(answers, 0, _decode_request_keys(questions)),
        *summary_counts,
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, occurrences: int, distinct: int
) -> pa.Table:
    """Build one row per request with its keys' ``totals``. Only the first carries ``occurrences`` and ``distinct``."""
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {name: questions[name] for name in ("part", "block", "shard", "size")}
        | {
            "counts": [
                _compress_ints(chunk)
                for chunk in np.split(
                    totals, questions["size"].to_numpy().cumsum()[:-1]
                )
            ],
            "occurrences": is_first_row * occurrences,
            "distinct": is_first_row * distinct,
        }
    )


def _lookup_counts(
    answers: pa.Table, dropped_bits: int, keys: np.ndarray
) -> np.ndarray:
    counts = np.concatenate(
        [np.empty(0, np.int64), *_decompress_ints(answers.sort_by("shard"), "counts")]
    )
    return counts[np.unique(keys >> dropped_bits, return_inverse=True)[1]]


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers and compress them with zstd, so unused high bytes take almost no space."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(rows: pa.Table, column: str) -> list[np.ndarray]:
    buffers = (
        pa.decompress(blob.as_buffer(), 8 * size, "zstd")
        for blob, size in zip(rows[column], rows["size"].to_pylist())
    )
    return [
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
        for buffer in buffers
    ]
