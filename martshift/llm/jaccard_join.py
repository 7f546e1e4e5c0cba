"""An exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Uses the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016).
Shingles are ordered by document frequency. Similar sets must share one of their rarest shingles, but this filter is not
selective when even those are frequent. Rare shingles are therefore indexed individually and frequent ones as pairs or
triples, with the prefix extended until every similar set is guaranteed to share a signature.

Exact duplicates are joined through one representative. Other documents sharing a signature are first verified only
against its pivot, the document with the lowest rarity, which resolves a cluster of near-duplicates in linear time. Only
documents left unconnected are compared with the rest, in tiles of bounded size and after a lossless bitmap filter.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martshift.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from martshift.llm.frames import stored
from martshift.llm.texts import Ragged, chain, run_starts, word_hashes
from martshift.operators.components import connected_components
from martshift.operators.joins import KeySet, lookup, union_by_name, aggregate_by_key
from martshift.sources.workspace import Workspace

# Frequencies only order the shingles, so a count inflated by a hash collision costs time but never drops a link.
_FREQUENCY_BITS = 28
_BITMAP_WORDS = 16

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "lone": pa.int64(),
        "rarity": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JoinResult:
    """The connected components and similarity links produced by a Jaccard join.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for each
    input row. ``links`` has ``doc_id``, ``other_id`` and ``jaccard``; an exact duplicate is linked only to its
    representative.
    """

    documents: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace with A-Z lowercased; shingles are compared by 64-bit hashes. A text shorter than
    ``shingle_words`` forms one shingle. A null or wordless text has no shingles or links. Rows sharing an id are one
    document, which can link through any of their texts. A row with a null id has no links and a null component.

    A shingle in more than ``class_limits[k - 2]`` documents is indexed in combinations of ``k``. These limits and the
    tile and block sizes affect performance only.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)
    tile_rows: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def run(self, docs: DataFrame, all_links: bool = False) -> JoinResult:
        """Run the similarity self-join on ``docs``.

        Already connected pairs are skipped unless ``all_links`` is set; the components are the same either way.
        """
        with Workspace(docs.sparkSession) as workspace:
            sets = self._sets(docs, workspace)
            digests = sets.where("digest IS NOT NULL").select("doc_id", "digest")
            duplicate_groups = lookup(
                digests,
                aggregate_by_key(digests, ["digest"], {"other_id": F.min("doc_id")}),
                "digest",
                "inner",
            )
            duplicate_groups = workspace.keep(duplicate_groups, "copies")
            representatives = (
                duplicate_groups.where("doc_id = other_id")
                .select("doc_id", "digest")
                .distinct()
            )
            distinct_sets = sets.where("shared IS NOT NULL").join(
                representatives, ["doc_id", "digest"], "left_semi"
            )
            distinct_sets = workspace.keep(
                distinct_sets.dropDuplicates(["doc_id", "digest"]), "distinct"
            )
            links = union_by_name(
                duplicate_groups.where("doc_id != other_id").selectExpr(
                    "doc_id", "other_id", "1D AS jaccard"
                ),
                self._links(distinct_sets, all_links, workspace),
            )
            links = stored(links.hint("rebalance"), "links")
            roots = connected_components(
                links.select("doc_id", "other_id"), workspace
            ).toDF("doc_id", "root")
            documents = lookup(sets, roots, "doc_id").selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
            )
            return JoinResult(stored(documents, "components"), links)

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` by dropping every document connected to a smaller id."""
        duplicate_ids = KeySet(
            self.run(docs).documents.where("doc_id != component_id").select("doc_id")
        )
        return duplicate_ids.outside(
            docs.select("doc_id", struct("*").alias("row"))
        ).select("row.*")

    def _sets(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        scheme = SignatureScheme(self.percent, self.class_limits)
        shingles = partial(shingle_sets, words=self.shingle_words)
        with Workspace(docs.sparkSession) as count_workspace:
            blocks = Blocks.pack(docs, count_workspace, lit("all"), self.block_bytes)
            frequencies = blocks.count(
                lambda texts: shingles(texts).values, ["all"], _FREQUENCY_BITS
            )
            sets = blocks.map(
                partial(_summarise_shingle_sets, shingles, scheme),
                [frequencies],
                from_arrow_schema(_SHINGLE_SET_SCHEMA).toDDL(),
            )
            return workspace.keep(sets, "sets")

    def _links(
        self, sets: DataFrame, all_links: bool, workspace: Workspace
    ) -> DataFrame:
        postings = sets.select(
            "doc_id", "rarity", explode("signatures").alias("signature")
        )
        if all_links:
            self_labelled = postings.withColumn("label", col("doc_id"))
            return self._verified(
                self._unconnected(self_labelled, sets, workspace), sets
            )
        aggregations = {
            "pivot": F.min(struct("rarity", "doc_id")),
            "holders": count("*"),
        }
        pivots = aggregate_by_key(postings, ["signature"], aggregations).where(
            "holders > 1"
        )
        postings = workspace.keep(
            lookup(postings, pivots, "signature", "inner"), "postings"
        )
        pivot_pairs = postings.selectExpr(
            "doc_id", "pivot.doc_id AS other_id", "pivot"
        ).where("doc_id != other_id")
        pivot_links = workspace.keep(
            self._verified(pivot_pairs.distinct(), sets), "stars"
        )
        labels = aggregate_by_key(
            pivot_links, ["doc_id"], {"label": F.min("pivot")["doc_id"]}
        )
        labelled = lookup(postings.where("holders > 2"), labels, "doc_id")
        pairs = self._unconnected(
            labelled.withColumn("label", coalesce("label", "doc_id")), sets, workspace
        )
        return union_by_name(pivot_links.drop("pivot"), self._verified(pairs, sets))

    def _unconnected(
        self, postings: DataFrame, sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return candidate pairs that share a signature, have different cluster labels, and may be similar.

        At least one document in each pair lacks the ``main`` label, that of the signature's lowest-rarity document.
        """
        min_rarity = F.min(struct("rarity", "label"))
        by_label = aggregate_by_key(
            postings,
            ["signature", "label"],
            {"typical": min_rarity, "holders": count("*")},
        )
        unconnected_count = F.sum("holders") - min_by("holders", "typical")
        aggregations = {
            "main": F.min("typical")["label"],
            "rows": ceil(unconnected_count / self.tile_rows),
            "columns": ceil(F.sum("holders") / self.tile_rows),
        }
        grids = aggregate_by_key(by_label, ["signature"], aggregations).where(
            "rows > 0"
        )
        candidate_docs = lookup(
            postings.select("signature", "doc_id", "label"), grids, "signature", "inner"
        )
        candidate_docs = lookup(
            candidate_docs,
            sets.select("doc_id", "size", "lone", "bitmap"),
            "doc_id",
            "inner",
        )
        candidate_docs = workspace.keep(candidate_docs, "holders")

        def assign_tiles(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
            tile_indices = explode(sequence(lit(0), col(explode_col) - 1))
            return df.withColumn(
                salt_col, pmod(xxhash64("doc_id"), col(salt_col))
            ).withColumn(explode_col, tile_indices)

        left = assign_tiles(
            candidate_docs.where("label != main"), "rows", "columns"
        ).alias("a")
        right = assign_tiles(candidate_docs, "columns", "rows").alias("b")
        joined = left.hint("merge").join(right, ["signature", "rows", "columns"])
        joined = joined.where("b.label = b.main OR b.label < a.label").where(
            self._may_be_similar()
        )
        pairs = joined.selectExpr(
            "greatest(a.doc_id, b.doc_id) AS doc_id",
            "least(a.doc_id, b.doc_id) AS other_id",
        )
        return pairs.distinct()

    def _may_be_similar(self) -> Column:
        """Build a predicate that prunes pairs using a lower bound on their symmetric difference.

        Two sets differ by at least their corpus-unique (``lone``) shingles plus the Hamming distance of their bitmaps.
        """
        hamming = " + ".join(
            f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        max_diff = f"(a.size + b.size) * {100 - self.percent} div {100 + self.percent} - a.lone - b.lone"
        return expr(
            f"abs(a.size - a.lone - b.size + b.lone) <= {max_diff} AND {hamming} <= {max_diff}"
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        left_sets = sets.select("doc_id", "size", "shared")
        right_sets = left_sets.toDF("other_id", "other_size", "other_shared")
        joined = lookup(
            lookup(pairs, left_sets, "doc_id", "inner"), right_sets, "other_id", "inner"
        )
        overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
        is_similar = (
            overlap * (100 + self.percent)
            >= (col("size") + col("other_size")) * self.percent
        )
        jaccard = overlap / (col("size") + col("other_size") - overlap)
        return joined.where(is_similar).select(*pairs.columns, jaccard.alias("jaccard"))


def shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    tokens = word_hashes(texts)
    lengths = np.repeat(tokens.lengths, tokens.lengths)
    remaining = np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(len(lengths))
    hashes = tokens.values
    for offset in range(1, words):
        hashes = chain(hashes, np.roll(tokens.values, -offset) * (remaining > offset))
    shingles = Ragged(hashes, tokens.offsets).where(
        remaining >= np.minimum(lengths, words)
    )
    for row_idx in range(len(texts)):
        shingles.values[shingles.span(row_idx)].sort()
    return shingles.where(run_starts(shingles.values) | run_starts(shingles.owners))


@dataclass(frozen=True)
class SignatureScheme:
    """Generates signatures such that any two sets with a similarity of at least ``percent`` share one."""

    percent: int
    class_limits: tuple[int, ...]

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap between a set of ``size`` and any similar set, also that set's minimum size."""
        return -(-size * self.percent // 100)

    def signatures(self, shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return a set's signatures. Two sets match in the band of the smaller size, rounded down to a power of two."""
        order = np.lexsort((shingles, frequencies))
        bands = range(
            self.least_overlap(len(order)).bit_length() - 1, len(order).bit_length()
        )
        signatures = [
            hashes
            for band in bands
            for hashes in self._within(1 << band, shingles[order], frequencies[order])
        ]
        signatures = np.sort(np.concatenate(signatures))
        return signatures[run_starts(signatures)]

    def _within(
        self, band: int, shingles: np.ndarray, frequencies: np.ndarray
    ) -> list[np.ndarray]:
        """Build a band's signatures by combining prefix shingles within hash buckets of each frequency class.

        A set that shares no ``k``-combination contains at most ``k - 1`` of a bucket's shingles. The prefix ends once
        the implied missing shingles exceed what a similar set may lack. Larger sets use more buckets, so buckets stay
        small and the signature count grows linearly. Sets too small to allow ``k - 1`` extra shingles per bucket use
        single shingles throughout.
        """
        num_partitions = 1 + band * (100 - self.percent) // 200
        can_combine = num_partitions * sum(
            range(len(self.class_limits) + 1)
        ) < self.least_overlap(band)
        widths = 1 + np.searchsorted(
            self.class_limits if can_combine else (), frequencies
        )
        buckets = (
            (shingles % num_partitions).astype(np.int64) * (len(self.class_limits) + 1)
            + widths
            - 1
        )
        by_bucket = np.argsort(buckets, kind="stable")
        ranks = np.empty_like(by_bucket)
        ranks[by_bucket] = (
            np.arange(len(buckets))
            - np.searchsorted(buckets[by_bucket], buckets[by_bucket])
            + 1
        )
        max_missing = len(shingles) - self.least_overlap(len(shingles))
        prefix_length = np.searchsorted(np.cumsum(ranks >= widths), max_missing + 1) + 1

        prefix = by_bucket[by_bucket < prefix_length]
        signatures = [
            shingles[prefix[(widths[prefix] == 1) & (frequencies[prefix] > 1)]]
        ]
        for width in range(2, widths[prefix_length - 1] + 1):
            class_indices = prefix[widths[prefix] == width]
            groups = np.split(
                class_indices, np.flatnonzero(ranks[class_indices] == 1)[1:]
            )
            combos = [
                combo
                for group in groups
                for combo in combinations(group.tolist(), width)
            ]
            signatures.append(
                reduce(chain, shingles[np.array(combos, np.int64).reshape(-1, width).T])
            )
        return signatures


def _summarise_shingle_sets(
    shingles: Callable[[pa.Array], Ragged],
    scheme: SignatureScheme,
    ids: pa.Array,
    texts: pa.Array,
    count_of: CountLookup,
) -> pa.Table:
    """Return one summary row per text.

    Only sets with enough corpus overlap get a digest, and only one row per digest gets the remaining fields.
    """
    sets = shingles(texts)
    frequencies = count_of(sets.values)
    shared = sets.where(frequencies > 1)
    rows = [
        {"doc_id": doc_id, "size": size}
        for doc_id, size in zip(ids.to_pylist(), sets.lengths.tolist())
    ]
    is_candidate = shared.lengths >= np.maximum(scheme.least_overlap(sets.lengths), 1)
    is_candidate &= ids.is_valid().to_numpy(zero_copy_only=False)
    seen_digests = set()
    for row_idx in sorted(
        np.flatnonzero(is_candidate), key=lambda row_idx: rows[row_idx]["doc_id"]
    ):
        row = rows[row_idx]
        span = sets.span(row_idx)
        shared_hashes = shared.values[shared.span(row_idx)]
        row["digest"] = xxhash.xxh3_128_digest(sets.values[span])
        if row["digest"] not in seen_digests:
            seen_digests.add(row["digest"])
            parities = (
                np.bincount(
                    (shared_hashes % (64 * _BITMAP_WORDS)).view(np.int64),
                    minlength=64 * _BITMAP_WORDS,
                )
                & 1
            )
            row.update(
                lone=row["size"] - len(shared_hashes),
                rarity=np.mean(1 / frequencies[span]),
                shared=shared_hashes.view(np.int64),
                bitmap=np.packbits(parities).view(np.int64),
                signatures=scheme.signatures(sets.values[span], frequencies[span]).view(
                    np.int64
                ),
            )
    return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)
