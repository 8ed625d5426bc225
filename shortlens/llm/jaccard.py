"""Near-duplicate detection using an exact Jaccard similarity join over word shingles.

1. A shuffle finds each document's *shared* shingles, those that also occur in another document. Only these can be in an
   intersection, so documents with too few of them are pruned. Identical sets are deduplicated.
2. With shingles ordered by ascending frequency, matching sets share a shingle in their prefixes (the prefix filter) and
   have similar sizes (the length filter). Sets are therefore blocked into *pools*, one per prefix shingle and size band.
3. Pools are split into tiles of bounded size. Within a tile, the Hamming distance between two hashed bitmaps gives an
   upper bound on the overlap of their sets (Sandes et al., 2020). The remaining candidate pairs are verified by
   intersecting their sorted shingles.

Pairs already in the same component are skipped, so a large cluster of near duplicates costs about one comparison per
member. The most likely matches are verified first, and a final pass checks every pair that could still merge two
components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shortlens.llm.blocks import (
    Columns,
    with_computed_columns,
    map_batches,
    rebatch_by_key,
)
from shortlens.llm.corpus import Corpus, run_with_cleanup, shuffle_hash_join
from shortlens.llm.groups import find_connected_components
from shortlens.llm.kernels import arrays
from shortlens.llm.kernels.hashing import combine_hashes, window_hashes
from shortlens.llm.kernels.words import Words
from shortlens.llm.parcels import Records, repeated_keys
from shortlens.operators.joins import lookup_join
from shortlens.scratch import materialize

_TEXT_BYTES_PER_SHINGLE = 6

# Bitmaps use two to four bits per shingle, with the total width clamped to this range.
_MIN_BITS, _MAX_BITS = 64, 1 << 14

_INITIAL_ATTEMPTS = 4

# Row IDs of candidate pairs are hashed into this many slots, which bounds the size of the broadcast filter.
_FILTER_SLOTS = 1 << 20

_VALUES_PER_BATCH = 1 << 20
_MEMBERS_PER_BATCH = 1 << 13


def find_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, tile_side: int = 1024
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Each document is represented by the set of 64-bit fingerprints of its shingles of ``shingle_words`` words, split on
    ASCII whitespace with A-Z lowercased. A shorter text is a single shingle. A text that is null or has no words yields
    the empty set and matches nothing. Duplicate rows are separate documents and so match each other. Adds these columns:

    * ``n_shingles``: the number of distinct shingles;
    * ``component_id``: the smallest ``doc_id`` in the cluster, null only if all its IDs are null;
    * ``is_representative``: true for exactly one row per cluster, whose ``doc_id`` is the ``component_id``.

    ``tile_side`` is the approximate number of sets along one side of a tile. It affects only speed and memory usage.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    corpus = Corpus.of(docs)

    def cluster_documents() -> DataFrame:
        sets = materialize(
            _build_shared_shingle_sets(corpus, percent, shingle_words), "sets"
        )
        candidates = sets.filter(col("digest").isNotNull())
        canonical_rows = materialize(
            candidates.groupBy("digest").agg(F.min("row").alias("row")), "originals"
        )
        distinct_sets = materialize(
            shuffle_hash_join(
                candidates.drop("digest"), canonical_rows, "row", "left_semi"
            ),
            "distinct-sets",
        )
        labels = _with_component(
            canonical_rows,
            _SimilarityJoin(distinct_sets, percent, tile_side).components(),
        )
        if corpus.rows_are_ids:
            labels = labels.withColumn("component_id", col("component"))
        else:
            ids = corpus.docs.select(
                col(corpus.row).alias("component"), col("doc_id").alias("component_id")
            )
            labels = lookup_join(labels, ids, "component", ["row"])
        return lookup_join(
            sets.select("row", "size", "digest"), labels.drop("row"), "digest", ["row"]
        ).select(
            "row",
            col("size").alias("n_shingles"),
            "component_id",
            (col("row") == coalesce("component", "row")).alias("is_representative"),
        )

    clustered_docs = corpus.attach(
        run_with_cleanup(corpus.spark, "groups", cluster_documents)
    )
    return clustered_docs.withColumn("component_id", coalesce("component_id", "doc_id"))


def _shingle_keys(texts: pa.Array, width: int) -> Records:
    """Return each text's distinct shingles, plus a set size record emitted twice so it passes the repeated-key filter."""
    words = Words.of(texts, lower=True)
    padded, offsets = arrays.append_terminators(
        words.hashes(), words.offsets, times=width - 1
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[arrays.concat_ranges(offsets[:-1], counts)]
    text_idx = arrays.segment_ids(arrays.lengths_to_offsets(counts))
    _, is_distinct = arrays.flag_duplicates(combine_hashes(text_idx, shingles))
    text_idx = text_idx[is_distinct]
    shingles = shingles[is_distinct]
    size_text_idx = np.repeat(np.arange(len(texts)), 2)
    sizes = np.bincount(text_idx, minlength=len(texts))[size_text_idx]
    return (
        np.append(text_idx, size_text_idx),
        np.pad(shingles, (0, len(size_text_idx))),
        np.pad(sizes + 1, (len(text_idx), 0)),
    )


def _build_shared_shingle_sets(
    corpus: Corpus, percent: int, shingle_words: int
) -> DataFrame:
    """Compute each document's set ``size`` and, if it can reach the threshold, its sorted ``shared`` shingles, their
    ``prefix`` in ascending frequency order, and a ``digest``.

    Identical sets have the same digest. A set with an unshared shingle is unique, so its row ID is used as the digest.
    """

    def build_sets(
        rows: np.ndarray, offsets: np.ndarray, *occurrences: np.ndarray
    ) -> Columns:
        keys, encoded_sizes, frequencies = occurrences
        sizes = arrays.segment_sums(encoded_sizes, offsets) // 2 - 1
        counts = np.diff(offsets) - 2
        min_overlap = np.maximum((percent * sizes + 99) // 100, 1)
        keep_mask = (encoded_sizes == 0) & np.repeat(
            counts >= min_overlap, np.diff(offsets)
        )
        shared = keys[keep_mask]
        frequencies = frequencies[keep_mask]
        offsets = arrays.lengths_to_offsets(counts * (counts >= min_overlap))
        prefix_offsets = arrays.lengths_to_offsets(
            np.maximum(counts - min_overlap + 1, 0)
        )
        prefixes = np.empty(prefix_offsets[-1], np.int64)
        for doc_idx in np.flatnonzero(counts >= min_overlap):
            doc_slice = slice(*offsets[doc_idx : doc_idx + 2])
            prefix = prefixes[slice(*prefix_offsets[doc_idx : doc_idx + 2])]
            order = np.argsort(shared[doc_slice])
            shared[doc_slice] = shared[doc_slice][order]
            prefix[:] = shared[doc_slice][
                np.argsort(frequencies[doc_slice][order], kind="stable")[: len(prefix)]
            ]
        return (
            rows,
            sizes,
            arrays.to_list_array(shared, offsets),
            arrays.to_list_array(prefixes, prefix_offsets),
        )

    extract_keys = partial(_shingle_keys, width=shingle_words)
    schema = "row long, size long, shared array<long>, prefix array<long>"
    sets = repeated_keys(
        corpus, extract_keys, build_sets, schema, _TEXT_BYTES_PER_SHINGLE
    )
    content_hash = concat_ws(":", F.hex(xxhash64("shared")), F.hex(array_min("shared")))
    digest = when(F.size("shared") == col("size"), content_hash).otherwise(
        col("row").cast("string")
    )
    return sets.withColumn("digest", when(F.size("shared") > 0, digest))


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "row", "left").withColumn(
        "component", coalesce("component", "row")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over distinct sets with columns ``row``, ``size``, ``shared`` and ``prefix``."""

    sets: DataFrame
    percent: int
    tile_side: int

    def components(self) -> DataFrame:
        """Label each matched ``row`` with its ``component``, the smallest row ID it is connected to."""
        pools = self._pools()
        components = find_connected_components(
            self._links(self._pairs(self._leader_tiles(pools)))
        )
        pools = pools.withColumn("has_more", lit(True))
        for max_candidates in (_INITIAL_ATTEMPTS, None):
            members = self._undecided(
                _with_component(pools, components), keys_from=pools
            )
            pairs = self._pairs(self._grid_tiles(members), max_candidates)
            num_pairs, has_more = pairs.agg(count("*"), bool_or("has_more")).first()
            if num_pairs:
                components = find_connected_components(
                    components.union(self._links(pairs))
                )
            if not has_more:
                break
            pending_rows = pairs.filter("has_more").select("row", "has_more").distinct()
            pools = (
                members.select(*pools.columns)
                .drop("has_more")
                .join(pending_rows, "row", "left")
            )
        return components

    def _least_overlap(self) -> Column:
        return expr(f"(size * {self.percent} + 99) div 100")

    def _bands(self) -> Column:
        """Explode each set into its own size band and those of smaller possible matches. A band is a size's bit length."""
        return explode(
            sequence(length(F.bin(self._least_overlap())), length(F.bin("size")))
        )

    def _pools(self) -> DataFrame:
        """Return the members of each ``pool``; ``rest`` counts a member's shingles from the pool's onward, by frequency."""
        suffix_length = col("length") - col("place") - 1 + self._least_overlap()
        return (
            self.sets.select(
                "row",
                "size",
                F.size("prefix").alias("length"),
                "prefix",
                self._bands().alias("band"),
            )
            .select(
                "row",
                "size",
                "length",
                "band",
                posexplode("prefix").alias("place", "shingle"),
            )
            .select(
                xxhash64("shingle", "band").alias("pool"),
                "band",
                "row",
                "size",
                suffix_length.alias("rest"),
            )
        )

    def _leader_tiles(self, pools: DataFrame) -> DataFrame:
        """Assign each set as a probe against one likely match: the member of its pools with the lowest ``size / rest``."""
        size_ratio = col("size") / col("rest")
        leader_cols = (
            min_by(name, size_ratio).alias(f"leader_{name}") for name in ("row", "size")
        )
        leaders = pools.groupBy("pool").agg(
            F.min(size_ratio).alias("excess"), *leader_cols, count("*").alias("members")
        )
        probes = lookup_join(
            pools, leaders.filter("members > 1"), "pool", ["row"], "inner"
        ).filter("row != leader_row")
        tile = xxhash64(
            "pool", pmod(xxhash64("row"), ceil(col("members") / self.tile_side))
        )

        def assign_tile(row_col: str, size_col: str) -> Column:
            member_cols = col(row_col).alias("row"), col(size_col).alias("size")
            return struct(
                tile.alias("tile"),
                lit(row_col == "row").alias("is_probe"),
                "band",
                *member_cols,
            )

        best_pair = min_by(
            array(assign_tile("row", "size"), assign_tile("leader_row", "leader_size")),
            "excess",
        )
        assignments = (
            probes.groupBy("row")
            .agg(best_pair.alias("seats"))
            .select(inline("seats"))
            .distinct()
        )
        return assignments.withColumns({"component": col("row"), "rest": col("size")})

    def _undecided(self, members: DataFrame, keys_from: DataFrame) -> DataFrame:
        """Return the members of pools that span multiple components and still have unchecked pairs (``has_more``).

        Each row includes its pool's ``members`` count and ``largest`` component.
        """
        has_more = bool_or("has_more").alias("has_more")
        unresolved_pools = (
            members.groupBy("pool", "component")
            .agg(count("*").alias("count"), has_more)
            .groupBy("pool")
            .agg(
                F.sum("count").alias("members"),
                F.max(struct("count", "component")).alias("largest"),
                has_more,
            )
            .filter("has_more AND members > largest.count")
            .drop("has_more")
        )
        unresolved_members = lookup_join(
            members,
            materialize(unresolved_pools, "divided-pools"),
            "pool",
            ["row"],
            "inner",
            keys_from,
        )
        return materialize(unresolved_members, "undecided")

    def _grid_tiles(self, members: DataFrame) -> DataFrame:
        """Partition each pool's comparisons into a grid of tiles.

        One axis holds all members. The other holds only the *probes*, the members outside the pool's largest
        component, because pairs within that component are already connected.
        """
        num_grid_cols = ceil(col("members") / self.tile_side)
        num_grid_rows = ceil((col("members") - col("largest.count")) / self.tile_side)
        row_hash = xxhash64("row")

        def assign_tile(grid_row: Column, grid_col: Column, is_probe: bool) -> Column:
            return struct(
                xxhash64("pool", grid_row, grid_col).alias("tile"),
                lit(is_probe).alias("is_probe"),
            )

        as_member = transform(
            sequence(lit(0), num_grid_rows - 1),
            lambda i: assign_tile(i, pmod(row_hash, num_grid_cols), False),
        )
        as_probe = transform(
            sequence(lit(0), num_grid_cols - 1),
            lambda j: assign_tile(pmod(row_hash, num_grid_rows), j, True),
        )
        in_largest_component = col("component") == col("largest.component")
        assignments = when(in_largest_component, as_member).otherwise(
            concat(as_member, as_probe)
        )
        return members.select(
            inline(assignments), "band", "row", "size", "component", "rest"
        )

    @cached_property
    def _signatures(self) -> DataFrame:
        """The ``bitmap`` signature of each set in each of its size bands."""
        banded = self.sets.select(
            "row",
            "shared",
            F.size("shared").alias("n_shared"),
            self._bands().alias("band"),
        )
        inputs = col("shared"), col("band")
        signatures = with_computed_columns(
            banded,
            _build_bitmaps,
            "bitmap array<long>",
            *inputs,
            block_size=_VALUES_PER_BATCH,
        )
        return materialize(signatures.drop("shared"), "signatures")

    def _pairs(
        self, assignments: DataFrame, max_candidates: int | None = None
    ) -> DataFrame:
        """Return cross-component pairs that pass all filters, optionally the top ``max_candidates`` per probe and tile.

        ``has_more`` flags the pairs of any probe whose candidate list was truncated.
        """
        percent = self.percent

        def compare_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for tiles in rebatch_by_key(batches, "tile", _MEMBERS_PER_BATCH):
                bands = tiles["band"].to_numpy()
                for band in np.unique(bands):
                    yield from _generate_candidate_pairs(
                        tiles.filter(bands == band), percent, max_candidates
                    )

        tiles = (
            assignments.join(self._signatures, ["row", "band"])
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        pairs = map_batches(
            tiles, compare_bitmaps, "row long, partner long, has_more boolean"
        )
        return materialize(pairs.distinct(), "pairs")

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

        def prefilter_sets(id_col: str) -> DataFrame:
            """Drop most of the sets not referenced by ``pairs[id_col]`` to avoid shuffling them."""
            used_slots = pairs.select(
                pmod(F.hash(id_col), lit(_FILTER_SLOTS)).alias("slot")
            ).distinct()
            sets_with_slot = self.sets.withColumn(
                "slot", pmod(F.hash("row"), lit(_FILTER_SLOTS))
            )
            return sets_with_slot.join(
                broadcast(used_slots), "slot", "left_semi"
            ).select("row", "size", "shared")

        partners = prefilter_sets("partner").toDF(
            "partner", "partner_size", "partner_shared"
        )
        paired_sets = lookup_join(
            shuffle_hash_join(prefilter_sets("row"), pairs, "row"),
            partners,
            "partner",
            ["row"],
            "inner",
            keys_from=pairs,
        )
        inputs = col("shared"), col("partner_shared")
        overlaps = with_computed_columns(
            paired_sets,
            _intersection_sizes,
            "overlap long",
            *inputs,
            block_size=_VALUES_PER_BATCH,
        )
        is_match = _meets_jaccard_threshold(
            col("overlap"), col("size") + col("partner_size"), self.percent
        )
        return overlaps.filter(is_match).select("row", "partner")


def _build_bitmaps(sets: pa.Array, bands: pa.Array) -> Columns:
    """Build bitmaps by XORing one bit per shingle, so Hamming distance never exceeds the symmetric difference size."""
    shingles, offsets = arrays.from_list_array(sets)
    widths = np.clip(2 << bands.to_numpy().astype(np.int64), _MIN_BITS, _MAX_BITS)
    starts = arrays.lengths_to_offsets(widths)
    set_idx = arrays.segment_ids(offsets)
    bits = starts[set_idx] + (shingles & widths[set_idx] - 1)
    words = np.zeros(starts[-1] // 64, np.int64)
    np.bitwise_xor.at(words, bits >> 6, 1 << (bits & 63))
    return [arrays.to_list_array(words, starts // 64)]


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, percent: int, max_candidates: int | None
) -> Iterator[Columns]:
    """Yield candidate pairs by comparing each probe with the members of its tile. All tiles must be in the same band."""
    column_names = "tile", "row", "component", "size", "rest", "n_shared"
    tile, row, component, size, suffix_length, num_shared = (
        tiles[name].to_numpy() for name in column_names
    )
    bitmaps = (
        arrays.from_list_array(tiles["bitmap"])[0]
        .view(np.uint64)
        .reshape(len(tiles), -1)
    )
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    starts = tile[members].searchsorted(tile[probes])
    counts = tile[members].searchsorted(tile[probes], "right") - starts

    for chunk in arrays.chunk_slices(
        arrays.lengths_to_offsets(counts), _VALUES_PER_BATCH // bitmaps.shape[1]
    ):
        left = np.repeat(probes[chunk], counts[chunk])
        right = members[arrays.concat_ranges(starts[chunk], counts[chunk])]
        # Positional filter: in the pool of a pair's first common shingle, the overlap cannot exceed either suffix length.
        passes_position_filter = _meets_jaccard_threshold(
            np.minimum(suffix_length[left], suffix_length[right]),
            size[left] + size[right],
            percent,
        )
        is_candidate = passes_position_filter & (component[left] != component[right])
        left = left[is_candidate]
        right = right[is_candidate]
        hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (num_shared[left] + num_shared[right] - hamming_distance) // 2
        size_sum = size[left] + size[right]
        passed = np.flatnonzero(
            _meets_jaccard_threshold(max_overlap, size_sum, percent)
        )
        passed = passed[
            np.lexsort((-max_overlap[passed] / size_sum[passed], left[passed]))
        ]
        probe_offsets = arrays.run_offsets(left[passed])
        limit = max_candidates or len(passed)
        pair_counts = np.diff(probe_offsets)
        in_top_k = arrays.places(probe_offsets) < limit
        yield row[left[passed[in_top_k]]], row[right[passed[in_top_k]]], np.repeat(
            pair_counts > limit, pair_counts
        )[in_top_k]


def _intersection_sizes(left: pa.Array, right: pa.Array) -> Columns:
    """Return the intersection size of each pair of arrays. The arrays must be sorted and non-empty."""
    pairs = ((a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right))
    return [
        [
            np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
            for a, b in pairs
        ]
    ]
