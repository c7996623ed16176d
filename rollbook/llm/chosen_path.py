"""Similarity join candidate generation with Chosen Path (Christiani, Pagh and Sivertsen 2018).

Each run starts with all sets in one bucket. A bucket samples, on average, 1 / threshold positions
of the MinHash sketch, and sets with the same token at a sampled position form a child bucket. A
similar pair is therefore expected to share one bucket per level, while dissimilar pairs separate
quickly. Splitting continues until a bucket is small, or too homogeneous to shrink; it is then
searched by brute force. Runs are added until a pair at the threshold is found with the target
probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Ragged, concat_ranges
from rollbook.llm.hashing import GOLDEN_RATIO_64, mix64
from rollbook.llm.shingles import SKETCH_SIZE, SKETCH_TYPE
from rollbook.llm.tiles import in_tiles, union_roots, add_block_counts
from rollbook.llm.workers import Batches, map_batches, rebatch_by_group
from rollbook.operators.frames import extend, aggregate_by, union_all
from rollbook.operators.skew import lookup_join
from rollbook.scratch import materialize, materialise_with_metrics

# A set's child paths don't depend on other sets, so each pass descends several levels before
# recounting bucket sizes.
_LEVELS_PER_PASS = 3


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds each pair with similarity at or above ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 250
    block_sets: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    def links(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id`` to ``root`` edges connecting the pairs matched by ``sketch``.

        A tile emits at most one edge per member, however many pairs it contains. The two sets in a
        matched pair either share a root, or one is the root of the other.
        """
        # Estimate the initial number of runs by assuming that buckets halve at every level.
        estimated_depth = log2(max(sets.count() / self.small_bucket, 2))
        leaves = []
        num_runs = 0
        depth = ceil(estimated_depth / _LEVELS_PER_PASS) * _LEVELS_PER_PASS
        while (required_runs := self.runs_needed(depth)) > num_runs:
            root_paths = f"transform(sequence({num_runs + 1}, {required_runs}), run -> xxhash64({self.seed}, run))"
            passes = list(self._split(sets.select("set_id", "sketch"), root_paths))
            leaves = leaves + passes
            num_runs = required_runs
            depth = len(passes) * _LEVELS_PER_PASS
        members = materialize(union_all(leaves))
        blocked = add_block_counts(members, "path", f"1 / {self.block_sets}")
        tiles = in_tiles(blocked, "path", "set_id", "sketch")
        edges = map_batches(tiles, self._brute_force, "set_id BIGINT, root BIGINT")
        return edges.union(members.filter("is_core").select("set_id", "pivot_id"))

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching positions for a candidate; uses at most 10% of the allowed miss rate."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed to reach the recall if pairs must collide down to ``depth``."""
        match_rate = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0 * (np.arange(SKETCH_SIZE + 1) >= self.least_agreement)
        for _ in range(depth):
            loss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - loss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * loss_prob
            )
        miss_probs = (
            self._agreement_chances @ (1 - survival_prob) ** runs for runs in count(1)
        )
        return next(
            runs
            for runs, miss_prob in enumerate(miss_probs, 1)
            if miss_prob <= 1 - self.recall
        )

    def _split(self, sets: DataFrame, root_paths: str) -> Iterator[DataFrame]:
        """Split buckets repeatedly, yielding the members of each pass's leaf buckets."""
        frontier = extend(sets, paths=root_paths)
        while True:
            nodes = materialize(
                map_batches(frontier, self._descend, "set_id BIGINT, path BIGINT")
            )
            bucket_sizes = materialize(
                aggregate_by(nodes, ["path"], size="count(*)").filter("size > 1")
            )
            members = materialize(
                lookup_join(nodes, bucket_sizes, ["path"], "inner").join(sets, "set_id")
            )
            large_buckets, num_mixed = materialise_with_metrics(
                self._large_buckets(members), "count_if(is_mixed)"
            )
            members = lookup_join(members, large_buckets, ["path"])
            is_core = (
                f"pivot_id IS NOT NULL AND {self._are_candidates('sketch', 'pivot')}"
            )
            leaves = extend(members.filter("is_mixed IS NOT TRUE"), is_core=is_core)
            yield leaves.select("path", "set_id", "sketch", "pivot_id", "is_core")
            if not num_mixed:
                return
            frontier = members.filter("is_mixed").selectExpr(
                *sets.columns, "array(path) AS paths"
            )
            sets = frontier.drop("paths").distinct()

    def _large_buckets(self, members: DataFrame) -> DataFrame:
        """Sample a ``pivot`` per large bucket, and set ``is_mixed`` unless a second sample matches.

        The probability that a bucket is brute-forced therefore equals the fraction of its pairs
        that are candidates, so the expected work is bounded by the number of candidate pairs.
        """
        sample_key = "struct(xxhash64(path, sketch), sketch, set_id)"
        large_members = members.filter(f"size > {self.small_bucket}")
        return aggregate_by(
            large_members,
            ["path"],
            one=f"min({sample_key})",
            other=f"max({sample_key})",
        ).selectExpr(
            "path",
            "one.set_id AS pivot_id",
            "one.sketch AS pivot",
            f"NOT {self._are_candidates('one.sketch', 'other.sketch')} AS is_mixed",
        )

    def _are_candidates(self, one: str, other: str) -> str:
        """Return a SQL predicate that checks whether two sketches match at enough positions."""
        item_size = SKETCH_TYPE.itemsize
        offsets = f"sequence(1, {SKETCH_SIZE * item_size}, {item_size})"
        is_match = f"n -> substring({one}, n, {item_size}) = substring({other}, n, {item_size})"
        return f"(size(filter({offsets}, {is_match})) >= {self.least_agreement})"

    def _descend(self, batches: Batches):
        for batch in batches:
            sketches = _to_sketch_matrix(batch)
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            set_indices = batch["paths"].value_parent_indices().to_numpy()
            for _ in range(_LEVELS_PER_PASS):
                num_children = (
                    1 / self.threshold + (mix64(paths) >> 11) / 2**53
                ).astype(np.int64)
                child_numbers = concat_ranges(
                    np.ones_like(num_children), num_children
                ).view(np.uint64)
                set_indices = np.repeat(set_indices, num_children)
                paths = np.repeat(paths, num_children)
                branch_hashes = mix64(paths + child_numbers * GOLDEN_RATIO_64)
                paths = mix64(
                    branch_hashes ^ sketches[set_indices, branch_hashes % SKETCH_SIZE]
                )
            yield batch["set_id"].take(set_indices), paths.view(np.int64)

    def _brute_force(self, batches: Batches):
        """Compare each row with the later rows in its tile, skipping already connected pairs."""
        for batch in rebatch_by_group(batches, "tile"):
            sketches = _to_sketch_matrix(batch)
            tiles = batch["tile"].to_numpy()
            sides = batch["side"].to_numpy()
            set_ids, nodes = np.unique(batch["set_id"].to_numpy(), return_inverse=True)
            roots = np.arange(len(set_ids))
            active = np.arange(len(batch))
            num_following = np.searchsorted(tiles, tiles, "right") - active - 1
            for offset in range(1, num_following.max() + 1):
                left = active = active[num_following[active] >= offset]
                left = left[sides[left] + sides[left + offset] == 0]
                left = left[roots[nodes[left]] != roots[nodes[left + offset]]]
                match_counts = (sketches[left] == sketches[left + offset]).sum(axis=1)
                left = left[match_counts >= self.least_agreement]
                roots = union_roots(roots, nodes[left], nodes[left + offset])
            is_non_root = set_ids != set_ids[roots]
            yield set_ids[is_non_root], set_ids[roots[is_non_root]]


def _to_sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return (
        Ragged.of_bytes(rows["sketch"])
        .values.view(SKETCH_TYPE)
        .reshape(-1, SKETCH_SIZE)
    )
