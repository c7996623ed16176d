"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated, so exact duplicates are never compared.
2. The Chosen Path search connects sets that are likely to be similar into candidate groups.
3. Within each group, exact similarities are computed from the full texts: first against the pivot
   of a large group, then tile by tile. A set is only sent to the tiles of its search neighbours.
   Each tile returns per-set link counts and a spanning forest, never the individual pairs.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rollbook.llm.arrays import find_run_starts
from rollbook.llm.chosen_path import ChosenPathSearch
from rollbook.llm.corpus import ROW_KEY, rows_with_keys, select_texts
from rollbook.llm.shingles import (
    compute_minhash,
    count_pairwise_overlaps,
    build_shingle_sets,
    jaccard_similarity,
)
from rollbook.llm.tiles import in_tiles, union_roots, add_block_counts
from rollbook.llm.workers import (
    Batches,
    map_batches,
    rebatch_by_text_size,
    rebatch_by_group,
)
from rollbook.operators.components import connected_components
from rollbook.operators.frames import extend, aggregate_by
from rollbook.operators.skew import lookup_join
from rollbook.scratch import IterationCheckpointer, materialize

_BLOCK_SHINGLES = 500_000


def find_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Link rows with a Jaccard similarity of at least ``search.threshold`` and cluster them.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``n_links``, ``kept`` and ``row_key`` per row.
    ``class_id`` is the cluster's smallest id (nulls last), and exactly one row with that id is kept.
    ``n_links`` counts the other rows linked to this one, including exact duplicates. There are no
    false positives, and each true link is found with a probability of at least ``search.recall``.

    Case and ASCII punctuation are ignored. A text with fewer than ``shingle_words`` words only
    matches texts with the same words, and a text with no words only matches its exact duplicates.
    Null text is treated as empty.
    """
    # Jaccard distance is a metric, so sets within half the maximum distance of a pivot are linked
    # to each other by the triangle inequality.
    return _cluster_documents(
        docs, search, shingle_words, (1 + search.threshold) / 2 + 1e-12
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each cluster, with all its columns.

    Link counts aren't needed, so sets linked to the same pivot aren't compared with each other.
    """
    clusters = _cluster_documents(docs, search, shingle_words, search.threshold)
    return rows_with_keys(docs, clusters.filter("kept"))


def _cluster_documents(
    docs: DataFrame, search: ChosenPathSearch, width: int, core_threshold: float
) -> DataFrame:
    """Cluster documents as described in ``find_near_duplicates``.

    Sets with a similarity of at least ``core_threshold`` to the same pivot are assumed to be linked.
    """
    texts = select_texts(docs, f"{ROW_KEY} AS row_key")
    sketches = materialize(_compute_sketches(texts, width))
    shingle_sets = aggregate_by(
        sketches, ["digest", "shingles", "sketch"], first="min(rank)", copies="count(*)"
    )
    shingle_sets = materialize(
        extend(shingle_sets, set_id="monotonically_increasing_id()")
    )

    links = materialize(search.links(shingle_sets))
    candidates = _assign_cores(
        _get_candidates(shingle_sets, texts, links), search, width, core_threshold
    )
    verified = materialize(
        _verify_candidates(candidates, _build_neighbourhoods(links), search, width)
    )

    components = connected_components(verified, "set_id", "root").toDF(
        "set_id", "component"
    )
    linked = aggregate_by(verified, ["set_id"], partners="sum(partners)").join(
        components, "set_id"
    )
    duplicates = shingle_sets.drop("sketch").join(linked, "set_id", "left")
    duplicates = duplicates.filter("copies > 1 OR partners > 0")
    duplicates = materialize(
        extend(duplicates, class_key="coalesce(component, set_id)")
    )
    clusters = aggregate_by(
        duplicates, ["class_key"], keeper="min(first)", size="sum(copies)"
    )
    duplicates = materialize(
        lookup_join(duplicates, materialize(clusters), ["class_key"])
    )
    return lookup_join(
        sketches.select("digest", "rank"), duplicates, ["digest"]
    ).selectExpr(
        "rank.doc_id",
        "coalesce(keeper, rank).doc_id AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(keeper, rank).row = rank.row AS kept",
        "rank.row_key",
    )


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's shingle set ``digest``, size and MinHash ``sketch``, and a unique ``rank``."""

    def sketch_batches(batches: Batches):
        for batch in rebatch_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], width)
            sketches = [
                compute_minhash(shingles).tobytes() for shingles in shingle_sets
            ]
            digests = [*map(xxh3_128_digest, shingle_sets)]
            yield batch["doc_id"], batch["row_key"], digests, [
                *map(len, shingle_sets)
            ], sketches

    schema = (
        "doc_id BIGINT, row_key STRING, digest BINARY, shingles BIGINT, sketch BINARY"
    )
    rank_expr = "struct(doc_id IS NULL AS no_id, doc_id, row_key, monotonically_increasing_id() AS row)"
    return extend(map_batches(texts, sketch_batches, schema), rank=rank_expr).drop(
        "doc_id", "row_key"
    )


def _get_candidates(
    shingle_sets: DataFrame, texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the sets linked by the search, with their hit count (``finds``), ``group`` and ``text``."""
    groups = connected_components(links, "set_id", "root").toDF("set_id", "group")
    occurrences = groups.unionByName(links, allowMissingColumns=True)
    candidates = aggregate_by(
        occurrences, ["set_id"], group="max(group)", finds="count(*)"
    ).dropna()
    candidates = shingle_sets.select(
        "set_id", "first.row_key", "copies", "shingles"
    ).join(candidates, "set_id")
    return (
        texts.drop("doc_id")
        .dropDuplicates(["row_key"])
        .join(candidates, "row_key")
        .drop("row_key")
    )


def _build_neighbourhoods(links: DataFrame) -> DataFrame:
    """Assign each root and its linked sets to a neighbourhood, identified by ``circle``.

    Every pair found by the search shares a neighbourhood.
    """
    return links.selectExpr(
        "explode(array(set_id, root)) AS set_id", "root AS circle"
    ).distinct()


def _assign_cores(
    candidates: DataFrame, search: ChosenPathSearch, width: int, core_threshold: float
) -> DataFrame:
    """Add ``is_core`` and ``pivot_id``. A large group's pivot is the set with the most search hits."""

    @F.arrow_udf("BOOLEAN")
    def is_core(text: pa.Array, pivot: pa.Array) -> pa.Array:
        flags = np.zeros(len(text), bool)
        pairs = pa.record_batch(
            {"text": text, "pivot": pivot, "place": np.arange(len(text))}
        )
        for batch in rebatch_by_text_size([pairs.drop_null()]):
            shingle_sets = (
                build_shingle_sets(batch[name], width) for name in ("text", "pivot")
            )
            flags[batch["place"]] = (
                np.fromiter(map(jaccard_similarity, *shingle_sets), float)
                >= core_threshold
            )
        return pa.array(flags)

    checkpointer = IterationCheckpointer()
    candidates = checkpointer.store(candidates)
    pivot_expr = "max(struct(finds, set_id, text))"
    groups = aggregate_by(candidates, ["group"], size="count(*)", top=pivot_expr)
    large_groups = groups.filter(f"size > {search.block_sets}")
    pivots = materialize(
        large_groups.selectExpr("group", "top.set_id AS pivot_id", "top.text AS pivot")
    )
    flagged = lookup_join(candidates, pivots, ["group"]).withColumn(
        "is_core", is_core("text", "pivot")
    )
    return checkpointer.store(flagged.drop("pivot"))


def _verify_candidates(
    candidates: DataFrame, circles: DataFrame, search: ChosenPathSearch, width: int
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity.

    Returns one row per linked set and tile or core, with the set's ``root`` in that tile or core
    and the number of rows linked to it there (``partners``).
    """

    def verify_batches(batches: Batches):
        for batch in rebatch_by_group(rebatch_by_text_size(batches), "tile"):
            shingle_sets = build_shingle_sets(batch["text"], width)
            ids, sides, copies = (
                batch[name].to_numpy() for name in ("set_id", "side", "copies")
            )
            sizes, roots, link_counts = (
                np.array([*map(len, shingle_sets)]),
                ids.copy(),
                np.zeros_like(ids),
            )
            for start, stop in pairwise(
                [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                tile = slice(start, stop)
                intersections = count_pairwise_overlaps(shingle_sets[tile])
                unions = np.add.outer(sizes[tile], sizes[tile]) - intersections
                is_tile_pair = np.add.outer(sides[tile], sides[tile]) == 0
                adjacency = is_tile_pair & (intersections / unions >= search.threshold)
                link_counts[tile] = adjacency @ copies[tile]
                roots[tile] = ids[tile][
                    union_roots(np.arange(stop - start), *np.nonzero(adjacency))
                ]
            yield [column[link_counts > 0] for column in (ids, roots, link_counts)]

    load_expr = (
        f"least(greatest(1 / {search.block_sets}, shingles / {_BLOCK_SHINGLES}), 1)"
    )
    members = add_block_counts(
        candidates, "group", load_expr, core_rows="sum(if(is_core, copies, 0))"
    )
    core_links = members.filter("is_core").selectExpr(
        "set_id", "pivot_id", "core_rows - copies"
    )
    tiles = in_tiles(members, "group", "set_id", "copies", "text", circles=circles)
    return map_batches(
        tiles, verify_batches, "set_id BIGINT, root BIGINT, partners BIGINT"
    ).union(core_links)
