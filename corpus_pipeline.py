"""Preprocess raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage but
the last filters rows without modifying them and preserves any extra columns; the last returns one
row per sequence. Empty input produces empty output.

When run as a script, it writes the sequences to the given directory and resumes an interrupted run.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.language_id import fit_language_classifier, filter_by_language_score
from rollbook.llm.mixing import select_mixed_rows, compute_temperature_shares
from rollbook.llm.packing import pack_by_retrieval
from rollbook.llm.queries import BYTE_VOCABULARY, vocabulary_path
from rollbook.llm.stages import run_stages
from rollbook.scratch import new_scratch_location
from rollbook.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no majority score for any labelled language.

    Rows with a null ``lang`` are excluded from training but are still classified by their text.
    """
    return filter_by_language_score(docs, fit_language_classifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    Null is treated as a separate source.
    """
    return select_mixed_rows(docs, compute_temperature_shares(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences. Null text yields only the end token."""
    return pack_by_retrieval(docs, vocabulary_path(BYTE_VOCABULARY), end_id=0)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    return spark.read.parquet(
        run_stages(spark, STAGES, sf_dir, new_scratch_location(spark))
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory and print the path of the sequences."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--corpus", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    parser.add_argument(
        "--keep-all", action="store_true", help="keep every stage's result"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    print(run_stages(build_session(), STAGES, args.corpus, args.output, args.keep_all))


if __name__ == "__main__":
    main()
