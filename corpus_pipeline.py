"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where `docs` is the previous stage's output and `sf_dir`
is the source table directory. All but the last stage preserve the input columns, whatever their
names. Every stage accepts nulls in any column and texts of any length, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm import exact_dedup, mixing, packing, simhash, toxicity
from marketloom.llm.corpus import read_corpus_table
from marketloom.llm.queries import SOURCE_WEIGHTS, train_toxicity_tagger
from marketloom.runtime import resolve_output_dir
from marketloom.session import build_session
from marketloom.sources.folders import list_completed_outputs
from marketloom.sources.sinks import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on the stored labels.

    Null and empty texts are kept.
    """
    return toxicity.drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty.

    Keeps the longest text, breaking ties by the smallest id.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Texts are linked if their SimHashes are within Hamming distance 2. Null and blank texts all
    have the same SimHash, so they form one cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, radius=2)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each at most three times.

    Blank documents are dropped, and rows are deduplicated on id, text and source.
    """
    return mixing.mix_sources(docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including repeats, a position in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final stage's output.

    Each stage writes Parquet to ``out_dir/<stage>``, which the next stage reads. `out_dir` defaults
    to a new directory under the cluster's checkpoint directory. Pass the directory of an
    interrupted run on the same tables to resume from the first incomplete stage.
    """
    out_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    completed = list_completed_outputs(spark, out_dir)
    for name, stage in STAGES:
        if name in completed:
            docs = spark.read.parquet(f"{out_dir}/{name}")
        else:
            docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
            completed = []
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the results of the stages")
    options = parser.parse_args()
    run(build_session(), options.source, options.out)


if __name__ == "__main__":
    main()
