"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Every stage
except the last preserves its input columns. Null text is treated as empty, IDs are nullable, and
empty input produces empty output.

``run`` returns the packing plan, which assigns each document chunk to a sequence. ``build_corpus`` writes
the token IDs, persists the output of every stage, and can resume after a failure:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foliowatch.llm.decontamination import drop_leaking_documents
from foliowatch.llm.pii import train_corpus_tagger, mask_personal_data
from foliowatch.llm.quality import keep_good_documents
from foliowatch.llm.queries import (
    MIN_QUALITY,
    build_packing_plan,
    quality_model,
    read_table,
    build_training_sequences,
)
from foliowatch.llm.simhash import SimHashConfig, drop_near_duplicates
from foliowatch.scratch import IterationCheckpointer, temporary_scratch
from foliowatch.session import build_session
from foliowatch.sinks.folder import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    return keep_good_documents(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    masked = mask_personal_data(docs, train_corpus_tagger(docs))
    return (
        masked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per sequence with its token IDs and document start offsets."""
    return build_training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage."""
    checkpointer = IterationCheckpointer(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_scratch(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each cleaning stage's result, then ``sequences``, under ``output`` and return the row counts.

    Each stage's directory is published atomically, and stages whose directory exists are skipped.
    Rerunning therefore resumes an interrupted job, and different input requires a different ``output``.
    """
    output_folder = Folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in [*STAGES[:-1], ("sequences", pack_with_ids)]:
        if not output_folder.has(name):
            with temporary_scratch(spark):
                output_folder.publish(
                    name, stage(spark, docs, sf_dir).write.format("parquet")
                )
        docs = spark.read.parquet(output_folder.child(name))
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Build a corpus and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mask and pack documents."
    )
    parser.add_argument(
        "data", help="folder of documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    for name, row_count in build_corpus(
        build_session(), args.data, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
