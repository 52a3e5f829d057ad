"""From raw documents to packed training sequences: toxicity, quality rules, near duplicates, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs``, and returns the next stage's input. All but the
last preserve the schema of ``docs``, including extra columns. Null text is treated as empty, and empty input produces
empty output. The first two stages treat duplicate rows identically; the third counts them as one document.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gaugehouse.llm.corpus import in_fold, read_corpus_table
from gaugehouse.llm.jaccard import drop_near_duplicates
from gaugehouse.llm.mixing import mix_sources
from gaugehouse.llm.packing import assemble_sequences, pack_documents
from gaugehouse.llm.quality import filter_by_policy
from gaugehouse.llm.queries import (
    CLASSIFIER_FOLDS,
    HELD_OUT_FOLD,
    SHARDS,
    STANDARD_MIX_CONFIG,
)
from gaugehouse.llm.sharding import assign_shards, write_shards
from gaugehouse.llm.tokenization import TokenizerFile
from gaugehouse.llm.toxicity import drop_toxic, train_toxicity
from gaugehouse.session import build_session
from gaugehouse.workspace import releasing_shuffles, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(HELD_OUT_FOLD, CLASSIFIER_FOLDS)
    )
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including empty ones."""
    return filter_by_policy(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are all kept."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the standard mix, in shuffled shards. Each document appears zero to three times."""
    return mix_sources(docs, STANDARD_MIX_CONFIG).shuffled().select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position in the training sequences. Every copy of a document is packed."""
    return pack_documents(docs, TokenizerFile.read()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its padded sequences as shuffled shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument("--shards", type=int, default=SHARDS)
    args = parser.parse_args()
    packed_df = run(
        SparkSession.getActiveSession() or build_session("corpus-pipeline"), args.input
    )
    write_shards(
        assign_shards(assemble_sequences(packed_df), args.shards, key=["sequence_id"]),
        args.output,
    )


if __name__ == "__main__":
    main()
