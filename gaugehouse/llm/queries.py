"""Queries that run each operator on a full table with default settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, length, lit, xxhash64

from gaugehouse.llm.context_mixing import score_texts, train_mixer
from gaugehouse.llm.corpus import in_fold, read_corpus_table
from gaugehouse.llm.jaccard import build_jaccard_join
from gaugehouse.llm.language import identify_languages, train_identifier
from gaugehouse.llm.mixing import MixConfig, cyclic_weights, mix_sources
from gaugehouse.llm.neighbours import build_index, nearest_neighbours
from gaugehouse.llm.packing import chunk_documents, pack_pieces
from gaugehouse.llm.quality import BASE_POLICY, apply_policy, build_rule_ledger
from gaugehouse.llm.sharding import assign_shards
from gaugehouse.llm.texts import small_batches
from gaugehouse.llm.tokenization import TokenizerFile
from gaugehouse.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from gaugehouse.llm.unigram import count_tokens, compute_unigram_scores
from gaugehouse.operators.joins import salted_join
from gaugehouse.operators.skew import find_hot_keys
from gaugehouse.workspace import stage

# This fold is excluded from training so that it can be used for evaluation.
HELD_OUT_FOLD = 2
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7

SHARDS = 16
QUERY_STRIDE = 100
STANDARD_MIX_CONFIG = MixConfig(cyclic_weights([1, 2, 3]), shards=SHARDS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 4-word shingles and a Jaccard threshold of 0.85."""
    return (
        build_jaccard_join(read_corpus_table(spark, data_dir), width=4, threshold=0.85)
        .components()
        .drop("n_rows")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    return classify_toxicity(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``toxicity_scores`` for the given DataFrames."""
    held_out = in_fold(HELD_OUT_FOLD, CLASSIFIER_FOLDS)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 1,024-token sequences, with a checksum of its token ids."""
    chunks = chunk_documents(read_corpus_table(spark, data_dir), TokenizerFile.read())
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out fold."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(HELD_OUT_FOLD, CLASSIFIER_FOLDS)
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and the unigram baseline."""
    return compare_language_models(read_corpus_table(spark, data_dir))


def compare_language_models(docs: DataFrame) -> DataFrame:
    """Compute ``language_model_scores`` for the given DataFrame.

    Each row is scored on its own text, even if its id is duplicated. A row with a null id belongs to no fold: it is
    scored but excluded from training, and its ``held_out`` is null.
    """
    held_out = in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    train_docs = docs.filter(~held_out)
    hashed_docs = docs.withColumn("text_hash", xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    with small_batches(docs.sparkSession):
        scored = _compute_mixer_scores(hashed_docs, train_docs)
        counts = count_tokens(train_docs)
        baseline = compute_unigram_scores(hashed_docs, counts, carry=["text_hash"])
    baseline = baseline.withColumnRenamed("log10_probability", "base_score")
    mixer_scores = scored.dropDuplicates(join_keys)
    return salted_join(
        baseline,
        mixer_scores,
        join_keys,
        find_hot_keys(docs, ["doc_id"]),
        "inner",
        nulls_match=True,
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def _compute_mixer_scores(hashed_docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Train a mixer and return its staged scores, releasing the model's memory afterwards."""
    mixer = train_mixer(train_docs)
    scored = stage(score_texts(hashed_docs, mixer, carry=["text_hash"]), "mixer-scores")
    mixer.predictors.release()
    return scored


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and outcomes under the base and current policies."""
    return apply_policy(build_rule_ledger(read_corpus_table(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of those whose id is a multiple of ``QUERY_STRIDE``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(queries, build_index(embeddings), k=10).withColumnRenamed(
        "distance", "score"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are fixed in number and balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    summaries = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(stage(summaries, "summaries"), SHARDS).select(
        *summaries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with the target for its source."""
    placements = mix_sources(
        read_corpus_table(spark, data_dir), STANDARD_MIX_CONFIG, carry=["doc_id"]
    ).placed()
    sampled_words = (col("size") * count("shard")).alias("taken")
    per_row = placements.groupBy("row_key", "doc_id", "size", "source_size", "target")
    return per_row.agg(sampled_words, F.min("shard").alias("first_shard")).drop(
        "row_key"
    )
