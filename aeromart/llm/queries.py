"""Predefined reports that each run one corpus operator over a folder of Parquet tables.

The folder contains ``documents``, ``labels`` and ``embeddings``. Large outputs are reported as
digests so that runs can be compared; call the operators directly for the texts, ids and spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import (
    byte_bpe,
    hard_negatives,
    language,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    spot_signatures,
    substrings,
    token_counts,
    toxicity,
    vector_codes,
)
from aeromart.llm.corpus import to_valid_utf8, words
from aeromart.llm.tokenizing import get_tokenizer_path
from aeromart.llm.training import fold

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEPARATOR_ID = 1
FLAG_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(
        get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.round_trip(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other vectors for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k=20)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and report words removed and a digest of the remaining text."""
    kept_text = F.array_join(words(to_valid_utf8("kept_text")), " ")
    return substrings.remove_duplicate_passages(_read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    documents = _read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    model = toxicity.train(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _with_predictions(toxicity.score(documents, model), held_out)


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return packing_layout(_read_documents(spark, folder), tokenizer_dir)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return their chunks, with a checksum in place of the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_documents(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEPARATOR_ID,
        carry=lambda chunks: chunks.select(
            "doc_id", "start", "length", checksum, "doc_tokens"
        ),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    metadata = [name for name in documents.columns if name == "n_chars"]
    model = quality.train(documents, labels, metadata=metadata)
    return _with_predictions(quality.score(documents, model), held_out)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum id in each document's connected component at Jaccard similarity >= 0.8."""
    return spot_signatures.find_duplicate_groups(_read_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document entity counts by kind, an entity span digest and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return personal_data.detect_pii(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.ENTITY_RECOGNIZERS
        ],
        F.sha2(
            format_spans(filter_spans(*personal_data.ENTITY_RECOGNIZERS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify(
        documents, language.train(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 16-byte code, per-vector and per-label error, and a codebook digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compressed = vector_codes.compress(vectors)
    return vector_codes.with_label_error(compressed.codes).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.digest()).alias("codebooks_sha256"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    rules = token_counts.CountingRules.from_file(
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return token_counts.count(_read_documents(spark, folder), rules).drop("text")


def training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five positives, each with ten hard negatives, for every vector id divisible by 100."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold_index: int, of: int) -> Column:
    """Return whether ``doc_id`` is in the given fold. Null ids belong to no fold."""
    return fold(F.col("doc_id"), of).eqNullSafe(fold_index)


def _with_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= FLAG_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
