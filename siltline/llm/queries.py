"""Queries that run each operator on a full table from a data directory and reduce its output to counts and digests."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import struct_of
from siltline.llm.byte_level import LibraryTokenizer
from siltline.llm.columns import word_count
from siltline.llm.mixing import Mixture, cyclic_weights
from siltline.llm.pieces import PieceModel, round_trip_pieces
from siltline.llm.pseudonyms import detect_pii_kinds, pseudonymize
from siltline.llm.quality import assess_quality
from siltline.llm.scoring import score_texts
from siltline.llm.sharding import assign_shards
from siltline.llm.simhash import find_near_duplicate_groups
from siltline.llm.threshold_search import quantize, top_k_search
from siltline.llm.token_files import read_token_files, write_token_files
from siltline.llm.word_cache import read_vocabulary
from siltline.sources.datasets import get_table_size_bytes
from siltline.sources.workspace import materialize, make_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 0
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
NUM_FOLDS = 7
HELD_OUT_FOLD = 2
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
PSEUDONYM_SECRET_CONF = "spark.siltline.pseudonymSecret"

# Tables below this size per core have too few row groups to use every core, so they are repartitioned first.
_REPARTITION_THRESHOLD_BYTES = 4 << 20
_MIN_TASK_BYTES = 1 << 20

_log = logging.getLogger(__name__)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    size = get_table_size_bytes(spark, data_dir, name)
    num_partitions = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size < cores * _REPARTITION_THRESHOLD_BYTES
        else df
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from ``spark.siltline.pseudonymSecret``, or an insecure default suitable only for testing."""
    if key := spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        return key
    _log.warning(
        "%s is not set: anyone can reverse these pseudonyms", PSEUDONYM_SECRET_CONF
    )
    return "public trial key"


def build_training_mixture(docs: DataFrame, size: Column | str) -> Mixture:
    """Build a mixture 1.5 times the corpus size, with weights cycling through 5, 2, 1 and up to 2 epochs per source."""
    return Mixture(
        docs,
        cyclic_weights(*SOURCE_WEIGHTS),
        size,
        share=MIX_SIZE_RATIO,
        most_passes=MAX_EPOCHS,
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    round_trip = round_trip_pieces("text", PieceModel(read_vocabulary(PIECE_MODEL)))
    return docs.select("doc_id", round_trip.alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(trip.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of the ids and the decoded text."""
    return tokenize_documents(load_table(spark, data_dir, "documents")).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entropy-coded token files and read back each document's start offset, token count and checksum."""
    path = make_scratch_path(spark, "tokens")
    tokenizer = LibraryTokenizer(read_vocabulary(BYTE_LEVEL_TOKENIZER))
    write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer, EOS_ID)
    tokens = read_token_files(spark, path, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    docs = load_table(spark, data_dir, "documents")
    docs_with_counts = docs.select(
        "doc_id", "text", F.size(detect_pii_kinds("text")).alias("n_pseudonyms")
    )
    return pseudonymize(docs_with_counts, get_pseudonym_key(spark))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by quantized inner product, excluding self-matches."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("v")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_k_search(queries, vectors, NUM_NEIGHBOURS, vector="v", skip_own_id=True)


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mixture.

    Each input row is returned once with its own word count, even if its id is null, duplicated or shared with another
    source.
    """
    docs = load_table(spark, data_dir, "documents")
    mixture = build_training_mixture(
        materialize(docs.select("doc_id", "source", word_count("text").alias("size"))),
        "size",
    )
    join_key = struct_of(["doc_id", "source"]).alias("document")
    epoch_counts = (
        mixture.rows().groupBy(join_key).agg((F.max("epoch") + 1).alias("passes"))
    )
    enriched = (
        mixture.with_targets()
        .select("*", join_key)
        .join(epoch_counts, "document", "left")
    )
    return enriched.selectExpr(
        "doc_id", "size", "source_size", "target", "size * coalesce(passes, 0) AS taken"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, filter decision and quality probability."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed = assess_quality(load_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards balanced by byte size, keeping identical texts adjacent."""
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(
        records, NUM_SHARDS, key="text_hash", identity="doc_id", size="size"
    )
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-tree and word-count language models, both trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return score_texts(load_table(spark, data_dir, "documents"), fold != HELD_OUT_FOLD)
