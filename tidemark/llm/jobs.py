"""Built-in corpus jobs. Each takes (spark, data_dir) and processes full Parquet tables.

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars), `embeddings` (vec_id,
embedding) and `conversations` (conv_id, turn, role, text). TOKENIZER_DIR points to the tokenizers.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.dataset import read
from tidemark.llm import (
    bpe,
    chat,
    language,
    licenses,
    packing,
    quality,
    sharding,
    top_k,
)
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.substring_dedup import remove_duplicate_spans

NUM_SHARDS = 24
DUPLICATE_SIMILARITY = 0.85
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards with equal row counts and return the assignments."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long paragraphs and spans, keeping first occurrences and reporting removals."""
    return remove_duplicate_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at a similarity threshold of 0.85 and flag the documents to keep."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), DUPLICATE_SIMILARITY
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vector = top_k.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its quality filter result."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.quality_report(docs).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with each speaker in turn as the assistant, with loss masks."""
    return chat.rotate_perspectives(read(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    codec = bpe.BytePairCodec(bpe.get_tokenizer_path(BYTE_TOKENIZER))
    return bpe.encode_texts(docs, codec, decode_again=True).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each chunk with its token ids."""
    codec = bpe.BytePairCodec(bpe.get_tokenizer_path(WORD_TOKENIZER))
    return packing.pack(docs, codec, SEQUENCE_TOKENS, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return pack_for_training(read(spark, data_dir, "documents")).drop("token_ids")


def get_job_sql(name: str) -> str:
    """Return the DuckDB SQL that computes a job's result from views of the same tables."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
