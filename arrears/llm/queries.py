"""Queries that run each corpus operator on a full table under ``source``, with ``recipe`` settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
)

from arrears.llm import recipe
from arrears.llm.columns import encode_utf8
from arrears.llm.language_id import identify_languages, train_language_model
from arrears.llm.licenses import scan_licenses
from arrears.llm.mixing import sample_mixture
from arrears.llm.packing import pack
from arrears.llm.passages import remove_repeated_passages
from arrears.llm.quality import BASE_RULES, evaluate_quality
from arrears.llm.sharding import assign_hilbert_shards
from arrears.llm.simhash import find_near_duplicate_groups
from arrears.llm.top_k import to_fixed_point, top_inner_products
from arrears.llm.warc import read_index, read_records, write_archive
from arrears.sources.scratch import materialize, new_scratch_path


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot, with data skipping on any metadata column.

    Shards are balanced by byte size, so ``law`` is ``bytes``. Changing the shard count would move
    every shard boundary, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, source).select(
        "doc_id",
        (length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        *recipe.SHARD_DIMENSIONS,
    )
    return assign_hilbert_shards(
        docs, recipe.SHARD_DIMENSIONS, recipe.NUM_SHARDS, col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Sample the production mixture, returning each sample's leaf, token count and epoch."""
    docs = read_corpus_table(spark, source).select(
        "doc_id",
        expr(recipe.DOMAIN_EXPR).alias("domain"),
        "lang",
        "source",
        recipe.count_budget_tokens().alias("tokens"),
    )
    return sample_mixture(materialize(docs), recipe.MIXTURE, col("tokens"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 5 other embeddings by fixed-point inner product for every 50th id."""
    vectors = read_corpus_table(spark, source, "embeddings").select(
        "vec_id", to_fixed_point(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` of training for evaluation."""
    held_out = crc32(encode_utf8(col("doc_id").cast("string"))) % 5 == 0
    docs = read_corpus_table(spark, source).withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics, its rule violations, and whether it is kept.

    ``base_failed`` flags documents that are too short or too repetitive regardless of the rule set.
    """
    evaluated = evaluate_quality(
        read_corpus_table(spark, source).select("doc_id", "text")
    ).drop("text")
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    return evaluated.withColumns(
        {"base_failed": base_failed, "broken_rules": array_join("broken_rules", ",")}
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed training sequences."""
    docs = read_corpus_table(spark, source)
    checksum = crc32("ids").alias("ids_crc32")
    chunks = pack(docs, recipe.load_vocabulary(tokenizer_dir), recipe.SEQUENCE_TOKENS)
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages repeated from earlier documents, and report how much was removed."""
    return remove_repeated_passages(
        read_corpus_table(spark, source).select("doc_id", "text")
    )


def archived_pages(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive (temporary by default) and read back its record metadata."""
    archive = archive or new_scratch_path(spark)
    write_archive(read_corpus_table(spark, source, "pages"), archive)
    return read_records(read_index(spark, archive), archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's canonical digest, full-text license match and declared licenses."""
    scanned = scan_licenses(read_corpus_table(spark, source))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
