"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. The first stage drops null and empty texts, the second
drops duplicate rows, and empty input gives empty output. See the operators for other edge cases.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from arrears.llm import recipe
from arrears.llm.frames import wrap_row_struct, unwrap_row_struct
from arrears.llm.mixing import sample_mixture
from arrears.llm.packing import pack
from arrears.llm.passages import remove_repeated_passages
from arrears.llm.quality import drop_low_quality
from arrears.llm.queries import read_corpus_table
from arrears.llm.simhash import drop_near_duplicates
from arrears.sources.scratch import materialize

# A second epoch would reintroduce duplicates right after deduplication, so meet the mixture
# weights by downsampling to 80% of the tokens instead.
MIXTURE = replace(recipe.MIXTURE, share=0.8, epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars``, and drop emptied documents."""
    deduplicated_df = remove_repeated_passages(
        wrap_row_struct(docs, doc_id=col("doc_id"), text=col("text"))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(removed_words = 0, row.n_chars, length(text))"
        )
    return unwrap_row_struct(
        deduplicated_df.where("removed_words = 0 OR text <> ''"), **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to their domain, language and source weights."""
    input_columns = {name: col(name) for name in ("doc_id", "text", "lang", "source")}
    return unwrap_row_struct(
        sample_mixture(
            wrap_row_struct(docs, **input_columns),
            MIXTURE,
            recipe.count_budget_tokens(),
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into full-length sequences, returning checksummed segments."""
    segments_df = pack(docs, recipe.load_vocabulary(), recipe.SEQUENCE_TOKENS)
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
