"""Production configuration for the corpus queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, size

from arrears.llm.columns import split_words
from arrears.llm.mixing import MixtureLevel, Mixture
from arrears.llm.tokens import Vocabulary

NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SEQUENCE_TOKENS = 4096

# Documents have no domain column, so derive it from the source. Unlisted sources default to web.
DOMAIN_EXPR = """CASE
    WHEN source IN ('src1', 'src2', 'src3') THEN 'encyclopedias'
    WHEN source IN ('src4', 'src5', 'src6', 'src7', 'src8') THEN 'books'
    WHEN source IN ('src9', 'src10', 'src11', 'src12') THEN 'forums'
    ELSE 'web' END"""

# The token budget equals the corpus size, and each document is sampled at most twice. Sources are
# weighted equally.
MIXTURE = Mixture(
    levels=(
        MixtureLevel(
            DOMAIN_EXPR,
            {"web": 0.45, "books": 0.25, "encyclopedias": 0.15, "forums": 0.15},
        ),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, others=0.02
        ),
        MixtureLevel("source"),
    ),
    epochs=2,
)


def count_budget_tokens() -> Column:
    """Count a document's words as its tokens for the mixture budget, so no tokenizer is needed."""
    return size(split_words(col("text"))).cast("bigint")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the packing tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(f"{tokenizer_dir}/word_bpe_49k.json", end_id=2, by_word=True)
