"""Pack documents into training sequences: concatenate all tokens and split at a fixed length.

A document's offset in the token stream is a prefix sum computed in two passes. The first tokenises
each partition and computes offsets within it. Its output is materialised to shared storage, which
keeps the order stable even if an executor is lost. The second adds the token count of all
preceding partitions. Token data is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from arrears.llm.columns import let, encode_utf8
from arrears.llm.shipping import prepare_workers
from arrears.llm.tokens import ID_BYTES, Vocabulary, encoder, pack_token_ids
from arrears.operators.sizing import broadcast_if_small
from arrears.sources.scratch import materialize

_TOKENIZED_SCHEMA = (
    "doc_id bigint, ids binary, doc_tokens bigint, part int, before bigint"
)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids, partition id and partition-local offset (``before``)."""
    encode = encoder(vocabulary)
    end_token = pack_token_ids([vocabulary.end_id])
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        ids = pc.binary_join_element_wise(
            encode(batch["text"].cast(pa.binary())), end_token, b""
        )
        counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids.cast(batch["text"].type),
                "doc_tokens": counts,
                "part": np.full(len(ids), partition_id, np.int32),
                "before": running_total + counts.cumsum() - counts,
            }
        )
        running_total += counts.sum()
        # Workers are reused, and Arrow's allocator would otherwise retain the batch's freed memory.
        pa.default_memory_pool().release_unused()


def _split_into_chunks(
    ids: Column, doc_offset: Column, token_count: Column, seq_len: int
) -> Column:
    """Split a document starting at stream offset ``doc_offset`` into one chunk per sequence."""

    def build_chunk(sequence_id: Column) -> Column:
        start = greatest(sequence_id * seq_len - doc_offset, lit(0))
        length = least((sequence_id + 1) * seq_len - doc_offset, token_count) - start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (doc_offset + start - sequence_id * seq_len).alias("offset"),
            substring(ids, 1 + ID_BYTES * start, ID_BYTES * length).alias("ids"),
        )

    def get_sequence_id(token_offset: Column) -> Column:
        return call_function("div", token_offset, lit(seq_len))

    return transform(
        sequence(
            get_sequence_id(doc_offset), get_sequence_id(doc_offset + token_count - 1)
        ),
        build_chunk,
    )


def pack(docs: DataFrame, vocabulary: Vocabulary, seq_len: int) -> DataFrame:
    """Split documents, in read order, into chunks that fill every sequence except the last.

    Each output row holds a chunk's boundaries and tokens: ``length`` tokens of ``doc_id``, starting
    at token ``start`` of its ``doc_tokens``, placed at ``offset`` in ``sequence_id``. ``ids`` holds
    the token ids as little-endian unsigned 32-bit integers.

    Every document ends with the vocabulary's end id; a null or empty text has only that token.
    Long documents span as many sequences as needed. Every row is packed, even if its id is null or
    duplicated. Other columns are not read, and empty input produces empty output.
    """
    if seq_len < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), encode_utf8("text").alias("text"))
    tokenized = materialize(
        texts.mapInArrow(
            partial(_tokenize_batches, vocabulary=vocabulary), _TOKENIZED_SCHEMA
        )
    )
    # The unpartitioned window below has only one row per first-pass task.
    partition_totals = tokenized.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    partition_offsets = materialize(
        partition_totals.select("part", preceding_tokens.alias("shift"))
    )
    doc_offset = expr("shift + before")
    token_count = col("doc_tokens")
    chunks = let(
        col("ids"),
        lambda ids: _split_into_chunks(ids, doc_offset, token_count, seq_len),
    )
    docs_with_offsets = tokenized.join(broadcast_if_small(partition_offsets), "part")
    return docs_with_offsets.select("doc_id", "doc_tokens", inline(chunks))


def assemble_sequences(chunks: DataFrame, seq_len: int, pad_id: int) -> DataFrame:
    """Aggregate ``pack`` output into one row per sequence, with padded ``ids`` and ``boundaries``."""
    chunk_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk_struct)).alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, ID_BYTES * seq_len, lit(pack_token_ids([pad_id]))).alias(
            "ids"
        ),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )
