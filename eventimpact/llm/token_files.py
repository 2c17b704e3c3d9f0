"""Read and write a corpus as compressed token ids, in ascending doc_id order.

The ``blocks`` directory holds one file, or *shard*, per doc_id range. Each row is a range-coded
block of complete documents (see ``range_coder``), along with their ids and lengths. Parquet is the
container format, so Spark commits the files safely on any file system and readers can skip to a
document. The ``shards`` directory stores each shard's global token offset. It is written last and
so also serves as the completion marker.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, substring

from eventimpact.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    split_by_weight,
)
from eventimpact.llm.documents import text_or_empty
from eventimpact.llm.range_coder import decode_block, encode_block
from eventimpact.llm.tokenizing import PieceTokenizer
from eventimpact.settings import get_shuffle_partitions

BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_tokens bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, code binary"
)
SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Blocks are already compressed. Small row groups limit writer and reader memory use.
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
# Bytes of text per tokenizer batch. Larger batches have proportionally fewer new words.
TOKENIZER_BATCH_BYTES = 6 << 20
# Length of the text prefix in the partition key, which lets a skewed id span shards. A longer key
# would only enlarge Spark's range partitioning sample; rows are ordered by full text either way.
SHARD_KEY_CHARACTERS = 64


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_token_id: int = 2,
    block_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``eos_token_id`` and write the ids to the new directory ``path``.

    ``tokenizer_file`` only needs to be readable on the driver. A block ends no later than the
    document that reaches ``block_tokens``, so a very long document produces an oversized block.

    A null text is treated as empty and yields only the EOS token. All rows are written, including
    duplicates. Rows with the same id are ordered by text, and null ids sort last. Other columns are
    ignored. Empty input produces a complete corpus with no blocks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
        tokenizer = tokenizer_broadcast.value.setdefault(
            "tokenizer", PieceTokenizer(tokenizer_broadcast.value["definition"])
        )
        return _encode_shard(batches, tokenizer, eos_token_id, block_tokens)

    id_order = asc_nulls_last("doc_id")
    text_prefix = substring("text", 1, SHARD_KEY_CHARACTERS)
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .repartitionByRange(get_shuffle_partitions(spark), id_order, text_prefix)
        .sortWithinPartitions(id_order, "text")
    )
    sorted_docs.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
        **PARQUET_WRITE_OPTIONS
    ).parquet(f"{path}/blocks")
    tokenizer_broadcast.destroy()

    shard_tokens = F.sum("n_tokens")
    shard_start = F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    shards = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("shard")
    shards = shards.agg(
        shard_start.alias("shard_start"), shard_tokens.alias("shard_tokens")
    )
    shards.write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents under ``path`` as (doc_id, start, n_tokens, ids) rows.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the job with ``CorruptBlockError``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # Safe to broadcast: there is only one shard per write task.
    shards = broadcast(spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards"))
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    blocks_with_offsets = blocks.join(shards, "shard").select(
        start, "doc_ids", "lengths", "code"
    )
    return blocks_with_offsets.mapInArrow(_decode_blocks, DOCUMENT_SCHEMA)


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: PieceTokenizer,
    eos_token_id: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    tokens_written = 0
    for batch in split_batches(batches, TOKENIZER_BATCH_BYTES):
        ids, lengths = tokenizer.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(lengths), eos_token_id)
        lengths = lengths + 1
        offsets = lengths_to_offsets(lengths)
        for start, end in split_by_weight(lengths, block_tokens):
            block = ids[offsets[start] : offsets[end]]
            yield pa.record_batch(
                {
                    "shard": shard,
                    "start_in_shard": [tokens_written],
                    "n_tokens": [len(block)],
                    "doc_ids": _to_single_list_array(batch["doc_id"][start:end]),
                    "lengths": _to_single_list_array(pa.array(lengths[start:end])),
                    "code": [encode_block(block)],
                }
            )
            tokens_written += len(block)


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, encoded_block in zip(*batch.columns):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(
                        decode_block(encoded_block.as_py()), offsets
                    ).cast(pa.binary()),
                }
            )
