"""Per-document token counts for flat, unindexed token files, found by scanning for separators.

Files are split into blocks that tasks scan independently. A document can span many blocks, so a
prefix scan gives each block the number of preceding separators and the position of the last one.
Tasks emit only separator positions, never the tokens.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.corpus import integer_divide
from staylake.llm.steps import prefix_scan, checkpoint_and_free_shuffles

BLOCKS_PER_TASK = 16
BLOCKS_PER_BAND = 256


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Find every document in the files at ``path`` and count its tokens.

    Each file is a flat array of token ids of NumPy type ``dtype``, with ``separator`` terminating
    each document. Blocks are fetched with PyArrow range reads, so files of any size are splittable.

    Returns ``file``, ``document`` (zero-based index within the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators produce an
    empty document. Tokens after a file's last separator form an unterminated document, and bytes
    after the last complete token are ignored. Empty files and directories produce no rows.
    """
    file_tokens = integer_divide(F.col("length"), np.dtype(dtype).itemsize)
    last_block = integer_divide(F.col("file_tokens") - 1, block_tokens)
    blocks = (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file"), file_tokens.alias("file_tokens")
        )
        .where(F.col("file_tokens") > 0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    )
    num_partitions = max(
        blocks.count() // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    find_ends = partial(
        _find_document_ends, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    scanned_blocks = checkpoint_and_free_shuffles(
        blocks.repartition(num_partitions)
        .mapInArrow(
            find_ends,
            "file string, file_tokens bigint, block bigint, ends array<bigint>",
        )
        .select(
            "*",
            integer_divide(F.col("block"), BLOCKS_PER_BAND).alias("band"),
            F.size("ends").alias("documents"),
            F.array_max("ends").alias("last_end"),
        )
    )
    return _resolve_document_boundaries(
        prefix_scan(scanned_blocks, ["file"], ["block"], ["documents"], ["last_end"])
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Add ``ends`` to each block: the file-relative token offsets at which documents end."""
    bytes_per_token = np.dtype(dtype).itemsize
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            end = min(start + block_tokens, block["file_tokens"])
            fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", block["file"]))
            with fs.open_input_file(path) as file:
                token_ids = np.frombuffer(
                    file.read_at(
                        (end - start) * bytes_per_token, start * bytes_per_token
                    ),
                    dtype,
                )
            ends = start + np.flatnonzero(token_ids == separator)
            if end == block["file_tokens"] and token_ids[-1] != separator:
                ends = np.append(ends, end)
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _resolve_document_boundaries(blocks: DataFrame) -> DataFrame:
    """Derive each document's start from the previous end, which may be in any earlier block."""
    previous_end = F.coalesce("last_end_before", F.lit(-1))
    documents = F.transform(
        "ends",
        lambda end, i: F.struct(
            (F.col("documents_before") + i).alias("document"),
            (F.coalesce(F.get("ends", i - 1), previous_end) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return blocks.select("file", "file_tokens", F.inline(documents)).select(
        "file",
        "document",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("terminated"),
    )
