"""BPE encoding via a distinct-word lookup table, and decoding via a token piece table.

Spark pre-tokenizes the texts at boundaries that no token spans. Each distinct word in the corpus
is tokenized once, and its ids are joined back to the word's positions. The most common words are
hot keys, so they are broadcast; all other words go through a shuffle join.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from staylake.llm.arrays import Lists, sizes_to_offsets, row_ranges
from staylake.llm.corpus import DOCUMENT_KEY, select_keyed_documents
from staylake.llm.steps import checkpoint_and_free_shuffles

# Only words within these limits count as common, which caps each entry at about 100 bytes.
COMMON_WORD_BYTES = 32
COMMON_WORD_TOKENS = 12

# Below this count, shuffling a word's occurrences is cheaper than broadcasting the word.
COMMON_WORD_OCCURRENCES = 4

# Each lookup rehashes all common words, so it uses much larger chunks than the other steps.
BYTES_PER_LOOKUP = 1 << 24
WORDS_PER_CHUNK = 1 << 18
WORDS_PER_TOKENIZER_CALL = 4096


def load_tokenizer(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> Tokenizer:
    """Load a ``tokenizers`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The tokenizer must split its input like those of GPT-2 and CLIP: before whitespace, and
    between letters and punctuation.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    decode: bool = False,
    max_common_words: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    If ``decode`` is set, add a ``decoded`` column matching the output of ``decode_documents``
    without transferring the ids again. ``max_common_words`` limits how many words are broadcast
    and does not affect the result.

    Returns one row per input row, including duplicates and null ids. Null text yields no tokens.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    keep_whitespace = _preserves_whitespace(tokenizer)
    docs = select_keyed_documents(docs).select(
        *DOCUMENT_KEY, "doc_id", _pre_tokenize(keep_whitespace).alias("words")
    )
    words = F.col("words") if keep_whitespace else F.split("words", " ")
    word_table = checkpoint_and_free_shuffles(
        build_word_table(docs.select(F.explode_outer(words).alias("word")), tokenizer)
    )
    is_common = _common_word_filter(word_table, max_common_words)
    common_words = (
        word_table.where(is_common).toArrow().sort_by([("occurrences", "descending")])
    )
    by_rank = _broadcast_column(spark, common_words["word"])

    rare_ids = checkpoint_and_free_shuffles(
        docs.mapInArrow(
            partial(_extract_rare_words, by_rank=by_rank),
            "doc bigint, variant int, words array<string>",
        )
        .select(*DOCUMENT_KEY, F.posexplode("words").alias("position", "word"))
        .join(word_table.where(~is_common).hint("merge"), "word")
        .select(*DOCUMENT_KEY, "position", "ids")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    ranks = docs.mapInArrow(
        partial(_append_word_ranks, by_rank=by_rank),
        "doc bigint, variant int, doc_id bigint, ranks binary",
    )
    assemble = partial(
        _assemble_token_ids,
        common_ids=_broadcast_column(spark, common_words["ids"]),
        pieces=(
            spark.sparkContext.broadcast(build_piece_table(tokenizer))
            if decode
            else None
        ),
    )
    return ranks.join(rare_ids.hint("merge"), DOCUMENT_KEY, "left").mapInArrow(
        assemble, "doc_id bigint, ids array<int>" + ", decoded string" * decode
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``ids``, including special tokens.

    Ids are looked up map-side in the broadcast piece table, so no shuffle is needed.
    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_ranges(
                pc.list_value_length(batch["ids"]), WORDS_PER_CHUNK
            ):
                texts = _join_pieces(
                    _filter_known_ids(batch["ids"][row_slice], pieces.value[0]),
                    *pieces.value,
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": texts}
                )

    token_ids = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return token_ids.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def build_word_table(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` with its number of ``occurrences`` and its token ``ids``."""
    tokenizer_json = words.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable parallelism because each task has one core. Disable the word cache because the
        # words are distinct and the cache would outlive the task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer_json.value)
        encoder.model._resize_cache(0)
        for batch in batches:
            for start in range(0, len(batch), WORDS_PER_TOKENIZER_CALL):
                chunk = batch.slice(start, WORDS_PER_TOKENIZER_CALL)
                encodings = encoder.encode_batch_fast(
                    chunk["word"].to_pylist(), False, False
                )
                ids = pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                )
                yield chunk.append_column("ids", ids)

    return (
        words.groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .mapInArrow(encode_batches, "word string, occurrences bigint, ids array<int>")
    )


def build_piece_table(tokenizer: Tokenizer) -> tuple[pa.Array, bytes]:
    """Return the bytes of each piece, indexed by token id, and the separator between pieces."""
    pieces = [
        tokenizer.id_to_token(id_)
        for id_ in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    if tokenizer.decoder is None:
        return pa.array(pieces, pa.binary()), b" "
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(
            "Only tokenizers with a byte-level decoder or none can be decoded"
        )

    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 256)}
    piece_bytes = [
        (
            bytes(map(char_to_byte.get, piece))
            if piece and char_to_byte.keys() >= set(piece)
            else piece
        )
        for piece in pieces
    ]
    return pa.array(piece_bytes, pa.binary()), b""


def _common_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent eligible words.

    The cutoff comes from a log-scale frequency histogram with eight buckets per power of two.
    """
    is_short = (F.octet_length("word") <= COMMON_WORD_BYTES) & (
        F.size("ids") <= COMMON_WORD_TOKENS
    )
    eligible = is_short & (F.col("occurrences") >= COMMON_WORD_OCCURRENCES)
    bucket = F.floor(8 * F.log2("occurrences"))
    for bucket_id, count in sorted(
        word_table.where(eligible).groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) < 0:
            return eligible & (bucket > bucket_id)
    return eligible


def _preserves_whitespace(tokenizer: Tokenizer) -> bool:
    return tokenizer.encode("a b").ids != tokenizer.encode("a \n b").ids


def _pre_tokenize(keep_whitespace: bool) -> Column:
    """Split ``text`` into words whose concatenated tokens equal the tokens of the full text.

    Splits before a space or newline, and between a lowercase letter and a period or comma. Finer
    splits are left to the tokenizer, whose Unicode tables may differ from the JVM's. With
    ``keep_whitespace``, returns an array of words with their leading whitespace. Otherwise returns
    one space-delimited string, which is several times cheaper to transfer to Python.
    """
    text = F.coalesce("text", F.lit(""))
    if keep_whitespace:
        return F.split(text, r"(?=[ \n])(?<=\P{IsWhite_Space})|(?=[.,])(?<=\p{Ll})")
    return F.regexp_replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), r"[.,](?<=\p{Ll}.)", " $0"
    )


def _broadcast_column(spark: SparkSession, column: pa.ChunkedArray) -> Broadcast:
    """Broadcast a compressed column, since executors keep copies on disk and in each worker."""
    sink = pa.BufferOutputStream()
    feather.write_feather(pa.table({"column": column}), sink, compression="zstd")
    return spark.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _read_broadcast_column(column: Broadcast) -> pa.Array:
    table = feather.read_table(pa.BufferReader(column.value), use_threads=False)
    return table["column"].combine_chunks()


def _look_up_word_ranks(
    batches: Iterator[pa.RecordBatch], by_rank: Broadcast
) -> Iterator[tuple[pa.RecordBatch, pa.Array, Lists]]:
    """Yield (rows, words, ranks) per chunk. Common words rank from 1; rare words get rank 0."""
    common_words = _read_broadcast_column(by_rank)
    for batch in batches:
        is_list = pa.types.is_nested(batch["words"].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(
            batch["words"]
        )
        for lookup_slice in row_ranges(lengths, BYTES_PER_LOOKUP):
            chunk = batch[lookup_slice]
            words = chunk["words"] if is_list else pc.split_pattern(chunk["words"], " ")
            indices = pa.ListArray.from_arrays(
                words.offsets, pc.index_in(words.values, common_words)
            )
            pa.default_memory_pool().release_unused()
            sizes = pc.list_value_length(words)
            for row_slice in row_ranges(sizes, WORDS_PER_CHUNK):
                ranks = indices[row_slice].flatten().fill_null(-1).to_numpy() + 1
                offsets = sizes_to_offsets(sizes[row_slice].to_numpy())
                yield chunk[row_slice].drop_columns("words"), words[
                    row_slice
                ].flatten(), Lists(ranks, offsets)


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], by_rank: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk, words, ranks in _look_up_word_ranks(batches, by_rank):
        is_rare = ranks.values == 0
        rare_words = Lists(words.filter(is_rare), ranks.where(is_rare).offsets)
        yield chunk.select(DOCUMENT_KEY).append_column("words", rare_words.to_arrow())


def _append_word_ranks(
    batches: Iterator[pa.RecordBatch], by_rank: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk, _, ranks in _look_up_word_ranks(batches, by_rank):
        yield chunk.append_column("ranks", _encode_varints(ranks))


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], common_ids: Broadcast, pieces: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Merge common and rare token ids in word order. ``rare_ids`` must be sorted by position."""
    common = _read_broadcast_column(common_ids).cast(pa.list_(pa.int32()))
    for batch in batches:
        lookup_table = pa.concat_arrays(
            [common, batch["rare_ids"].flatten().cast(common.type)]
        )
        rare_offset = len(common)
        for row_slice in row_ranges(pc.binary_length(batch["ranks"]), WORDS_PER_CHUNK):
            ranks = _decode_varints(batch["ranks"][row_slice])
            indices = ranks.values - 1
            rare_count = np.count_nonzero(ranks.values == 0)
            indices[indices < 0] = rare_offset + np.arange(rare_count)
            rare_offset += rare_count
            ids_by_word = lookup_table.take(indices)
            ids = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(ranks.offsets), ids_by_word.values
            )
            decoded = {"decoded": _join_pieces(ids, *pieces.value)} if pieces else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
            )


def _filter_known_ids(ids: pa.ListArray, pieces: pa.Array) -> pa.ListArray:
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
    tokens = Lists(ids.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes))
    in_vocab = np.append(pieces.is_valid().to_numpy(zero_copy_only=False), False)
    return tokens.where(in_vocab[np.clip(tokens.values, -1, len(pieces))]).to_arrow()


def _join_pieces(ids: pa.ListArray, pieces: pa.Array, separator: bytes) -> pa.Array:
    pieces_by_row = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
    texts = pc.binary_join(pieces_by_row, separator).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_varints(ranks: Lists) -> pa.Array:
    """Encode ranks as base-128 varints, reducing the shuffle to about a third of the text size."""
    max_bytes = max(int(ranks.values.max(initial=0)).bit_length() + 6, 7) // 7
    shifted = ranks.values[:, None] >> np.arange(0, 7 * max_bytes, 7, dtype=np.int32)
    has_continuation = shifted > 127
    emit_mask = shifted > 0
    emit_mask[:, 0] = True
    data = ((shifted.astype(np.uint8) & 127) | (has_continuation.view(np.uint8) << 7))[
        emit_mask
    ]
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)[ranks.offsets].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(packed: pa.Array) -> Lists:
    rows = packed.to_pylist()
    data = np.frombuffer(b"".join(rows), np.uint8)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    byte_counts = np.diff(starts)
    ranks = (data[starts[:-1]] & 127).astype(np.int64)
    for byte_idx in range(1, byte_counts.max(initial=0)):
        indices = np.flatnonzero(byte_counts > byte_idx)
        ranks[indices] |= (data[starts[indices] + byte_idx] & 127).astype(
            np.int64
        ) << 7 * byte_idx
    return Lists(
        ranks, np.searchsorted(starts, sizes_to_offsets([len(row) for row in rows]))
    )
