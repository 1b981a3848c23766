"""Write and read a corpus as a single stream of token ids in compressed binary shards.

The output folder contains `shards/*.pfor` and a Parquet table, `manifest`, with the columns `file`, `first_token`,
`n_tokens`, `n_docs` and `n_bytes`. The manifest is written last and is the source of truth for which shards are
committed. Documents never span shards. Each shard has this little-endian layout:

    data: `block_codec` blocks, with the last block padded by repeating its final token id
    block index: the file offset of each block and of the end of the data (8 bytes each)
    document index: per document, doc_id (8 bytes), null flag (1) and end token offset within the shard (8)
    footer: block count and document count (8 bytes each), then the magic bytes `PFORTOK1`
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.files import HadoopPath
from channelmill.llm.block_codec import BLOCK_SIZE, decode_blocks, encode_blocks
from channelmill.llm.documents import (
    to_binary_array,
    sizes_to_offsets,
    select_keyed_texts,
    split_batches,
    slice_by_size,
)
from channelmill.llm.tokens import TOKENIZE_BATCH_BYTES, Tokenization
from channelmill.settings import SHUFFLE_TASKS

_MAGIC = b"PFORTOK1"
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("mark", "S8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("end", "<i8")])
_TOKENS_PER_READ = 2**20

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    percentile: float = 0.9,
    shard_tokens: int = 2**28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every row, write the tokens to `folder` in ascending document id order, and return the manifest.

    Each block is packed at the bit width that fits `percentile` of its token ids. A shard is closed soon after it
    reaches `shard_tokens`. A null or empty text yields only the end-of-document token. Null ids sort last, the text
    hash breaks ties between rows that share an id, and duplicate rows are all written. Fails if `folder` already
    has a manifest.

    Each task streams one range partition into uniquely named files, so failed or retried tasks leave only orphan
    files that the manifest does not list. pyarrow must be able to open the folder from the executors.
    """
    if not 0 < percentile <= 1:
        raise ValueError("The percentile must be above 0 and at most 1.")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col).select("doc.*", "text")
    sort_keys = F.asc_nulls_last("doc_id"), F.asc("text_hash")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(
        partial(
            _write_shards,
            _shard_dir_uri(spark, folder),
            tokenization,
            percentile,
            shard_tokens,
        ),
        "file string, n_tokens bigint, n_docs bigint, n_bytes bigint",
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest = shards.withColumn("first_token", first_token)
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids` (32-bit little-endian)."""
    shards = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    return shards.repartition(SHUFFLE_TASKS.get(spark)).mapInArrow(
        partial(_read_shards, _shard_dir_uri(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class ShardReader:
    """Random-access reader for an open shard. It needs no Spark session, so training jobs can use it directly."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or file.read_at(len(_MAGIC), file.size() - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("This is not a complete shard of token ids.")
        n_blocks, n_docs, _ = np.frombuffer(
            file.read_at(_FOOTER_DTYPE.itemsize, footer_offset), _FOOTER_DTYPE
        ).item()
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_docs
        index = file.read_at(index_size, footer_offset - index_size)
        self._block_starts = np.frombuffer(index, "<i8", n_blocks + 1)
        doc_index = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["no_id"].copy()
        )
        self.doc_bounds = np.append(0, doc_index["end"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids at positions [`start`, `stop`), fetching only the blocks that contain them."""
        if not 0 <= start < stop <= self.doc_bounds[-1]:
            raise IndexError(f"The shard has no ids from {start} to {stop}.")
        offsets = self._block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0])), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def _shard_dir_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", HadoopPath(spark, f"{folder}/shards").uri())


def _write_shards(
    folder: str,
    tokenization: Tokenization,
    percentile: float,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(base_path)
    encoder = tokenization.encoder()
    text_batches = split_batches(batches, min(TOKENIZE_BATCH_BYTES, shard_tokens))
    encoded = (
        (batch["doc_id"], *encoder.encode(batch["text"])) for batch in text_batches
    )
    for shard_idx, first_batch in enumerate(encoded):
        filename = f"{TaskContext.get().partitionId():010}-{shard_idx:010}-{uuid.uuid4().hex}.pfor"
        with filesystem.open_output_stream(f"{base_path}/{filename}") as stream:
            stats = _write_shard(
                stream, chain([first_batch], encoded), percentile, shard_tokens
            )
        yield pa.RecordBatch.from_pylist([{"file": filename, **stats}])


def _write_shard(
    stream: pa.NativeFile,
    encoded: Iterator[EncodedBatch],
    percentile: float,
    shard_tokens: int,
) -> dict[str, int]:
    """Write batches until the shard reaches `shard_tokens` or `encoded` is exhausted, and return the shard's stats."""
    block_sizes = []
    doc_entries = []
    pending_ids = np.zeros(0, "<u4")
    n_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(
                np.pad(ids, (0, -len(ids) % BLOCK_SIZE), "edge"), percentile
            )
            stream.write(data)
            block_sizes.append(sizes)

    for doc_ids, ids, offsets in encoded:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(False),
            n_tokens + offsets[1:],
        ]
        doc_entries.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        n_tokens += len(ids)
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
        if n_tokens >= shard_tokens:
            break
    write_blocks(pending_ids)
    block_starts = sizes_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    doc_index = np.concatenate(doc_entries)
    for section in (
        block_starts,
        doc_index,
        np.array((len(block_starts) - 1, len(doc_index), _MAGIC), _FOOTER_DTYPE),
    ):
        stream.write(section.tobytes())
    return {"n_tokens": n_tokens, "n_docs": len(doc_index), "n_bytes": stream.tell()}


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{base_path}/{entry['file']}") as file:
            reader = ShardReader(file)
            for doc_slice in slice_by_size(
                np.diff(reader.doc_bounds), _TOKENS_PER_READ
            ):
                offsets = reader.doc_bounds[doc_slice.start : doc_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
