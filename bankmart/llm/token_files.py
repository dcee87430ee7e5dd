"""Write and read a corpus as binary files of token ids.

A dataset is a directory of shards (see ``shards``) plus a ``manifest``, a Parquet table with each
shard's ``file``, ``documents``, ``tokens`` and ``start``. Each task attempt uses unique file names.
The manifest is written last and lists only files from attempts that Spark commits, so losing an
executor cannot corrupt the dataset or duplicate documents.
"""

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.shards import ShardReader, ShardWriter, open_file
from bankmart.llm.tasks import WorkerSingleton, split_ranges_by_size, slice_batches
from bankmart.llm.tokenizing import TextEncoder, WordEncoder
from bankmart.operators.ordering import add_running_aggregates
from bankmart.runtime import get_shuffle_partitions, store
from bankmart.sources.files import Location

SHARD_TOKENS = 2**24

_WRITE_BYTES = 2**23
_READ_TOKENS = 2**19
_SHARD_FIELDS = "file string, documents long, tokens long"
_DOCUMENT_FIELDS = (
    "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
)

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``dataset_dir`` must be accessible to the executors and must not already contain a dataset. Set
    ``by_word`` for a tokenizer that discards whitespace; see ``WordEncoder``. A shard is closed at
    a document boundary once it reaches ``shard_tokens`` or its partition is exhausted.

    Every row is written without truncation. Null text is treated as empty, null ids sort last and
    ties are broken by text. Empty input produces a dataset with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    location = Location(spark, dataset_dir)
    manifest = location / "manifest"
    if manifest.exists():
        raise FileExistsError(manifest.path)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        spark, WordEncoder if by_word else TextEncoder, tokenizer_json
    )
    id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(get_shuffle_partitions(spark), id_order)
        .sortWithinPartitions(id_order, "text")
    )
    write_partition = partial(
        _write_shards, location.uri, encoder, end_id, shard_tokens
    )
    with store(sorted_docs.mapInArrow(write_partition, _SHARD_FIELDS)) as shards:
        manifest_df = add_running_aggregates(
            shards.rows, [], ["file"], totals={"start": F.col("tokens")}
        )
        manifest_df.write.parquet(manifest.path)


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset's shards into a DataFrame with one row per document.

    ``start`` is the document's global token offset. ``ids`` and ``n_tokens`` include the end token,
    and ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """
    location = Location(spark, dataset_dir)
    manifest_df = spark.read.parquet((location / "manifest").path).select(
        "file", "start"
    )
    repartitioned_df = manifest_df.repartition(get_shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(
        partial(_read_shards, location.uri), _DOCUMENT_FIELDS
    )


def _write_shards(
    uri: str, encoder: WorkerSingleton, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for shard_index, shard in enumerate(
        _build_shards(encoder, end_id, shard_tokens, batches)
    ):
        file_name = f"tokens-{partition_id:07}-{shard_index:05}-{attempt_id}.s8b"
        shard.save(f"{uri}/{file_name}")
        entry = {
            "file": file_name,
            "documents": shard.documents,
            "tokens": shard.tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _build_shards(
    encoder: WorkerSingleton, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[ShardWriter]:
    shard = ShardWriter()
    for batch in slice_batches(batches, "text", min(_WRITE_BYTES, shard_tokens)):
        encoded = encoder.get().encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        shard.add(batch["doc_id"], np.diff(offsets) + 1, ids)
        if shard.tokens >= shard_tokens:
            yield shard
            shard = ShardWriter()
    if shard.documents:
        yield shard


def _read_shards(uri: str, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{uri}/{entry['file']}") as file:
            shard = ShardReader(file)
            for start, stop in split_ranges_by_size(
                np.diff(shard.bounds), _READ_TOKENS
            ):
                yield _read_document_batch(shard, start, stop, entry["start"])


def _read_document_batch(
    shard: ShardReader, start: int, stop: int, shard_offset: int
) -> pa.RecordBatch:
    offsets = shard.bounds[start : stop + 1]
    ids = shard.tokens(offsets[0], offsets[-1]).astype("<i4")
    batch_offsets = offsets - offsets[0]
    doc_ids = shard.doc_ids[start:stop].tolist()
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids + [None] * (stop - start - len(doc_ids)), pa.int64()
            ),
            "start": shard_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(ids[begin:end])
                for begin, end in zip(batch_offsets, batch_offsets[1:])
            ],
            "ids": pa.ListArray.from_arrays(batch_offsets.astype(np.int32), ids),
        }
    )
