"""Store token ids as raw binary shards, with a minimal perfect hash index for lookup by document id.

Store layout:

- ``ids/N.bin``: raw little-endian unsigned token ids. Documents are sorted by id across shards, in order of N.
- ``index/N.bin``: a minimal perfect hash function for the keys in index partition N, followed by one
  ``INDEX_RECORD_DTYPE`` record per slot. The record's fingerprint is used to reject keys that were never stored.
- ``keys/``: the stored document keys as Parquet, since a perfect hash cannot enumerate its keys.
- ``manifest.json``: the token id dtype and the counts. It is written last, so its presence marks a complete store.

A lookup takes a few small reads from one index partition and one read from a shard, regardless of store size.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from obsflow.llm.batches import slice_by_weight
from obsflow.llm.copies import add_copy_index
from obsflow.llm.encoding import Encoder, smallest_id_dtype
from obsflow.llm.perfect_hash import (
    GatherFn,
    PerfectHash,
    build_perfect_hash,
    make_bytes_gather,
)
from obsflow.llm.tables import read_documents
from obsflow.operators.joins import with_join_hint
from obsflow.sources.files import resolve_filesystem, qualify_path, replacing
from obsflow.sources.scratch import materialize, new_scratch_folder

# ``offset`` is the token offset within the shard; ``start`` is the token offset within the whole store.
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
        ("n_tokens", "<u4"),
    ]
)
_LOCATION_FIELDS = INDEX_RECORD_DTYPE.names[1:]
_SPARK_HASH_SEED = 42
_BYTES_AT_ONCE = 4 * 2**20
_MIN_SHARD_BYTES = 2**20
_LEADING_BYTES = 8


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store, keyed by document id and ``copy`` number (0 unless the id is duplicated)."""

    folder: str
    id_type: str
    end_id: int
    shards: int
    index_parts: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at a URI that includes its scheme, such as ``file://``. Does not require a Spark session."""
        with _open_file(folder, "manifest.json") as manifest:
            return cls(folder=folder, **json.loads(manifest.read()))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including ``end_id``, or ``None`` if absent. Does not require a Spark session."""
        key = str(copy) if doc_id is None else f"{copy}:{doc_id}"
        part = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) >> 1
        ) % self.index_parts
        with _open_file(self.folder, _index_path(part)) as index_file:
            matched_indices, records = _lookup_records(
                _make_file_gather(index_file), [key]
            )
        if not len(matched_indices):
            return None
        with _open_file(self.folder, _shard_path(records["shard"][0])) as shard:
            return self._ids_at(
                shard, int(records["offset"][0]), int(records["n_tokens"][0])
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys").select("doc_id", "copy")

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Add ``shard``, ``offset``, ``start`` and ``n_tokens`` to (``doc_id``, ``copy``) keys, dropping unknown keys."""
        keys_df = keys_df.select("doc_id", "copy")

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loaded_part, gather = None, None
            for part, rows in _split_batches_by_column(batches, "part"):
                if part != loaded_part:
                    with _open_file(self.folder, _index_path(part)) as index_file:
                        loaded_part, gather = part, make_bytes_gather(index_file.read())
                matched_indices, records = _lookup_records(
                    gather, rows["key"].to_pylist()
                )
                locations = {
                    name: records[name].astype(np.int64) for name in _LOCATION_FIELDS
                }
                yield pa.record_batch(
                    {
                        name: rows[name].take(matched_indices)
                        for name in ("doc_id", "copy")
                    }
                    | locations
                )

        partitioned_df = (
            _add_index_partition(keys_df, self.index_parts)
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        return partitioned_df.mapInArrow(
            probe_index,
            _extend_schema(keys_df, dict.fromkeys(_LOCATION_FIELDS, "long")),
        )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Like ``locate``, but also read each document's token ``ids`` as little-endian unsigned 32-bit integers."""
        locations_df = self.locate(keys_df)

        def fetch_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_rows in _split_batches_by_column(batches, "shard"):
                chunks = slice_by_weight(
                    4 * shard_rows["n_tokens"].to_numpy(), _BYTES_AT_ONCE
                )
                with _open_file(self.folder, _shard_path(shard_id)) as shard:
                    for rows in (shard_rows[chunk] for chunk in chunks):
                        spans = zip(
                            rows["offset"].to_pylist(), rows["n_tokens"].to_pylist()
                        )
                        token_ids = [
                            self._ids_at(shard, *span).astype("<u4").tobytes()
                            for span in spans
                        ]
                        yield rows.append_column(
                            "ids", pa.array(token_ids, pa.binary())
                        )

        partitioned_df = locations_df.repartitionById(
            self.shards, col("shard").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            fetch_token_ids, _extend_schema(locations_df, {"ids": "binary"})
        )

    def _ids_at(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        item_size = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(count * item_size, offset * item_size), self.id_type, count
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 64 * 2**20,
    keys_per_part: int = 2**16,
) -> TokenStore:
    """Tokenize every row into a new store, with about ``shard_bytes`` of text per shard.

    The tokenizer adds no special tokens, and ``end_id`` is appended to each document. A null or empty text is
    stored as just ``end_id``, and texts are never truncated. Document ids are integers or strings; null is a valid
    id and sorts last. Rows with duplicate ids are all stored, across multiple shards if needed, as copies 0, 1, ...
    ordered by text prefix and then text hash. Other columns are ignored, and empty input gives an empty store. Task
    retries are idempotent: they write the same bytes to the same path.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = smallest_id_dtype(tokenizer_json, end_id)
    parallelism = spark.sparkContext.defaultParallelism
    text = coalesce(make_valid_utf8(text_col), lit("")).cast("binary")
    texts_df = docs.select(col(id_col).alias("doc_id"), text.alias("text"))
    num_documents, total_bytes = texts_df.agg(
        F.count("*"), coalesce(F.sum(length("text")), lit(0))
    ).first()
    shards = max(
        math.ceil(total_bytes / shard_bytes),
        min(total_bytes // _MIN_SHARD_BYTES, parallelism),
        1,
    )
    parts = max(math.ceil(num_documents / keys_per_part), min(shards, parallelism))

    locations_df = _write_shards(
        texts_df, folder, shards, tokenizer_json, id_type, end_id
    )
    num_tokens = _write_index(locations_df, folder, parts)
    last_shard = locations_df.agg(F.max("shard")).first()[0] or 0
    store = TokenStore(
        folder, id_type, end_id, last_shard + 1, parts, num_documents, num_tokens
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    _write_file(folder, "manifest.json", json.dumps(manifest, indent=2).encode())
    return store


def summarize_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Read all documents via the index and return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``copy``."""
    stored_df = store.read(store.keys(spark))
    return stored_df.selectExpr(
        "doc_id",
        "start",
        "length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "copy",
    )


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer (vocabulary size 50,257) in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _write_shards(
    texts_df: DataFrame,
    folder: str,
    shards: int,
    tokenizer_json: str,
    id_type: str,
    end_id: int,
) -> DataFrame:
    """Range-partition by document id, stream each partition into one shard, and return each document's location."""
    spark = texts_df.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, id_type, end_id)
        shard_id = TaskContext.get().partitionId()
        (filesystem, root), tokens_written = resolve_filesystem(folder), 0
        with replacing(filesystem, f"{root}/{_shard_path(shard_id)}") as shard:
            for batch in batches:
                for chunk in slice_by_weight(
                    pc.binary_length(batch["text"]).to_numpy(), _BYTES_AT_ONCE
                ):
                    token_ids, counts = encoder.encode(batch["text"][chunk])
                    shard.write(token_ids)
                    (
                        offsets,
                        tokens_written,
                    ) = tokens_written + counts.cumsum() - counts, tokens_written + len(
                        token_ids
                    )
                    locations = {
                        "shard": np.full(len(counts), shard_id),
                        "offset": offsets,
                        "n_tokens": counts,
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk]} | locations
                    )

    # Range partitioning never splits equal keys. Break ties on text and input partition so a skewed id can span shards.
    tiebreaker = struct(
        substring("text", 1, _LEADING_BYTES), xxhash64("text"), spark_partition_id()
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_df = (
        texts_df.withColumn("tie", tiebreaker)
        .repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    location_types = dict.fromkeys(("shard", "offset", "n_tokens"), "long")
    location_schema, keys_schema = (
        _extend_schema(texts_df.select("doc_id"), types)
        for types in (location_types, location_types | {"copy": "long"})
    )

    # Write an empty keys table first so that an existing store causes a failure before any shard is overwritten.
    spark.createDataFrame([], keys_schema).limit(0).write.parquet(f"{folder}/keys")
    locations_df = materialize(
        sorted_df.mapInArrow(encode_partition, location_schema), "places"
    )
    add_copy_index(locations_df, "doc_id", "shard", "offset").write.parquet(
        f"{folder}/keys", mode="append"
    )
    return spark.read.schema(keys_schema).parquet(f"{folder}/keys")


def _write_index(places: DataFrame, folder: str, parts: int) -> int:
    """Build each index partition in a single task from the document locations, and return the total token count."""
    spark = places.sparkSession
    shard_sizes = (
        places.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = (
        shard_sizes["size"].to_numpy().cumsum() - shard_sizes["size"].to_numpy()
    )
    offsets_df = with_join_hint(
        spark.createDataFrame(
            pa.table({"shard": shard_sizes["shard"], "before": shard_offsets})
        ),
        "shard-starts",
    )
    entries_df = _add_index_partition(
        places.join(offsets_df, "shard").selectExpr("*", "before + offset AS start"),
        parts,
    )

    def write_index_partition(
        part: tuple[pa.Scalar], _: pa.Table, rows: pa.Table
    ) -> pa.Table:
        digests = _hash_keys(rows["key"].to_pylist())
        serialized_hash = build_perfect_hash(digests)
        slots = PerfectHash.open(make_bytes_gather(serialized_hash)).slots(digests)
        records = np.zeros(len(rows), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = digests[:, 1]
        for name in _LOCATION_FIELDS:
            records[name][slots] = rows[name].to_numpy()
        _write_file(
            folder, _index_path(part[0].as_py()), serialized_hash + records.tobytes()
        )
        return pa.table({"tokens": [int(records["n_tokens"].sum())]})

    # Write empty index partitions too, so that a missing file is always an error.
    token_counts_df = (
        spark.range(parts)
        .groupBy("id")
        .cogroup(entries_df.groupBy("part"))
        .applyInArrow(write_index_partition, "tokens long")
    )
    return token_counts_df.agg(F.sum("tokens")).first()[0]


def _lookup_records(
    gather: GatherFn, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in an index partition, along with their records."""
    perfect_hash = PerfectHash.open(gather)
    digests = _hash_keys(keys)
    slots = perfect_hash.slots(digests)
    candidate_indices = np.flatnonzero(slots >= 0)
    records = gather(slots[candidate_indices], INDEX_RECORD_DTYPE, perfect_hash.size)
    is_match = records["fingerprint"] == digests[candidate_indices, 1]
    return candidate_indices[is_match], records[is_match]


def _hash_keys(keys: Sequence[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys), "<u8"
    ).reshape(-1, 2)


def _make_file_gather(file: pa.NativeFile) -> GatherFn:
    def gather(indices: np.ndarray, dtype: np.dtype, start: int) -> np.ndarray:
        items = [
            file.read_at(dtype.itemsize, start + index * dtype.itemsize)
            for index in indices.tolist()
        ]
        return np.frombuffer(b"".join(items), dtype)

    return gather


def _add_index_partition(keys_df: DataFrame, parts: int) -> DataFrame:
    key = concat_ws(":", col("copy").cast("string"), col("doc_id").cast("string"))
    return keys_df.withColumns(
        {"key": key, "part": shiftrightunsigned(xxhash64(key), 1) % parts}
    )


def _extend_schema(df: DataFrame, column_types: dict[str, str]) -> StructType:
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    ).schema.toNullable()


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by ``column`` wherever its value changes, yielding (value, slice) pairs."""
    for batch in batches:
        for value, start, count in zip(
            *np.unique(batch[column].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(value), batch.slice(start, count)


def _shard_path(shard_id: int) -> str:
    return f"ids/{shard_id:08d}.bin"


def _index_path(part: int) -> str:
    return f"index/{part:08d}.bin"


def _open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{root}/{name}")


def _write_file(folder: str, name: str, content: bytes) -> None:
    filesystem, root = resolve_filesystem(folder)
    with replacing(filesystem, f"{root}/{name}") as stream:
        stream.write(content)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store with end token 0, then read them back and summarize each document."""
    docs = read_documents(spark, data_dir)
    folder = new_scratch_folder(spark, "tokens")
    return summarize_store(
        spark, write_token_store(docs, folder, default_tokenizer_file(), end_id=0)
    )
