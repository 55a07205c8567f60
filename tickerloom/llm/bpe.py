"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

A first pass aggregates the hashes of all content-defined chunks. Each shared chunk is assigned to
one document and encoded once. Its tokens are joined back to the documents that contain it, which
encode their remaining chunks and repair the chunk boundaries. To handle skew, such as a chunk in a
third of all documents, partial aggregation reduces each chunk to one row per task and a salted join
distributes its tokens. Texts are shuffled once, compressed. Duplicates of a document, as in a
multi-epoch mix, need no chunk exchange: they are adjacent after the shuffle and are encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b, sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tickerloom.llm.batches import Kernel, apply_kernel, slice_batches
from tickerloom.llm.byte_pairs import (
    ChunkEncoder,
    Vocabulary,
    split_content_defined_chunks,
)
from tickerloom.llm.texts import sanitise_text
from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpointed

MEAN_CHUNK_BYTES = 512


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``.

    The ids match the tokenizers library with ``add_special_tokens=False``; added tokens that appear
    literally in the text are recognised. Null or empty text produces an empty array. Other columns
    are preserved, unless named ``ids``. Duplicate rows and rows with a null ``doc_id`` are encoded
    normally. Nothing is truncated, and empty input returns an empty DataFrame.
    """
    return ChunkedCorpus(documents, vocabulary, mean_chunk_bytes).encoded()


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including added tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    return apply_kernel(ids, partial(_make_decode_kernel, vocabulary.pieces), "string")


def compute_round_trip_digests(
    ids: Column, vocabulary: Vocabulary, keep_ids: bool = False
) -> Column:
    """Return a struct of ``n_tokens`` and the hex digests ``ids_sha256`` and ``decoded_sha256``.

    Ids are hashed in the format training jobs read: little-endian unsigned 32-bit integers. With
    ``keep_ids`` the struct also includes ``ids``. Selecting them from the struct lets Spark run the
    encoding and this step in one Python worker.
    """
    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    fields |= {"ids": "array<int>"} if keep_ids else {}

    def make_digest_kernel(pieces: list[bytes]) -> Kernel:
        decode_arrays = _make_decode_kernel(pieces)

        def compute_digests(id_arrays: pa.ListArray) -> pa.Array:
            packed_ids = (row.values.to_numpy().astype("<u4") for row in id_arrays)
            texts = (text.as_buffer() for text in decode_arrays(id_arrays))
            digests = [
                [sha256(data).hexdigest() for data in column]
                for column in (packed_ids, texts)
            ]
            columns = [id_arrays.value_lengths().cast("int64"), *digests, id_arrays]
            return pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

        return compute_digests

    schema = ", ".join(map(" ".join, fields.items()))
    return apply_kernel(ids, partial(make_digest_kernel, vocabulary.pieces), schema)


class ChunkedCorpus:
    """Builds the query plans that deduplicate chunks across the documents of a DataFrame.

    The join keys are two short hashes: ``label`` for a chunk and ``route`` for a document. After
    the join, tokens are looked up by cryptographic digest, so a key collision only shuffles unused
    tokens.
    """

    def __init__(
        self, documents: DataFrame, vocabulary: Vocabulary, mean_bytes: int
    ) -> None:
        self._settings = vocabulary, mean_bytes
        doc_key = xxhash64("doc_id", "text").alias("route")
        chunk_keys = apply_kernel(
            sanitise_text(), lambda: partial(_labels, mean_bytes), "array<bigint>"
        )
        chunk_keys_df = checkpointed(
            documents.select(doc_key, chunk_keys.alias("labels"))
        )
        self._uses = chunk_keys_df.select("route", explode("labels").alias("label"))
        compressed_text = apply_kernel(
            sanitise_text(), _make_compress_kernel, "binary"
        ).alias("packed")
        self._texts = documents.select(
            doc_key, struct("*").dropFields("text").alias("row"), compressed_text
        )

    def shared_chunks(self) -> DataFrame:
        """Return ``label``, ``digest`` and packed ``tokens`` for chunks in multiple documents."""
        owners_df = self._uses.groupBy("label").agg(
            F.min("route").alias("route"), F.max("route").alias("last_route")
        )
        shared_df = owners_df.filter("route < last_route")
        assignments_df = shared_df.groupBy("route").agg(
            collect_list("label").alias("own")
        )
        schema = "label bigint, digest binary, tokens binary"
        owner_texts_df = self._texts.join(assignments_df, "route")
        # Duplicate rows get the same chunk assignments, so deduplicate the output.
        return owner_texts_df.mapInArrow(
            partial(_encode_assigned_chunks, *self._settings), schema
        ).distinct()

    def encoded(self) -> DataFrame:
        """Return the encoded documents, as described in :func:`encode`."""
        shared_tokens = collect_set(struct("digest", "tokens")).alias("known")
        doc_chunks_df = salted_join(self._uses, self.shared_chunks(), ["label"])
        shared_tokens_df = doc_chunks_df.groupBy("route").agg(shared_tokens)
        ids = apply_kernel(
            struct("packed", "known"),
            partial(_make_assemble_kernel, *self._settings),
            "array<int>",
        )
        joined_df = self._texts.join(shared_tokens_df, "route", "left")
        return joined_df.select(col("row").withField("ids", ids).alias("row")).select(
            "row.*"
        )


def _digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _chunk_hash_key(chunk: bytes) -> int:
    return xxh3_64_intdigest(chunk) >> 1


def _labels(mean_bytes: int, texts: pa.Array) -> pa.Array:
    chunked_texts = (
        split_content_defined_chunks(text, mean_bytes)
        for text in texts.cast("binary").to_pylist()
    )
    return pa.array(
        [sorted(set(map(_chunk_hash_key, chunks))) for chunks in chunked_texts],
        pa.list_(pa.int64()),
    )


def _make_compress_kernel() -> Kernel:
    compress = zstandard.ZstdCompressor(level=1).compress
    return lambda texts: pa.array(
        map(compress, texts.cast("binary").to_pylist()), pa.binary()
    )


def _decompress_and_chunk(
    compressed_texts: pa.Array, mean_bytes: int
) -> Iterator[list[bytes]]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (
        split_content_defined_chunks(decompress(text), mean_bytes)
        for text in compressed_texts.to_pylist()
    )


def _token_id_dtype(vocabulary: Vocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.pieces))


def _encode_assigned_chunks(
    vocabulary: Vocabulary, mean_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the shared chunks assigned to each document."""
    encoder = ChunkEncoder(vocabulary)
    id_dtype = _token_id_dtype(vocabulary)
    for batch in slice_batches(batches):
        chunked_docs = zip(
            _decompress_and_chunk(batch["packed"], mean_bytes),
            map(set, batch["own"].to_pylist()),
        )
        assigned_chunks = {
            chunk
            for chunks, keys in chunked_docs
            for chunk in chunks
            if _chunk_hash_key(chunk) in keys
        }
        tokens = (
            np.array(encoder.encode(chunk), id_dtype).tobytes()
            for chunk in assigned_chunks
        )
        yield pa.record_batch(
            {
                "label": pa.array(map(_chunk_hash_key, assigned_chunks), pa.int64()),
                "digest": pa.array(map(_digest, assigned_chunks), pa.binary()),
                "tokens": pa.array(tokens, pa.binary()),
            }
        )


def _make_assemble_kernel(vocabulary: Vocabulary, mean_bytes: int) -> Kernel:
    encoder = ChunkEncoder(vocabulary)
    id_dtype = _token_id_dtype(vocabulary)
    decompress = zstandard.ZstdDecompressor().decompress

    def get_chunk_tokens(
        chunk: bytes, tokens_by_digest: dict[bytes, bytes]
    ) -> list[int]:
        cached = tokens_by_digest.get(_digest(chunk)) if tokens_by_digest else None
        return (
            np.frombuffer(cached, id_dtype).tolist()
            if cached
            else encoder.encode(chunk)
        )

    @lru_cache(maxsize=1)
    def encode_document(
        compressed: bytes, shared_tokens: frozenset[tuple[bytes, bytes]]
    ) -> list[int]:
        chunks = split_content_defined_chunks(decompress(compressed), mean_bytes)
        tokens_by_digest = dict(shared_tokens)
        return encoder.join(
            [get_chunk_tokens(chunk, tokens_by_digest) for chunk in chunks]
        )

    def assemble(rows: pa.StructArray) -> pa.Array:
        compressed_texts, shared_entries = rows.flatten()
        id_lists = [
            encode_document(
                text,
                frozenset(
                    (entry["digest"], entry["tokens"]) for entry in entries or ()
                ),
            )
            for text, entries in zip(
                compressed_texts.to_pylist(), shared_entries.to_pylist()
            )
        ]
        offsets = [0, *accumulate(map(len, id_lists))]
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain(*id_lists), np.int32, offsets[-1])
        )

    return assemble


def _make_decode_kernel(pieces: list[bytes]) -> Kernel:
    unknown_id = len(pieces)
    lookup_table = pa.array([*pieces, b""], pa.binary())

    def decode_arrays(id_arrays: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_arrays.flatten().fill_null(unknown_id).to_numpy().astype(np.uint64),
            unknown_id,
        )
        offsets = np.append(
            0, id_arrays.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lookup_table.take(ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_arrays
