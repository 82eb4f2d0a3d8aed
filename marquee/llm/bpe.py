"""Byte-level BPE over a corpus: each distinct word is encoded once.

Documents are cut into pre-tokens by the tokenizer's split pattern. Chunks of documents keep
the positions of their pre-tokens and send each distinct one of them to the task that owns
it, where equal words of all chunks meet and are encoded once. The ids return to the chunks
and are put back in the order of the positions.

Words repeat so much that a chunk's vocabulary is a small part of its text, and nothing that
is shuffled grows with how often a word occurs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How this family of vocabularies splits texts before merging, with white space as Unicode defines it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CHUNK_CHARS = 6_000_000
CHUNK_SCHEMA = "chunk long, part int, owner int, data binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file's tokens and ids: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their first bytes together, then their second bytes and so on."""
    planes = np.ascontiguousarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1).astype(np.int64)


def _join(parts: list[bytes]) -> bytes:
    return b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def _cut(data: bytes) -> list[bytes]:
    parts, at = [], 0
    while at < len(data):
        end = at + 8 + int.from_bytes(data[at:at + 8], "little")
        parts.append(data[at + 8:end])
        at = end
    return parts


def _pretokenise(ids: list, texts: list[str], parts: int, kind: pa.DataType) -> Iterator[tuple[int, bytes]]:
    """The chunk's positions as part -1, and its distinct words in the part that owns each."""
    split = regex.compile(SPLIT).findall
    lengths, numbers, known = [], [], {}
    for text in texts:
        words = split(text)
        lengths.append(len(words))
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words)))
    stream = np.concatenate(numbers)
    by_use = np.argsort(-np.bincount(stream, minlength=len(known)), kind="stable")
    words = list(known)
    owned: list[list[bytes]] = [[] for _ in range(parts)]
    place = np.zeros(len(known), dtype=np.int64)
    for i in by_use:
        word = words[i].encode()
        part = crc32(word) % parts
        place[i] = len(owned[part]) * parts + part
        owned[part].append(word)
    table = pa.table({"id": pa.array(ids, kind)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    yield -1, _join([sink.getvalue().to_pybytes(), _pack(np.array(lengths)), _pack(place[stream])])
    for part, own in enumerate(owned):
        if own:
            yield part, _join([_pack(np.array([len(w) for w in own])), zstandard.compress(b"".join(own), 3)])


def _encode_words(data: bytes, encoder: tiktoken.Encoding, known: dict[bytes, list[int]]) -> bytes:
    lengths, words = _cut(data)
    words, at, ids = zstandard.decompress(words), 0, []
    for length in _unpack(lengths).tolist():
        word = words[at:at + length]
        at += length
        if word not in known:
            known[word] = encoder.encode_ordinary(word.decode())
        ids.append(known[word])
    return _join([_pack(np.array([len(i) for i in ids])), _pack(np.array([x for i in ids for x in i]))])


def _reassemble(parts: dict[int, bytes], count: int) -> tuple[pa.Array, pa.ListArray]:
    """Rows of a chunk from its positions and the ids of its words."""
    head, lengths, stream = _cut(parts.pop(-1))
    lengths, stream = _unpack(lengths), _unpack(stream)
    used, flat = int(stream.max() + 1) if len(stream) else 0, []
    sizes, starts, offset = np.zeros(used + count, dtype=np.int64), np.zeros(used + count, dtype=np.int64), 0
    for part, data in parts.items():
        own, ids = map(_unpack, _cut(data))
        at = np.arange(len(own)) * count + part
        sizes[at], starts[at] = own, offset + np.cumsum(own) - own
        offset += len(ids)
        flat.append(ids.astype(np.int32))
    flat = np.concatenate(flat) if flat else np.zeros(0, dtype=np.int32)
    sizes, starts = sizes[stream], starts[stream]
    ends = np.cumsum(sizes)
    tokens = flat[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes - starts, sizes)]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
    table = pa.ipc.open_stream(head).read_all()
    return table.column("id").combine_chunks(), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every whole text: ``id_col, ids``, as if each text were encoded alone.

    Special tokens' strings are ordinary text. Null and empty texts have no ids. Rows that
    repeat an id each get theirs. A task holds one chunk of ``chunk_chars`` characters, or
    one document where that is longer; smaller chunks need less memory and send more words twice.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, texts, chars, kind = [], [], 0, None

        def packed() -> pa.RecordBatch:
            found = list(_pretokenise(ids, texts, parts, kind))
            owner = [part if part >= 0 else chunk % parts for part, _ in found]
            return pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int32()),
                 pa.array(owner, pa.int32()), pa.array([f[1] for f in found], pa.binary())],
                names=["chunk", "part", "owner", "data"])

        for batch in batches:
            kind = batch.column(0).type
            for row_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(row_id.as_py())
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars >= chunk_chars:
                    yield packed()
                    chunk, ids, texts, chars = chunk + 1, [], [], 0
        if ids:
            yield packed()

    def encode_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            data = [d.as_py() if part < 0 else _encode_words(d.as_py(), encoder, known)
                    for part, d in zip(batch.column(1).to_pylist(), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(data, pa.binary())], names=batch.schema.names)

    def reassemble(table: pa.Table) -> pa.Table:
        ids, tokens = _reassemble(dict(zip(table.column("part").to_pylist(), table.column("data").to_pylist())), parts)
        return pa.Table.from_arrays([ids, tokens], names=["id", "ids"])

    words = rows.mapInArrow(cut, CHUNK_SCHEMA).repartition(parts, "owner")
    return (words.mapInArrow(encode_owned, CHUNK_SCHEMA).groupBy("chunk")
            .applyInArrow(reassemble, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give no bytes.

    The table of tokens and their bytes has one row per vocabulary entry and is sent to all
    tasks. An id outside the vocabulary raises an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(ids_col)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch.column(at)
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            found = table.take(ids.flatten())
            # The tokens' bytes lie one after the other, so each text is one slice of them.
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])[np.concatenate([[0], np.cumsum(counts)])]
            data = found.buffers()[2].to_pybytes() if len(found) else b""
            texts = [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(look_up, f"{fields}, decoded binary")
