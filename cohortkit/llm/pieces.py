"""SentencePiece encoding and decoding that keeps track of the original bytes.

Normalisation replaces, at each place, the longest prefix that the model's
compiled character map knows, and records where every byte it writes comes
from. The normalised text is merged into pieces, and each piece is projected
through that record to the bytes of the original text that it stands for.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
# Merging needs over 100 bytes for each character, so long texts are merged in stretches of about this many.
STRETCH = 1 << 13
# Rows are encoded in runs of about this many characters, so that no batch of pieces grows large.
RUN = 1 << 19
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Each byte that is no part of a valid character becomes one replacement character.
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class CharacterMap:
    """A compiled character map: a double-array trie of byte sequences, and the texts that replace them."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and replacement of the longest known sequence of ``data`` at ``at``; (0, b"") if there is none."""
        units, best = self.units, (0, -1)
        node = self._children(0, units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(units) or units[node] & 0x800000FF != data[end]:
                break
            unit = units[node]
            node = self._children(node, unit)
            if unit >> 8 & 1:
                best = (end + 1 - at, units[node] & 0x7FFFFFFF)
        length, text = best
        return length, self.texts[text : self.texts.index(b"\0", text)] if length else b""

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class PieceCoder:
    """A model's normaliser, encoder and decoder. Byte-pair models with byte pieces, but no user-defined or unused ones."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec, kinds = proto.normalizer_spec, {piece.type for piece in proto.pieces}
        if proto.trainer_spec.model_type != 2 or proto.trainer_spec.treat_whitespace_as_suffix or kinds != {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models of normal, control and byte pieces with leading spaces are supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        plain = {
            NORMAL: lambda piece: piece.piece.replace(SPACE, " ").encode(),
            UNKNOWN: lambda piece: proto.trainer_spec.unk_surface.encode(),
            CONTROL: lambda piece: b"",
            BYTE: lambda piece: bytes([int(piece.piece[1:-1], 16)]),
        }
        self.surfaces = [plain[piece.type](piece) for piece in proto.pieces]
        normal = {i: piece.piece for i, piece in enumerate(proto.pieces) if piece.type == NORMAL}
        self.spaced = {i for i, piece in normal.items() if piece.startswith(SPACE)}
        self.silent = {i for i, piece in enumerate(proto.pieces) if piece.type == CONTROL}
        # Bytes of normalised text that a piece covers.
        self.sizes = np.array([1 if piece.type == BYTE else len(piece.piece.encode()) for piece in proto.pieces])
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in normal.values())
        self.cut = None if crossing else re.compile(f"(?<=[^{SPACE}]){SPACE}")
        # The library merges the pieces of text that is already normalised.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` as the encoder sees it, with the original byte offset of each of its bytes and of its end."""
        data = text.encode("utf-8", "replace")
        if self.map is None and not self.squeeze:
            written = text.replace(" ", SPACE)
            widths = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
            origin = np.repeat(np.arange(len(data)), widths)
        else:
            written, origin = self._mapped(data)
        if written and self.prefix:
            written, origin = SPACE + written, np.concatenate((np.full(3, origin[0]), origin))
        return written, np.append(origin, len(data) if not self.squeeze or not len(origin) else self.end)

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        parts, origin, at, spaced = [], [], 0, self.squeeze
        space = SPACE.encode()
        self.end = 0
        while at < len(data):
            length, new = self.map.longest(data, at) if self.map else (0, b"")
            if not length:
                length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at : at + length]
            if spaced:
                new = new.lstrip(b" ")
            if new:
                spaced = self.squeeze and new.endswith(b" ")
                new = new.replace(b" ", space)
                parts.append(new)
                origin.append(np.full(len(new), at))
            at += length
            if new and not spaced:
                self.end = at
        written, origin = b"".join(parts), np.concatenate(origin or [np.zeros(0, np.int64)])
        while self.squeeze and written.endswith(space):
            written, origin = written[:-3], origin[:-3]
        return written.decode(), origin

    def _stretches(self, written: str) -> Iterator[str]:
        """``written`` in stretches of about ``STRETCH`` characters that end where no piece goes on."""
        begin = 0
        while begin < len(written):
            cut = self.cut.search(written, begin + STRETCH) if self.cut else None
            end = cut.start() if cut else len(written)
            yield written[begin:end]
            begin = end

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Identifiers of the pieces of ``text``, and where in its UTF-8 bytes each begins and ends."""
        written, origin = self.normalised(text)
        found = [np.array(self.merger.encode(part), np.int32) for part in self._stretches(written)]
        found = np.concatenate(found or [np.zeros(0, np.int32)])
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        return found, origin[ends - sizes].astype(np.int32), origin[ends].astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        parts = list(map(self.surfaces.__getitem__, ids))
        for i, piece in enumerate(ids if self.prefix or self.squeeze else []):
            spaced = piece in self.spaced
            if spaced:
                parts[i] = parts[i][1:]
            # A model that drops extra spaces does so in front of the first word too.
            if parts[i] or (spaced and not self.squeeze):
                break
        if self.silent.isdisjoint(ids):
            return b"".join(parts).decode("utf-8", "each_byte")
        # Bytes on two sides of a control piece make no character.
        runs = groupby(zip(ids, parts), lambda pair: pair[0] in self.silent)
        return "".join(b"".join(part for _, part in run).decode("utf-8", "each_byte") for _, run in runs)


class PieceModel:
    """A model file's content, sent to the tasks, which build its coder once each."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()

    def __reduce__(self):
        return _rebuilt, (self.content,)

    @cached_property
    def coder(self) -> PieceCoder:
        return PieceCoder(self.content)


_models: dict[bytes, PieceModel] = {}


def _rebuilt(content: bytes) -> PieceModel:
    digest = hashlib.sha256(content).digest()
    if digest not in _models:
        _models[digest] = model = PieceModel.__new__(PieceModel)
        model.content = content
    return _models[digest]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows of ``column`` (texts or lists) in runs of about ``RUN`` characters or items: first row, end row."""
    sizes = pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column)
    begin, size = 0, 0
    for i, more in enumerate(pc.fill_null(sizes, 0).to_pylist()):
        if size and size + more > RUN:
            yield begin, i
            begin, size = i, 0
        size += more
    if begin < len(column):
        yield begin, len(column)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def encode_texts(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``ids``, ``begins`` and ``ends``.

    ``ids`` are the pieces' identifiers, without begin or end marks; piece i
    stands for the UTF-8 bytes from ``begins[i]`` to ``ends[i]`` of the text. Null
    and empty texts have no pieces. Other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = model.coder
        for batch in batches:
            for begin, end in _runs(batch.column(1)):
                found = [coder.encode(text or "") for text in batch.column(1)[begin:end].to_pylist()]
                columns = [_lists([row[i] for row in found]) for i in range(3)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], *columns], [key, "ids", "begins", "ends"])

    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>, begins array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: PieceModel, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its column ``ids`` stands for as ``text``; null has none."""
    schema = StructType([*encoded.schema.fields, StructField(text, StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = model.coder
        for batch in batches:
            column = batch.column(ids)
            for begin, end in _runs(column):
                texts = [None if row is None else coder.decode(row) for row in column[begin:end].to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch[begin:end].columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return encoded.mapInArrow(decode, schema)
