"""SentencePiece tokens with their places in the original text.

A model first rewrites its input: a compiled character map replaces the longest
sequence that it knows at each place, white space may be collapsed, and spaces
become visible signs. Here the rewriting notes for every byte it puts out from
which byte of the text it came. The pieces cover the rewritten text without
gaps, so these notes carry each of them back to its bytes in the original.

Pieces never cross the start of a word unless the vocabulary has some that do.
So very long texts are segmented in parts, which bounds a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready, utf8

#: The sign that stands for a space.
SPACE = "▁"
_SIGN = SPACE.encode()
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}")
#: Characters that are rewritten or segmented at a time.
PART = 1 << 20
#: Bytes of text after which a task passes on its rows.
_ROWS = 1 << 21


class CharacterMap:
    """A compiled map from character sequences to their replacements.

    It is a trie in one array: a unit holds a byte's label and the distance to
    the units below it. Replacements stand behind it, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
        self._texts = compiled[4 + size :]

    @staticmethod
    def _below(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start the length of the longest sequence that the map knows there (or 0) and its replacement's place.

        All starts descend the trie together, one byte at each step.
        """
        length, place = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        going, step = np.arange(len(starts)), 0
        node = np.full(len(starts), self._below(self._units[:1])[0])
        while len(going):
            inside = starts[going] + step < len(data)
            going, node = going[inside], node[inside]
            byte = data[starts[going] + step].astype(np.int64)
            node = node ^ byte
            unit = self._units[node]
            fits = (unit & 0x800000FF) == byte
            going, node, unit = going[fits], node[fits], unit[fits]
            node = node ^ self._below(unit)
            ends = (unit >> 8) & 1 == 1
            step += 1
            length[going[ends]] = step
            place[going[ends]] = self._units[node[ends]] & 0x7FFFFFFF
        return length, place

    def replacement(self, place: int) -> bytes:
        return self._texts[place : self._texts.index(b"\0", place)]


class PieceModel:
    """A SentencePiece model that knows where each piece stood in the text.

    Raises ValueError for models with pieces that users defined or with spaces
    at the ends of words, which are rewritten in other ways.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as messages

        proto = messages.ModelProto.FromString(model)
        kinds = [p.type for p in proto.pieces]
        if messages.ModelProto.SentencePiece.USER_DEFINED in kinds or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined pieces or spaces as suffixes are not supported")
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self._prefix, self._collapse, self._visible = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.decode = sentencepiece.SentencePieceProcessor(model_proto=model).decode
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())  # segments rewritten text
        byte = messages.ModelProto.SentencePiece.BYTE
        self._sizes = np.array([1 if kind == byte else len(p.piece.encode()) for p, kind in zip(proto.pieces, kinds, strict=True)])
        self._unknown = self._pieces.unk_id()
        self._by_word = self._visible and not any(_CROSSING.search(p.piece) for p in proto.pieces)

    def _replaced(self, data: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes after the character map, and the start of the characters that each came from."""
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        source = np.repeat(starts, np.diff(np.append(starts, len(data))))
        if self._map is None:
            return data.tobytes(), source
        out, sources, at = [], [], 0
        for low in range(0, len(starts), PART):
            here = starts[low : low + PART]
            lengths, places = self._map.longest(data, here)
            for i in np.flatnonzero(lengths):
                start = int(here[i])
                if start >= at:
                    new = self._map.replacement(int(places[i]))
                    out += [data[at:start].tobytes(), new]
                    sources += [source[at:start], np.full(len(new), start)]
                    at = start + int(lengths[i])
        return b"".join([*out, data[at:].tobytes()]), np.concatenate([*sources, source[at:]])

    def rewritten(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model's pieces spell it, and for each of its bytes, and its end, the place in ``text``."""
        new, source = self._replaced(np.frombuffer(text, np.uint8))
        end = len(text)
        if self._collapse:
            data = np.frombuffer(new, np.uint8)
            blank = data == 0x20
            stay = ~(blank & np.append(True, blank[:-1])) if len(data) else blank
            new, source = data[stay].tobytes(), source[stay]
        if not new:
            return b"", np.array([end])
        first = source[:1]
        if self._visible:
            source = np.repeat(source, np.where(np.frombuffer(new, np.uint8) == 0x20, len(_SIGN), 1))
            new = new.replace(b" ", _SIGN)
        sign = _SIGN if self._visible else b" "
        if self._prefix:
            new, source = sign + new, np.concatenate((np.repeat(first, len(sign)), source))
        cut = len(new)
        while self._collapse and new.endswith(sign, 0, cut):
            cut -= len(sign)
        return new[:cut], np.append(source[:cut], end if cut == len(new) else source[cut])

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts that are segmented alone, which bounds memory; cut where words begin."""
        start = 0
        while self._by_word and (cut := _CROSSING.search(text, start + PART)):
            yield text[start : cut.start() + 1]
            start = cut.start() + 1
        yield text[start:]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text's pieces and the bytes ``begin`` to ``end`` of the text that each stands for.

        Of several byte pieces for one character the last stands for it, the others for nothing.
        """
        new, source = self.rewritten(text)
        plain = new.decode("utf-8", "replace")
        found = np.concatenate([self._pieces.encode(part, return_type="numpy") for part in self._parts(plain)])
        sizes = self._sizes[found]
        odd = np.flatnonzero(found == self._unknown)
        if len(odd):
            spelt = [piece for part in self._parts(plain) for piece in self._pieces.encode(part, out_type=str)]
            sizes[odd] = [len(spelt[i].encode()) for i in odd]
        ends = np.cumsum(sizes)
        return found.astype(np.int32), source[ends - sizes].astype(np.int32), source[ends].astype(np.int32)


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def encode_texts(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """Encode whole texts with the SentencePiece model file ``model``, without begin or end marks.

    Returns one row per input row: ``doc_id``, ``ids``, and ``begins`` and ``ends``, the bytes of
    the UTF-8 text that each piece stands for. The ids equal those of the
    sentencepiece library. Missing and empty texts have no pieces; repeated rows
    and ids are encoded each; other columns are ignored. With ``decode`` there is also ``decoded``, the
    text that the ids give back, from the same pass.

    The driver reads the model file and sends it along, so workers need no copy.
    """
    with open(model, "rb") as file:
        content = file.read()

    names = ["doc_id", "ids", "begins", "ends"] + ["decoded"] * decode

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(content)
        for batch in batches:
            start, size, rows, back = 0, 0, [], []
            texts = utf8(batch.column(1))
            for i, value in enumerate(texts, 1):
                found = pieces.encode(value or b"")
                rows.append(found)
                if decode:
                    back.append(pieces.decode(found[0].tolist()) if len(found[0]) else "")
                size += len(value or b"")
                if size >= _ROWS or i == len(texts):
                    columns = [batch.column(0).slice(start, i - start), *(_lists(list(c)) for c in zip(*rows, strict=True))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(back, pa.string())] if decode else columns, names)
                    start, size, rows, back = i, 0, [], []

    rows = ready(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decode)


def decode_pieces(pieces: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add the column ``decoded``, the text that the ids stand for; missing ids give an empty text."""
    with open(model, "rb") as file:
        content = file.read()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        model = piece_model(content)
        return pa.array([model.decode(x.tolist()) if len(x) else "" for x in _each(column)], pa.string())

    return ready(pieces).withColumn("decoded", decode(F.col(ids)))


def _each(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of a list column as arrays; missing ones are empty."""
    ends = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False)
    for i, valid in enumerate(column.is_valid().to_pylist()):
        yield flat[ends[i] : ends[i + 1]] if valid else flat[:0]
