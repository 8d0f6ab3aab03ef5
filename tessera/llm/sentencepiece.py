"""SentencePiece encoding that keeps, for every piece, the bytes it came from.

A text is first normalised by the model's compiled character map: at each
position the longest mapped prefix is replaced, and the source offset of every
output byte is recorded. The normalised text is cut before its words, where no
piece of the vocabulary crosses, and each distinct word is encoded once per
worker. The lengths of the pieces, added up and read through the recorded
offsets, give each piece's span in the source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tessera.sources.tables import read_table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Distinct words that one worker remembers; the memory starts anew when full.
REMEMBERED_WORDS = 200_000
#: Pieces that a worker holds before it hands them on.
PIECES_AT_ONCE = 250_000
WORD = re.compile(" +[^ ]*")
# Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


class CharacterMap:
    """A model's compiled map: a double-array trie of source strings, then their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self.replacements = blob[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        if not self.units:
            return None
        found, node = None, _children(0, self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node = _children(node, unit)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = (i + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)])
        return found

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray | None]:
        """The mapped text and the source offset of each of its bytes, with the end; None if nothing can change.

        The sign that stands for a blank inside pieces becomes a blank, as the two
        are one symbol to the vocabulary.
        """
        sign = BLANK.encode()
        if not self.units and sign not in data:
            return data, None
        out, starts, at = bytearray(), [], 0
        while at < len(data):
            length, new = self.longest_prefix(data, at) or (_width(data[at]), None)
            kept = new is None
            new = (data[at:at + length] if kept else new).replace(sign, b" ")
            starts += range(at, at + length) if kept and len(new) == length else [at] * len(new)
            out += new
            at += length
        return bytes(out), np.array([*starts, len(data)], np.int64)


def _children(node: int, unit: int) -> int:
    """Where a trie node's children are counted from."""
    return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


def _width(lead: int) -> int:
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Encoder:
    """Encodes texts with one model; built once per worker process."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or spec.remove_extra_whitespaces \
                or not (spec.add_dummy_prefix and spec.escape_whitespaces) \
                or any(p.type in (USER_DEFINED, UNUSED) for p in proto.pieces):
            raise ValueError("the model must be byte-fallback BPE that keeps all blanks and has no user-defined pieces")
        if any(p.type == NORMAL and re.search(f"[^{BLANK}]{BLANK}", p.piece) for p in proto.pieces):
            raise ValueError("a piece of the model runs from one word into the next")
        self.map = CharacterMap(spec.precompiled_charsmap)
        # Words reach the library normalised, so its own map is emptied.
        spec.name, spec.precompiled_charsmap = "identity", b""
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.blank = (self.library.piece_to_id(BLANK),)
        self.lengths = np.array([1 if p.type == BYTE else len(p.piece.replace(BLANK, " ").encode())
                                 for p in proto.pieces], np.int64)
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, words: list[str]) -> None:
        """Encodes new words in one call, as one text, and cuts the ids where the pieces' lengths reach a word's end.

        The library puts one blank before a text itself, so the first word gives up
        its own. Blanks that end a text would run into the next word and go alone.
        """
        tails = [w for w in words if w[-1] == " "]
        self.known.update((w, tuple(self.library.encode(w[1:])) if len(w) > 1 else self.blank) for w in tails)
        words = [w for w in words if w[-1] != " "]
        if words:
            ids = self.library.encode("".join(words)[1:])
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
            self.known.update((w, tuple(ids[i:j])) for w, i, j in zip(words, [0, *ends.tolist()], ends.tolist()))

    def _word_ids(self, words: list[str]) -> list[int]:
        """The ids of words that each begin with a blank."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(words)
        if new:
            self._learn(list(new))
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids with the end id, and where each piece starts and ends in the text's UTF-8 bytes."""
        data, sources = self.map.normalise(text.encode())
        normal = text if sources is None else data.decode()
        ids = self._word_ids(WORD.findall(" " + normal)) if normal else []
        # The blank put before the text has no source, hence the shift by one.
        ends = np.append(np.cumsum(self.lengths[ids]) - 1, len(data)) if ids else np.zeros(1, np.int64)
        starts = np.append(0, ends[:-1]) if ids else ends
        ids.append(self.library.eos_id())
        if sources is not None:
            starts, ends = sources[starts], sources[ends]
        return ids, starts, ends


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _lists(values: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.asarray(v, np.int32) for v in values]) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _structs(rows: list[tuple]) -> pa.Array:
    ids, starts, ends, decoded = zip(*rows)
    return pa.StructArray.from_arrays([_lists(ids), _lists(starts), _lists(ends), pa.array(decoded, pa.string())],
                                      ["ids", "starts", "ends", "decoded"])


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", output: str = "pieces") -> DataFrame:
    """``df`` with a struct of ``ids``, ``starts``, ``ends`` (byte spans in the text) and ``decoded`` per row.

    ``model`` is the content of a model file, under a few MB, which travels with
    the function. The ids are the library's, with an end id only. A null text
    counts as empty and has the end id alone. Repeated rows each get their own
    result, an empty table stays empty, and a column already named ``output`` is
    replaced. Rows are handled alone, so nothing is shuffled.
    """

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for texts in batches:
            rows, held = [], 0
            for value in texts:
                ids, starts, ends = encoder.encode(value.as_py() or "")
                rows.append((np.array(ids, np.int32), starts.astype(np.int32), ends.astype(np.int32), encoder.library.decode(ids)))
                held += len(ids)
                if held >= PIECES_AT_ONCE:
                    yield _structs(rows)
                    rows, held = [], 0
            if rows:
                yield _structs(rows)

    ints = ArrayType(IntegerType())
    kind = StructType().add("ids", ints).add("starts", ints).add("ends", ints).add("decoded", StringType())
    return df.withColumn(output, F.arrow_udf(pieces, kind)(F.col(text)))


def read_model(folder: str | None = None) -> bytes:
    """The content of the tokenizer model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    return piece_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of a table of documents."""
    encoded = encode_pieces(docs.select("doc_id", "text"), read_model())
    return encoded.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )
