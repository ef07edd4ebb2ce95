"""SentencePiece encoding and decoding of whole documents.

Encoding is exact for BPE models without replaying all merges. Walking from left
to right, the longest piece that starts at a position is tried first. It may
follow the piece before it only if merging the two pieces' text again gives just
these two. If it may not, the next shorter piece is tried, and when none is left
the last piece is taken back. A mark per position says where no encoding can go
on, so no position is tried twice.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltaic.llm.piece_vocab import SPACE, PartCache, PieceVocab, TextParts


class PieceCodec:
    """Encodes texts to ids and decodes ids to texts with one model."""

    def __init__(self, model: bytes) -> None:
        self.vocab = vocab = PieceVocab(model)
        self.matches = ahocorasick.Automaton()
        reachable = {p for p in vocab.ids if len(p) == 1 or vocab.merge(p) == [p]}
        for piece in reachable:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in reachable), "") for p in reachable}
        self.fits = PartCache(lambda pair: "".join(pair) not in vocab.ids and vocab.merge("".join(pair)) == [*pair])
        self.known = {p for p in reachable if len(p) == 1}
        self.packed_ids = {p: vocab.ids[p].to_bytes(4, "little") for p in reachable}
        self.packed_bytes = {byte: i.to_bytes(4, "little") for byte, i in vocab.byte_ids.items()}
        self.packed = TextParts(vocab, self._pack, b"".join)
        shown = [p.replace(SPACE, " ") for p in vocab.pieces]
        for byte, i in vocab.byte_ids.items():
            shown[i] = chr(byte) if byte < 128 else chr(0xDC00 + byte)
        for i in vocab.special:
            shown[i] = ""
        self.shown = shown

    def pieces_of(self, part: str) -> list[str]:
        """The pieces of a string whose characters are all pieces."""
        longest = [""] * (len(part) + 1)
        for last, (before, piece) in self.matches.iter(part):  # by end, so a longer match comes later
            longest[last - before] = piece
        found: list[str] = []
        closed = bytearray(len(part) + 1)  # 1: no encoding can go on from this position
        fits, shorter = self.fits, self.shorter
        at, piece = 0, longest[0]
        while piece:
            end = at + len(piece)
            if not closed[end] and (not found or fits[found[-1], piece]):
                found.append(piece)
                at, piece = end, longest[end]
            elif shorter[piece]:
                piece = shorter[piece]
            else:
                closed[at] = 1
                piece = found.pop()  # its end is closed now, so a shorter one is tried
                at -= len(piece)
        return found

    def _pack(self, part: str) -> bytes:
        """Ids of a part as little-endian 32-bit integers; characters unknown to the model become bytes."""
        if self.known.issuperset(part):
            return b"".join(map(self.packed_ids.__getitem__, self.pieces_of(part)))
        ids: list[bytes] = []
        for known, run in itertools.groupby(part, self.known.__contains__):
            text = "".join(run)
            ids += map(self.packed_ids.__getitem__, self.pieces_of(text)) if known else map(self.packed_bytes.__getitem__, text.encode())
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids with begin and end id, as little-endian unsigned 32-bit integers."""
        begin, end = (np.array(i, "<u4").tobytes() for i in (self.vocab.begin, self.vocab.end))
        return begin + self.packed.of(text) + end

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; byte pieces that are no valid UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = "".join(map(self.shown.__getitem__, numbers))
        first = next((i for i in numbers if i not in self.vocab.special), None)
        if first is not None and self.vocab.pieces[first].startswith(SPACE):
            text = text[1:]  # the space that encoding puts before every text
        return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, read where the job is started and sent to the tasks (about 0.5 MB)."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes every document's whole text and decodes it again.

    Returns one row per input row: ``doc_id``, ``ids`` (binary, little-endian
    unsigned 32-bit integers with begin and end id; NumPy reads it with
    ``frombuffer(ids, "<u4")``) and ``decoded``. A null text counts as empty and
    gives the begin and end ids alone. Other columns are not looked at; repeated
    rows are encoded like any others.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds what a batch of long texts takes
                rows = batch.slice(start, 500)
                ids = [codec.encode(text or "") for text in rows.column(1).to_pylist()]
                yield pa.record_batch(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
