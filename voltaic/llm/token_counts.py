"""Token counts of documents by byte-pair merging, without making any ids.

The symbols of a text part form a linked list, and a heap holds the adjacent
pairs that can merge. The pair with the lowest rank is merged again and again;
the count is the number of first symbols minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.piece_codec import read_model
from voltaic.llm.piece_vocab import PieceVocab, TextParts


def count_part(vocab: PieceVocab, part: str) -> int:
    """Tokens of one part; a character unknown to the model counts its UTF-8 bytes."""
    symbols: list[str | None] = list(part)
    after = [*range(1, len(part)), -1]
    before = list(range(-1, len(part) - 1))
    heap: list[tuple[int, int, str]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] >= 0:
            both = symbols[left] + symbols[after[left]]
            if (rank := vocab.rank.get(both)) is not None:
                heapq.heappush(heap, (rank, left, both))

    for left in range(len(part) - 1):
        offer(left)
    count = sum(1 if char in vocab.ids else len(char.encode()) for char in part)
    while heap:
        _, left, both = heapq.heappop(heap)
        right = after[left]
        if symbols[left] is None or right < 0 or symbols[left] + symbols[right] != both:
            continue  # one of the two has merged with another symbol meanwhile
        symbols[left], symbols[right] = both, None
        after[left] = after[right]
        if after[right] >= 0:
            before[after[right]] = left
        count -= 1
        offer(before[left])
        offer(left)
    return count


@functools.lru_cache(maxsize=2)
def load_counter(model: bytes) -> TextParts:
    vocab = PieceVocab(model)
    return TextParts(vocab, functools.partial(count_part, vocab), sum)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Counts the tokens of every document's whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (length in UTF-8) and
    ``n_tokens``, without begin or end ids. A null or empty text has 0 of both.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model.value)
        for batch in batches:
            counts = [counter.of(text.as_py() or "") for text in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
