"""The vocabulary of a sentencepiece BPE model, and how its texts fall apart.

A BPE text is merged as one string, but no merge can cross a place that no
piece of the vocabulary spans. Such places lie before every run of spaces and
between letters and other characters, so a text is cut there and every distinct
part is worked out once per Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import sentencepiece

SPACE = "▁"
#: Parts and words that one Python worker remembers before it lets go of older ones.
CACHE_ENTRIES = 200_000


def is_letter(char: str) -> bool:
    return re.match(r"[^\W\d_]", char) is not None


class PieceVocab:
    """Pieces, ids and merge order of a BPE model with byte fallback.

    ``rank`` maps a piece to its place in the merge order (0 merges first).
    Raises ``ValueError`` for models that change the text before encoding it,
    that lack byte pieces, or whose pieces hold a character that is no piece.
    """

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "  Ａ½ é ﬁ\t "
        if processor.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that leave texts as they are can be used")
        size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if processor.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces")
        special = set(self.byte_ids.values()) | {
            i for i in range(size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)
        }
        self.special = special - set(self.byte_ids.values())
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        order = sorted(self.ids, key=lambda p: -processor.get_score(self.ids[p]))
        self.rank = {p: k for k, p in enumerate(order)}
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("a piece holds a character that is no piece")
        self.parts = self._part_pattern()

    def _part_pattern(self) -> re.Pattern[str]:
        """The pattern whose matches, in order, are the parts of a text."""
        bodies = [p.lstrip(SPACE) for p in self.ids]
        if any(SPACE in b for b in bodies):
            raise ValueError("a piece goes on after a space")
        odd: set[str] = set()
        while mixed := {c for b in bodies if len({is_letter(c) and c not in odd for c in b}) > 1 for c in b if is_letter(c)} - odd:
            odd |= mixed
            if len(odd) > 100:  # letters join other characters freely: cut at spaces only
                return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        listed = "".join(map(re.escape, sorted(odd)))
        letter = rf"[^\W\d_{listed}]"
        return re.compile(rf"{SPACE}*(?:{letter}+|(?:(?!{letter})[^{SPACE}])+)|{SPACE}+")

    def merge(self, part: str) -> list[str]:
        """The pieces of a short string by plain merging, best adjacent pair first."""
        symbols, rank, none = list(part), self.rank.get, len(self.rank)
        ranks = [rank(a + b, none) for a, b in zip(part, part[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + symbols[i], none)
            if i < len(ranks):
                ranks[i] = rank(symbols[i] + symbols[i + 1], none)
        return symbols


class PartCache(dict):
    """Values of parts, worked out when first asked for; results never depend on what it holds.

    When it is full, the entries become the old ones, of which only those asked
    for again are kept.
    """

    def __init__(self, compute: Callable[[str], object], entries: int = CACHE_ENTRIES) -> None:
        super().__init__()
        self.compute, self.entries, self.old = compute, entries, {}

    def __missing__(self, part: str) -> object:
        value = self.old.get(part)
        if value is None:
            value = self.compute(part)
        if len(self) >= self.entries:
            self.old = dict(self)
            self.clear()
        self[part] = value
        return value


class TextParts:
    """Values of a text's parts in order, for a value that parts have on their own.

    ``value`` gives the value of one part and ``join`` that of several. Words
    between single spaces are remembered whole, as that is the usual text.
    """

    def __init__(self, vocab: PieceVocab, value: Callable[[str], object], join: Callable[[Iterator], object]) -> None:
        parts = PartCache(value)
        self.join, self.find = join, vocab.parts.findall
        self.of_part = parts.__getitem__
        self.of_word = PartCache(lambda w: join(map(self.of_part, self.find(SPACE + w)))).__getitem__

    def of(self, text: str) -> object:
        words = text.split(" ")
        if "" in words or SPACE in text:
            if not text:
                return self.join(iter(()))
            return self.join(map(self.of_part, self.find(SPACE + text.replace(" ", SPACE))))
        return self.join(map(self.of_word, words))
