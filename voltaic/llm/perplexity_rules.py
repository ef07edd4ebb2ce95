"""Quality rules: repetition and length limits, and perplexity bands per language.

The language model gives each word a probability, letter by letter, from the
letters before it (interpolated modified Kneser-Ney). Spark counts the corpus's
words and their letter n-grams; the model is one sorted array of n-gram keys per
order with probabilities beside it. Texts whose perplexity is far below or above
what is usual in their language are rejected. It is taken per letter and per word,
as junk may hide in one of them: signs after every word are easy to foresee and
only make words dearer, and signs between words are words of a usual price.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import stage_table

#: Letters of the longest n-grams. Each takes 16 bits of a key.
ORDER = 4
LETTER = np.uint64(16)
#: Control characters that stand before the first and after the last letter of a word.
BEGIN, END = 2, 3
BREAKS = "\t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Distinct words of a language that one Python worker counts before it passes them on.
WORDS_COUNTED = 400_000
#: Words of a language whose probability one Python worker remembers. Workers stay alive between jobs and keep their memory.
WORDS_KEPT = 100_000


def split_words(text: str) -> list[str]:
    """The words of a text: what stands between spaces and the control characters from tab to carriage return."""
    for char in BREAKS:
        if char in text:
            text = text.replace(char, " ")
    words = text.split(" ")
    return list(filter(None, words)) if "" in words else words


def repeated_words(words: Sequence[str], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words which the text has at least twice."""
    if len(words) <= window:
        return 0
    numbers = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + len(runs)]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + len(runs)] |= twice
    return int(covered.sum())


def letter_keys(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The key of each letter with the ``ORDER`` - 1 letters before it, and the number of keys of each word."""
    text = "".join(chr(BEGIN) * (ORDER - 1) + word + chr(END) for word in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    codes = np.where(codes > 0xFFFF, 0xD800 + codes % 2048, codes).astype(np.uint64)  # codes that no letter has
    keys = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        keys = keys << LETTER | codes[k : k + len(keys)]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + ORDER
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)[: len(keys)]
    inside = np.arange(len(keys)) - starts[word] <= lengths[word] - ORDER
    return keys[inside], lengths - ORDER + 1


@dataclass(frozen=True)
class LetterModel:
    """For each order from 1: sorted n-gram keys with log probabilities, sorted contexts with log back-off weights."""

    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: float

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> LetterModel:
        """Interpolated modified Kneser-Ney from the counts of the longest n-grams."""
        order = np.argsort(keys)
        tables = [(keys[order], counts[order].astype(float))]
        for k in range(ORDER - 1, 0, -1):  # shorter n-grams count the different letters before them
            shorter, before = np.unique(tables[0][0] & np.uint64((1 << 16 * k) - 1), return_counts=True)
            tables.insert(0, (shorter, before.astype(float)))
        unseen = -float(np.log(len(tables[0][0]) + 1))
        found = cls([], [], [], [], unseen)
        for k, (grams, n) in enumerate(tables):
            of = [max(1, int((n == i).sum())) for i in (1, 2, 3, 4)]
            share = of[0] / (of[0] + 2 * of[1])
            less = np.clip([0.0, *(i - (i + 1) * share * of[i] / of[i - 1] for i in (1, 2, 3))], 0.0, [0, 0.95, 1.9, 2.8])
            cut = less[np.minimum(n, 3).astype(int)]
            contexts, place = np.unique(grams >> LETTER, return_inverse=True)
            total = np.bincount(place, n)
            freed = np.maximum(np.bincount(place, cut), 1e-9) / total
            lower = np.exp(unseen) if k == 0 else np.exp(found._log(grams & np.uint64((1 << 16 * k) - 1), k - 1))
            found.keys.append(grams)
            found.logs.append(np.log((n - cut) / total[place] + freed[place] * lower).astype(np.float32))
            found.contexts.append(contexts)
            found.backoffs.append(np.log(freed).astype(np.float32))
        return found

    def _log(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Log probability of each n-gram's last letter, from order ``k`` + 1 downwards."""
        result, open_, weight = np.full(len(grams), self.unseen), np.arange(len(grams)), np.zeros(len(grams))
        for level in range(k, -1, -1):
            part = grams[open_] & np.uint64((1 << 16 * (level + 1)) - 1)
            at = np.minimum(np.searchsorted(self.keys[level], part), len(self.keys[level]) - 1)
            hit = self.keys[level][at] == part
            result[open_[hit]] = self.logs[level][at[hit]] + weight[open_[hit]]
            open_, part = open_[~hit], part[~hit] >> LETTER
            at = np.minimum(np.searchsorted(self.contexts[level], part), len(self.contexts[level]) - 1)
            weight[open_] += np.where(self.contexts[level][at] == part, self.backoffs[level][at], 0.0)
        result[open_] = self.unseen + weight[open_]
        return result

    def word_logs(self, words: Sequence[str]) -> np.ndarray:
        keys, lengths = letter_keys(words)
        return np.add.reduceat(self._log(keys, ORDER - 1), np.cumsum(lengths) - lengths)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, counted over all documents; every task adds up its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[str]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                columns = [pa.array([lang] * len(words)), pa.array(words, pa.string()), pa.array(words.values(), pa.int64())]
                yield pa.record_batch(columns, names=["lang", "word", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, Counter()).update(split_words(text.as_py() or ""))
                if len(found[lang]) > WORDS_COUNTED:
                    yield from rows()
        yield from rows()

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_models(docs: DataFrame) -> dict[str, LetterModel]:
    """One model per language, from the words of all documents.

    Every letter n-gram goes into its model (8 bytes each and 4 for its
    probability), so each language with any word has one. All models together
    must fit in the memory of the driver and of each Python worker.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, words = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                keys, lengths = letter_keys([words[i] for i in own])
                weights = np.repeat(batch.column(2).to_numpy()[own], lengths)
                grams, place = np.unique(keys, return_inverse=True)
                columns = [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(np.bincount(place, weights).astype(np.int64))]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])

    grams = count_words(docs).mapInArrow(cut, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = grams.toArrow().to_pandas()
    return {
        lang: LetterModel.fit(own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()) for lang, own in rows.groupby("lang")
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double, log_word_perplexity double"


def measure(docs: DataFrame, models: dict[str, LetterModel]) -> DataFrame:
    """``doc_id``, ``lang`` and the measures of each whole text; a text without words has no perplexity."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, float]] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                langs, texts = batch.column(1).to_pylist(), [text or "" for text in batch.column(2).to_pylist()]
                split = [split_words(text) for text in texts]
                for lang in set(langs):
                    logs = known.setdefault(lang, {})
                    if len(logs) > WORDS_KEPT:
                        logs.clear()
                    new = list(set().union(*(w for w, own in zip(split, langs) if own == lang)).difference(logs))
                    if new:
                        logs.update(zip(new, sent.value[lang].word_logs(new).tolist()))
                rows = []
                for lang, text, words in zip(langs, texts, split):
                    lines = [line for line in text.split("\n") if line.strip(" " + BREAKS)]
                    chars = len("".join(words))
                    total = sum(map(known[lang].__getitem__, words))
                    rows.append((
                        len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
                        -total / (chars + len(words)) if words else None, -total / len(words) if words else None,
                    ))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.float64()] * 2)]
                names = [c.split()[0] for c in MEASURES.split(", ")]
                yield pa.record_batch([batch.column(0), batch.column(1), *columns], names=["doc_id", "lang", *names])

    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return texts.mapInArrow(each, f"doc_id long, lang string, {MEASURES}")


#: Log perplexities, and how far from the median a long text may always be.
BANDS = {"log_perplexity": 0.02, "log_word_perplexity": 0.2}


def with_bands(judged: DataFrame, reach: float) -> DataFrame:
    """Adds ``usual``: whether both perplexities are within the bands of the text's language.

    The mean of n words strays from the language's median by about 1 / sqrt(n). So
    deviations times sqrt(n) are compared, over all documents that pass the base
    rules; those beyond ``reach`` times their quartiles are unusual.
    """
    good = judged.where(~F.col("base_failed"))
    middles = good.groupBy("lang").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"middle_{c}") for c in BANDS])
    middles = F.broadcast(middles)  # one row for each language, of which the models hold as many
    size = F.sqrt("n_words")
    stray = {c: (F.col(c) - F.col(f"middle_{c}")) * size for c in BANDS}
    quarters = good.join(middles, "lang").groupBy("lang").agg(
        *[F.percentile_approx(stray[c], [0.25, 0.75], 10_000).alias(f"quarters_{c}") for c in BANDS]
    )
    usual = F.lit(True)
    for c, slack in BANDS.items():
        low, high = (F.col(f"quarters_{c}")[i] * reach for i in (0, 1))
        usual &= F.coalesce(stray[c].between(low - slack * size, high + slack * size), F.lit(True))
    return judged.join(middles, "lang", "left").join(F.broadcast(quarters), "lang", "left").withColumn("usual", usual)


def apply_quality_rules(docs: DataFrame, least_words: int = 50, repeat_percent: int = 50, reach: float = 6.0) -> DataFrame:
    """Judges every document's whole text by the rules.

    ``base_failed`` is true with fewer than ``least_words`` words or when more
    than ``repeat_percent`` of the words repeat. Of the rest, those are kept whose
    perplexity is usual in their language (see ``with_bands``; null counts as a
    language of its own).

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``log_perplexity`` (per letter) and ``log_word_perplexity``. Null and empty
    texts have no words and fail.
    """
    measured = stage_table(measure(docs, fit_models(docs)), "text-measures")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return with_bands(measured.withColumn("base_failed", failed), reach).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("usual")).alias("kept"), *BANDS,
    )
