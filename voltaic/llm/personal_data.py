"""Personal data in texts: fixed formats, and further spans found by weak supervision.

Emails, IP addresses, card and phone numbers of a fixed format are always
reported. Other candidates (long numbers, bank accounts, keys, names) get votes
from labelers: their format, checksums, lists of names and prefixes, and the
words around them. Nobody labels anything by hand: expectation-maximisation
estimates from the votes' agreement how reliable each labeler is and how likely
each candidate is personal. A naive Bayes classifier trained on these
likelihoods decides from the votes and the candidate's looks together.

Everything that touches a row is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltaic.session import stage_table

#: Fixed formats, in the order in which spans with the same start are listed. Runs are matched
#: possessively and from their first character, which finds the same spans in linear time.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: First names and forms of address of the lists' languages, in lower case.
FIRST_NAMES = (
    "james mary john patricia robert jennifer michael linda david elizabeth william barbara thomas susan peter anna hans "
    "karl heidi jürgen sabine klaus monika pierre marie jean michel sophie louis camille carlos maria josé carmen juan lucía"
).split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Señor Señora Monsieur Madame".split()
#: Formats of candidates for which the votes decide.
CANDIDATES = {
    "number": r"(?<![0-9+])[0-9](?:[\x20./-]?[0-9]){7,30}+(?![0-9])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+\b",
    "key": r"\b[0-9a-f]{32,128}+\b",
    "name": rf"\b(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.?(?:\x20\p{{Lu}}\p{{L}}{{1,30}}){{1,2}}"
    rf"|(?:{'|'.join(map(str.capitalize, FIRST_NAMES))})(?:\x20\p{{Lu}}\p{{L}}{{1,30}}){{1,2}})",
}
#: What a text must hold for a format to be looked for at all.
NEEDS = {"email": "@", "phone": "+"}
KINDS = [*BASE, *CANDIDATES]
#: Words before a candidate that speak for and against it.
FOR = r"(?i)\b(?:card|visa|mastercard|account|iban|konto|cuenta|compte|ssn|passport|phone|tel|mobile|call|fax|contact|name|token|secret|password|key|id)\b[^\p{L}]{0,4}$"
AGAINST = r"(?i)\b(?:isbn|order|invoice|version|page|item|total|no|nr|article|serial|build|commit|checksum|sha|md5)\b[^\p{L}]{0,4}$"
VOTERS = ("shape", "checksum", "listed", "context")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    padded, total = F.lpad(number, 19, "0"), F.lit(0)
    for place in range(19):
        digit = F.substring(padded, 19 - place, 1).cast("int")
        doubled = digit * 2
        total = total + (digit if place % 2 == 0 else doubled - F.when(doubled > 9, 9).otherwise(0))
    return total % 10 == 0


def is_base(kind: Column, value: Column) -> Column:
    """Whether a match of a fixed format is personal data of that kind."""
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    number = digits(value)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.length(number).between(12, 19) & passes_luhn(number))
        .when(kind == "phone", F.length(number).between(9, 15))
        .otherwise(False)
    )


def matches(kind: str, pattern: str) -> tuple[Column, Column]:
    """The text cut at the matches of one format, and the matches."""
    text, none = F.col("text"), F.array().cast("array<string>")
    needed = text.contains(NEEDS[kind]) if kind in NEEDS else F.col("has_digit") if kind != "name" else F.lit(True)
    return (
        F.when(needed, F.split(text, pattern, -1)).otherwise(none),
        F.when(needed, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
    )


def find_matches(docs: DataFrame) -> DataFrame:
    """``row`` (a number for each input row), ``doc_id`` and ``found``: all matches of the row's text in order.

    A match has its kind, the length of the text since the last match of the
    kind, its own length, its value and the characters before it.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    cut = {kind: matches(kind, pattern) for kind, pattern in (BASE | CANDIDATES).items()}
    texts = texts.select("row", "doc_id", *(c.alias(f"{k}_{n}") for k, v in cut.items() for c, n in zip(v, ("gaps", "hits"))))

    def described(kind: str) -> Column:
        pairs = F.arrays_zip(F.col(f"{kind}_gaps").alias("gap"), F.col(f"{kind}_hits").alias("hit"))
        return F.transform(
            F.filter(pairs, lambda p: p["hit"].isNotNull()),
            lambda p, nth: F.struct(
                F.lit(kind).alias("kind"), nth.alias("nth"), F.length(p["gap"]).alias("gap"),
                F.length(p["hit"]).alias("width"), p["hit"].alias("value"),
                F.substring(p["gap"], -24, 24).alias("before"),
            ),
        )

    return texts.select("row", "doc_id", F.concat(*map(described, KINDS)).alias("found"))


def located(found: DataFrame) -> DataFrame:
    """One row per match with its ``start`` and ``end`` in code points, and ``base``, whether it is fixed personal data."""
    rows = found.select("row", F.inline("found"))
    earlier = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("width")).over(earlier)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("width")).withColumn(
        "base", is_base(F.col("kind"), F.col("value"))
    )


def votes() -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 personal, -1 not, 0 no opinion."""
    kind, value, number = F.col("kind"), F.col("value"), digits(F.col("value"))
    shape = (
        F.when(kind == "number", F.when(value.rlike(r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"), 1)
               .when(value.rlike(r"[0-9]{20}|\.[0-9]+\."), -1).otherwise(0))
        .when(kind == "key", F.when(F.length("value").isin(32, 40, 64), 1).otherwise(0))
        .otherwise(1)
    )
    checksum = F.when((kind == "number") & F.length(number).between(12, 19), F.when(passes_luhn(number), 1).otherwise(-1)).otherwise(0)
    named = F.arrays_overlap(F.split(F.lower("value"), r"\x20"), F.array(*map(F.lit, FIRST_NAMES)))
    listed = (
        F.when(kind == "name", F.when(named, 1).otherwise(0))
        .when((kind == "number") & (F.length(number) >= 12), F.when(number.rlike("^(?:3[47]|4|5[1-5]|6)"), 1).otherwise(-1))
        .otherwise(0)
    )
    context = F.when(F.col("before").rlike(FOR), 1).when(F.col("before").rlike(AGAINST), -1).otherwise(0)
    return dict(zip(VOTERS, (shape, checksum, listed, context)))


def reliabilities(counted: Sequence[Row], rounds: int = 50) -> dict[tuple, float]:
    """How likely each pattern of votes is personal data, by expectation-maximisation.

    ``counted`` has a kind, its votes and their number for every pattern that
    occurs, at most 3 to the power of the labelers for each kind.
    """
    likely = {}
    for kind in {r.kind for r in counted}:
        own = [(tuple(r[v] for v in VOTERS), r["count"]) for r in counted if r.kind == kind]
        chance = {p: 1 / (1 + math.exp(-1.5 * sum(p))) for p, _ in own}  # a majority vote to begin with
        for _ in range(rounds):
            log = {}
            total = {side: sum(n * (chance[p] if side else 1 - chance[p]) for p, n in own) for side in (0, 1)}
            for side in (0, 1):
                log[side] = math.log((total[side] + 1) / (sum(total.values()) + 2))
            shares: dict[tuple, float] = {}
            for i in range(len(VOTERS)):
                for side in (0, 1):
                    for vote in (-1, 0, 1):
                        seen = sum(n * (chance[p] if side else 1 - chance[p]) for p, n in own if p[i] == vote)
                        prior = 2.0 if vote == (1 if side else -1) else 1.0  # labelers are right more often than wrong
                        shares[i, side, vote] = math.log((seen + prior) / (total[side] + 4))
            for p, _ in own:
                lead = log[1] - log[0] + sum(shares[i, 1, v] - shares[i, 0, v] for i, v in enumerate(p))
                chance[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, lead))))
        likely |= {(kind, *p): c for p, c in chance.items()}
    return likely


def lookup(table: Mapping[str, float], key: Column, missing: float) -> Column:
    """A column of the table's numbers for the keys in ``key``."""
    if not table:
        return F.lit(missing)
    return F.coalesce(F.try_element_at(F.create_map(*map(F.lit, chain.from_iterable(table.items()))), key), F.lit(missing))


def looks() -> list[Column]:
    """Features of a candidate for the final classifier, each with few values, named by kind."""
    size = F.least(F.floor(F.length("value") / 4), F.lit(16)).cast("string")
    joints = F.least(F.length(F.regexp_replace("value", r"[\p{L}0-9]", "")), F.lit(6)).cast("string")
    last = F.regexp_extract("before", r"(.)$", 1)
    before = F.when(last == "", "start").when(last.rlike(r"\s"), "space").when(last.rlike(r"[\p{L}0-9]"), "word").otherwise("mark")
    return [F.concat_ws(":", "kind", F.lit(name), value) for name, value in (("size", size), ("joints", joints), ("before", before), ("votes", F.col("pattern")))]


def judge(candidates: DataFrame) -> DataFrame:
    """Adds ``personal``, the final classifier's decision, to the candidates."""
    candidates = candidates.withColumns(votes())
    counted = candidates.groupBy("kind", *VOTERS).count().collect()  # a few hundred rows at most
    chances = {":".join(map(str, key)): chance for key, chance in reliabilities(counted).items()}
    candidates = candidates.withColumn("pattern", F.concat_ws(":", "kind", *VOTERS))
    candidates = candidates.withColumn("chance", lookup(chances, F.col("pattern"), 0.5)).withColumn("looks", F.array(*looks()))
    sums = (F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no"))
    totals = {r.kind: (r.yes, r.no) for r in candidates.groupBy("kind").agg(*sums).collect()}
    leads = {}
    for r in candidates.select("kind", "chance", F.explode("looks").alias("look")).groupBy("kind", "look").agg(*sums).collect():
        yes, no = totals[r.kind]
        leads[r.look] = math.log((r.yes + 0.5) / (yes + 1)) - math.log((r.no + 0.5) / (no + 1))
    prior = {kind: math.log((yes + 0.5) / (no + 0.5)) for kind, (yes, no) in totals.items()}
    lead = lookup(prior, F.col("kind"), 0.0)
    for i in range(4):
        lead = lead + lookup(leads, F.col("looks")[i], 0.0)
    return candidates.withColumn("personal", lead > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Finds the personal data in every document's whole text.

    Returns one row per input row: ``doc_id``, ``base`` and ``spans``, both
    arrays of (``start``, ``kind``, ``end``) in code points with the end
    excluded, ordered by start and kind. ``base`` has the fixed formats, ``spans``
    these and the candidates that the classifier takes for personal data and
    that overlap none of them. Null and empty texts have no spans.
    """
    found = stage_table(find_matches(docs), "format-matches")
    spans = stage_table(located(found.where(F.size("found") > 0)), "located-matches")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("place")
    fixed = spans.where("base")
    chosen = judge(spans.where(F.col("kind").isin(*CANDIDATES))).where("personal").select("row", "start", "end", "kind", place)
    taken = fixed.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    free = ~F.exists(F.coalesce("taken", F.array().cast("array<struct<start:bigint,end:bigint>>")), lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    added = chosen.join(taken, "row", "left").where(free).select("row", "start", "end", "kind", "place", F.lit(False).alias("base"))
    every = fixed.select("row", "start", "end", "kind", place, "base").union(added)
    listed = every.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "place", "kind", "end", "base"))).alias("all"))
    kept = F.coalesce("all", F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint,base:boolean>>"))

    def plain(items: Column) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    return found.select("row", "doc_id").join(listed, "row", "left").select(
        "doc_id", plain(F.filter(kept, lambda s: s["base"])).alias("base"), plain(kept).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("done"))

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(
            F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit("<"), span["kind"], F.lit(">")
        )
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))).otherwise(
            F.struct(span["end"].alias("at"), F.array_append(state["done"], piece).alias("done"))
        )

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["done"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(spans, start, step, rest)
