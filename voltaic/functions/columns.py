"""Column expressions shared by the jobs.

All of them stay inside Spark's expression engine (no Python UDFs) and are safe
under ANSI mode: bad casts, zero divisors and short arrays give NULL, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tariff action ids and their names, as the tariff policy emits them.
ACTION_LABELS = {0: "NO_OP", 1: "TRAILER", 2: "AVERAGE", 3: "LEADER", 4: "NEW_ITERATION"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


# A bare NaN token in JSON value position (after '[', ',' or ':'), kept with the
# white space before it.
_JSON_NAN = r"(?<=[\[,:])(\s*)NaN(?=\s*[,\]}])"


def json_nan_to_null(c: str | Column) -> Column:
    """JSON text with every bare NaN value written as null.

    One regular-expression pass over the text, so parsed arrays need no
    element-wise clean-up (array lambdas are evaluated row by row, outside the
    generated code)."""
    return F.regexp_replace(col(c), _JSON_NAN, "$1null")


def parse_double(c: str | Column) -> Column:
    """Text to double after trimming white space; NULL when it is not a number."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "").try_cast("double")


def parse_long(c: str | Column) -> Column:
    """Text to bigint; accepts integral decimals such as '360.0'."""
    d = parse_double(c)
    return F.when(d == F.floor(d), d.cast("long"))


def is_blank(c: str | Column) -> Column:
    """True for an empty line or one of white space only."""
    return col(c).rlike(r"^\s*$")


def label_map(c: str | Column, labels: dict[int, str] = ACTION_LABELS) -> Column:
    """Maps an integer code to its label; NULL for codes not in the map."""
    m = F.create_map(*[x for k, v in sorted(labels.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col(c))


def split_numbers(c: str | Column, sep: str = ";") -> Column:
    """Splits a separated string into doubles, dropping empty or blank tokens.

    A token that is not a number becomes NULL, so ``size`` still counts it.
    """
    toks = F.filter(F.split(col(c), sep), lambda t: ~is_blank(t))
    return F.transform(toks, lambda t: parse_double(t))


def file_name(path: str | Column) -> Column:
    return F.substring_index(col(path), "/", -1)


def game_of_file(path: str | Column) -> Column:
    """The game id of a per-game file: its file name up to the first dot."""
    return F.substring_index(file_name(path), ".", 1)


def kind_of_file(path: str | Column) -> Column:
    """The file kind: the file name after its first dot, e.g. 'imbalance-stats.csv'."""
    name = file_name(path)
    dot = F.instr(name, ".")
    return F.when(dot > 0, F.substr(name, dot + 1)).otherwise(F.lit(""))


def elem(arr: str | Column, i: int | Column) -> Column:
    """0-based element access that gives NULL when out of range."""
    idx = F.lit(i) if isinstance(i, int) else i
    return F.get(col(arr), idx)


def select_family(df, prefixes=(), contains=(), exclude=()):
    """The columns of ``df`` whose name starts with one of ``prefixes`` or holds
    one of ``contains``, minus those named in ``exclude``; a pure projection."""
    names = [
        c for c in df.columns
        if (any(c.startswith(p) for p in prefixes) or any(s in c for s in contains)) and c not in set(exclude)
    ]
    return df.select(*names)
