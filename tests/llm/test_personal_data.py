"""Personal data against plain regular expressions; all data is made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from voltaic.llm.personal_data import find_personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "nothing here", "a@b.com_x@y.org 😀 me@x.y, +49 (0)30-123456789. 4111 1111 1111 1111 1.2.3.4.5 256.1.1.1 001.002.003.004",
    "9" * 30000 + " " + "a" * 30000, "1 " * 5000, "@@a@b.c@d.e..f@g.h +1+2 +12345678901234567890", "4111-1111-1111-1111 " * 500,
    "Call Mr James Smith, card 4111111111111112", "Call Mr James Smith, card 4111111111111112",
]


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or kind == "ip" and all(int(p) <= 255 for p in value.split(".")) or kind == "phone" and 9 <= len(digits) <= 15


def test_fixed_formats_like_plain_patterns(documents):
    for row in find_personal_data(documents(TEXTS)).collect():
        text = TEXTS[row.doc_id] or ""
        found = [(m.start(), n, k, m.end()) for n, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in row.base] == [(start, kind, end) for start, _, kind, end in sorted(found)]
        assert set(row.base) <= set(row.spans)
    assert find_personal_data(documents([])).count() == 0


def test_labelers_find_what_has_no_fixed_format(documents):
    docs = documents(TEXTS)
    found = docs.join(find_personal_data(docs), "doc_id").where("doc_id = 8")
    assert found.select(redact(F.col("text"), F.col("spans"))).first()[0] == "Call <name>, card <number>"


def test_names_without_a_title(documents):
    docs = documents(["Yesterday Maria Lopez came by.", "Then José García Márquez, not Maria, spoke.", "Ask Mr James Smith", "The Green River rose."])
    found = docs.join(find_personal_data(docs), "doc_id").orderBy("doc_id")
    assert [r[0] for r in found.select(redact(F.col("text"), F.col("spans"))).collect()] == [
        "Yesterday <name> came by.", "Then <name>, not Maria, spoke.", "Ask <name>", "The Green River rose.",
    ]
