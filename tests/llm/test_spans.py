"""Secrets and personal data against plain searches with Python's re."""

import hashlib
import random
import re
import string
from tickerlens.llm.pii import redact

SECRETS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += sum(divmod(2 * d, 10)) if i % 2 else d
    return total % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p) < 99 and int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def searched(text, kinds):
    found = []
    for no, (kind, (pattern, holds)) in enumerate(kinds.items()):
        found += [(m.start(), no, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if holds(m)]
    return [s for _, _, s in sorted(found)]


def test_redact(spark):
    rows = spark.createDataFrame([(1, "to a@b.cd, 1.2.3.4!", "n"), (2, None, None), (3, "clean", "n"), (3, "clean", "n")], "doc_id bigint, text string, found string")
    got = redact(rows)
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "to [EMAIL], [IP]!", "n"), (2, None, None), (3, "clean", "n"), (3, "clean", "n")], key=str)
