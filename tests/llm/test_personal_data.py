"""Personal data against plain searches with Python's re. All addresses and numbers are made up for the test."""

import re

from kibble.llm import personal_data

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: int, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    return kind == 0 or (12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)


def _plain(text: str | None) -> list[tuple]:
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text or "") if _holds(kind, m.group()))


def _found(spark, texts: list) -> list[tuple[list, list]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows = sorted(personal_data.find_personal_data(docs).collect())
    return [([tuple(s)[:3] for s in r.spans if s.seed], [texts[r.doc_id][s.start : s.end] for s in r.spans if not s.seed]) for r in rows]


def test_seeds_equal_a_plain_search(spark):
    texts = [
        None, "", "no data", "a@b.c_d@e.f x@y z..@host.example. @a.b ü@ü.de",
        "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.2.3 1.2.3 99999999999999999999.1.1.1",
        "4111 1111-1111 1111, 4111111111111112 and 4111111111111111é",
        "\U0001f600 call +1 (555) 010-9999 or +49 30 1234 4111111111111111, +1 - - -",
        "+1 555 0100 999\n+1 555 0100 998 198.51.100.7 someone@mail.example.com",
        "7" * 30000, "a" * 30000 + "@", "a@" * 5000, "1 " * 5000, "+1" + " " * 5000, "1." * 5000, "x@y.z " * 3000,
    ]
    texts += texts[5:8]
    assert [seeds for seeds, _ in _found(spark, texts)] == [_plain(t) for t in texts]


def test_trusted_words_reveal_other_formats(spark):
    texts = [f"Write to us or ring the desk: +49 30 5550{n:03d} today" for n in range(90)]
    texts += ["Ring the desk: 030 5550999 today", "Part 030 5550998 is sold out", "desk: 12 of 40"]
    texts += [f"order {n} {5550000 + n}" for n in range(90)]
    found = [new for _, new in _found(spark, texts)]
    assert found[90:93] == [["030 5550999"], [], []] and not any(found[:90]) and not any(found[93:])


def test_no_documents_give_no_rows(spark):
    assert not _found(spark, [])
