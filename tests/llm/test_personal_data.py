"""Personal data against plain patterns. All names, numbers and addresses are made up for the test."""

import random
import re

from pairsim.llm.pii import find_personal_data, find_spans, luhn, mod_97, redact, redact_documents

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text):
    found = []
    for kind, pattern in SLOW.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]
            if valid():
                found.append((kind, *m.span()))
    return found


def test_base_kinds_equal_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@d.ef", "_x", ".", "..", "-", " ", "+1", "+", "(555)", "255", "256.", "1.2.3.4", "0001", "4111 1111 1111 1111", "4111111111111111", "é", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert [s[:3] for s in find_spans(text) if s.kind in SLOW] == slow_spans(text), text


def test_long_runs_are_read_once():
    for text in ("a" * 400_000, "1" * 400_000, "a@" * 200_000, "+1 " * 130_000, "9 " * 200_000):
        assert [s for s in find_spans(text) if s.kind != "email"] == []


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("DE89370400440532013000") and not mod_97("DE89370400440532013001")


def test_context_decides_on_weak_patterns():
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("Please call 555-867-5309 today") == ["national_phone"]
    assert kinds("Part 555-867-5309 is in stock") == []
    assert kinds("Her SSN is 123-45-6789.") == ["social_security"]
    assert kinds("Order 123-45-6789") == []
    assert kinds("Pay to DE89 3704 0044 0532 0130 00 soon") == ["iban"]
    assert kinds("Pay to DE89 3704 0044 0532 0130 01 soon") == []


def test_account_numbers_end_where_their_country_says():
    one, two = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    for text in (f"{one} BIC COBADEFF", f"{one} {two} 12 EUR", f"AB12 {one}", f"DE00 {two} {one} {one}"):
        found = [text[s.start : s.end] for s in find_spans(text) if s.kind == "iban"]
        assert found == re.findall(f"{one}|{two}", text)
        assert "3704" not in redact(text, find_spans(text))
    assert find_spans(f"{two}1") == find_spans(f"{two}x") == []


def test_tables_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, "Mail é@x to a.b@c.de or +49 30 1234567", 9), (2, None, 9), (3, "", 9), (None, "10.0.0.1", 9), (1, "clean", 9), (1, "clean", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = sorted(((r.doc_id, [tuple(s)[:3] for s in r.found], r.redacted) for r in find_personal_data(docs).collect()), key=repr)
    want = [(i, slow_spans(t or ""), redact(t, find_spans(t)) if slow_spans(t or "") else None) for i, t, _ in rows]
    assert got == sorted(want, key=repr)
    clean = redact_documents(docs)
    assert clean.columns == docs.columns
    assert sorted((r.text for r in clean.collect()), key=repr) == sorted(
        ["Mail é@x to [email] or [phone]", None, "", "[ip]", "clean", "clean"], key=repr
    )
    assert find_personal_data(docs.limit(0)).count() == 0
