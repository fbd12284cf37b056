import random
import re

from pyspark.sql import functions as F

from kestrel.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_spans(text):
    """The base kinds by their plain patterns."""
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in pii.CARD.finditer(text) if 16 <= len(n := pii.digits(m[0])) <= 19 and pii.luhn_valid(n)]
    return out + [("phone", *m.span()) for m in pii.PHONE.finditer(text) if 8 <= len(pii.digits(m[0])) <= 15]


def test_base_kinds_equal_the_plain_patterns_on_random_texts():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@._-+ 0123456789()é", k=rng.randint(0, 40)))
        assert [s[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS] == plain_spans(text)


def test_checksums_and_context():
    # Numbers made up for this test; the account number is the usual documentation example.
    assert [s.kind for s in pii.find_spans("pay 4111 1111 1111 1111 or 4111 1111 1111 1112")] == ["card"]
    assert [s.kind for s in pii.find_spans("IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00")] == ["iban"]
    assert pii.find_spans("555-123-4567 parts") == [] and pii.find_spans("call 555-123-4567")[0].kind == "local_phone"


def test_secrets_of_any_length():
    # Tokens made up for this test.
    for n in (20, 200, 201, 5000):
        text = "token: " + ("a1B2_-" * n)[:n] + " end"
        assert [s[:3] for s in pii.find_spans(text)] == [("secret", 7, 7 + n)]
        assert pii.redact(text) == "token: <SECRET> end"


def test_columns_on_odd_rows(spark):
    texts = [None, "", "é a@b.cd", "é a@b.cd", "1" * 100_000, "a@b.cd and +1 (555) 010-9999"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").orderBy("n")
    spans = rows.select(pii.span_list(pii.spans_column(F.col("text")), pii.BASE_KINDS)).collect()
    assert [r[0] for r in spans] == ["", "", "email:2:8", "email:2:8", "", "email:0:6,phone:11:28"]
    assert [r[0] for r in rows.select(pii.redacted_column(F.col("text"))).collect()][:4] == [None, "", "é <EMAIL>", "é <EMAIL>"]
