"""Spans of personal data against plain regular expressions and checks in Python."""

import hashlib
import os
import random
import re

from pagetide.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if holds(kind, m[0])
    ]
    counts = [sum(f[3] == kind for f in found) for kind in PLAIN]
    joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))
    return (*counts, hashlib.sha256(joined.encode()).hexdigest())


def made_texts():
    """Made-up texts, dense in characters that the patterns turn on; no address or number is real."""
    draw = random.Random(6)
    parts = ["a@b.co", "@", ".", "-", " ", "+", "4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "0001.2.3.4", "(", ")", "\n", "é", "👍", "7", "x", "+49 30 1234567", "555-123-4567", "%"]
    return ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(1500)]


def test_base_kinds_equal_plain_patterns(spark, data_root, tmp_path):
    given = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect()]
    texts = [*made_texts(), None, "", "9" * 20000, "a.b-" * 5000, "+1" + " (2" * 5000, "1.1." * 5000, *given]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:6] for r in personal_data.personal_data(spark, str(tmp_path)).collect()}
    want = {i: plain(t) for i, t in enumerate(texts)}
    wrong = [(texts[i], got[i], want[i]) for i in want if got[i] != want[i]]
    assert not wrong, wrong[:3]


def test_masking_keeps_the_rest(spark):
    # Made-up credentials and numbers.
    rows = [
        (1, "mail a@b.co now, ssn 123-45-6789", 5),
        (2, None, 6),
        (3, "nothing here", 7),
        (4, "iban DE89 3704 0044 0532 0130 00 end", 8),
        (5, "iban DE88 3704 0044 0532 0130 00 end", 9),
    ]
    masked = personal_data.mask(spark.createDataFrame(rows, "doc_id long, text string, found int"))
    assert masked.columns == ["doc_id", "text", "found"]
    got = {r.doc_id: r.text for r in masked.collect()}
    assert got[1] == "mail <EMAIL> now, ssn <NATIONAL_ID>" and got[2] is None and got[3] == "nothing here"
    assert got[4] == "iban <IBAN> end" and "<IBAN>" not in got[5]
    assert personal_data.mask(masked.limit(0)).count() == 0


def test_context_counts_on_both_sides_and_for_whole_lists(spark):
    # Made-up numbers and credentials.
    many = ", ".join(f"123-45-{k}" for k in range(1000, 1030))
    texts = {
        "call 555-123-4567 or 555-987-6543": "call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "555-123-4567 (phone)": "<LOCAL_PHONE> (phone)",
        f"ssn: {many}.": "ssn: " + ", ".join(["<NATIONAL_ID>"] * 30) + ".",
        f"{many} are tax ids; each a tax id": ", ".join(["<NATIONAL_ID>"] * 30) + " are tax ids; each a tax id",
        " my_service_password=abcdefgh12345678": " my_service_password=<CREDENTIAL>",
        "part 555-123-4567 or 555-987-6543": "part 555-123-4567 or 555-987-6543",
        "call 555-123-4567 about the goods that came last week under order 555-987-6543": "call <LOCAL_PHONE> about the goods that came last week under order 555-987-6543",
    }
    masked = personal_data.mask(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.text for r in masked] == list(texts.values())
