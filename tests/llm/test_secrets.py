"""Secret spans against Python's re, on random and on very long texts made up for the test."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from crease.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def named_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_named_spans_of_random_texts(spark):
    pick = random.Random(21)
    bits = ["token", "API_KEY", "apikey", "Secret", "=", ": ", '"', " ", "é", "\n", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789ab", "cafe", "x", "-", "😀"]
    texts = [None, "", *("".join(pick.choices(bits, k=pick.randrange(60))) for _ in range(800))]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", secret_scan.secret_spans("text").alias("spans")).collect()
    for row in found:
        spans = [tuple(s) for s in row.spans]
        named = [s for s in spans if s[3] != "random"]
        assert spans == sorted(spans) and named == named_spans(texts[row.id] or "")
        others = [s for s in spans if s[3] == "random"]
        assert not any(a[0] < b[2] and b[0] < a[2] for a in others for b in named)
    masked = dict(secret_scan.redact(rows, "text").collect())
    for number, text in enumerate(texts):
        hidden = {i for start, _, stop, _ in named_spans(text or "") for i in range(start, stop)}
        if not hidden:
            continue
        assert "[secret]" in masked[number]
        # What is left is what lies between the secrets, but for what else looked random or was cut off by one.
        assert len(masked[number].replace("[secret]", "")) <= len(text) - len(hidden)


def test_very_long_texts(spark):
    pick = random.Random(22)
    image = "".join(pick.choices(string.ascii_letters + string.digits + "+/", k=300_000))
    keys = ["".join(pick.choices("0123456789abcdef", k=32)) for _ in range(10_000)]
    rows = spark.createDataFrame([(1, f"see {image}."), (2, " ".join(keys)), (3, "word " * 200_000)], "id int, text string")
    found = rows.select("id", secret_scan.secret_spans("text").alias("spans")).select("id", F.size("spans").alias("n"), F.get("spans", F.lit(0)).alias("first"))
    found = {row.id: (row.n, row.first and tuple(row.first)) for row in found.collect()}
    assert found[1] == (1, (4, 3, 300_004, "random")) and found[2] == (10_000, (0, 2, 32, "hex")) and found[3] == (0, None)
    masked = dict(secret_scan.redact(rows, "text").collect())
    assert masked[1] == "see [secret]." and masked[2] == " ".join(["[secret]"] * 10_000) and masked[3] == "word " * 200_000
