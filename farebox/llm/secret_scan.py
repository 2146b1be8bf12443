"""Secret scans: known forms, and random-looking strings that no form covers.

Known forms are assignments to names such as ``password`` or ``api_key``, cloud
access keys and long hex runs.  Any other long unbroken string is tested against
the alphabet its characters suggest (hex, base-32, letters of one case and digits,
letters and digits, or base-64):
chi-squared uniformity, runs above and below the middle of the alphabet and serial
correlation must all be what chance gives.  A likelihood ratio against typed text
(for one case, by how common its letters are and how digits mix with them) gives each string a p-value that falls with its length, and the Benjamini-Hochberg
rule over a document's strings bounds the share of false finds.

Positions count characters (code points); ends are exclusive.  Null and empty texts
have no spans.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read, text_or_empty

#: Kinds in the order that spans with one start are listed in.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base-32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower base-32": "234567abcdefghijklmnopqrstuvwxyz",
    "upper letters and digits": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower letters and digits": "0123456789abcdefghijklmnopqrstuvwxyz",
    "letters and digits": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base-64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: Shares of character classes in typed words, paths and names.
TYPED = {"digit": 0.08, "upper": 0.10, "lower": 0.77, "other": 0.05}
#: Alphabets with letters of one case, where shares of character classes say little.
ONE_CASE = ("base-32", "lower base-32", "upper letters and digits", "lower letters and digits")
#: Letters of typed words, in tenths of a percent.
LETTERS = dict(zip(
    "etaoinshrdlcumwfgypbvkjxqz",
    (127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 2, 2, 1, 1),
    strict=True,
))
#: Chance in typed text that a digit follows a letter, and a digit another digit.
DIGIT_AFTER = {False: 0.04, True: 0.7}
#: A randomness test fails below this two-sided p-value.
TEST_LEVEL = 0.001
#: Bound on the expected share of false finds among a document's random strings.
FALSE_DISCOVERY_RATE = 0.001


def _typed_share(char: str) -> float:
    if char.isdigit():
        return TYPED["digit"] / 10
    if char.isupper():
        return TYPED["upper"] / 26
    return TYPED["lower"] / 26 if char.islower() else TYPED["other"] / 4


def _typed_chances(string: str) -> list[float]:
    """The chance of each character in typed text of one case, given the one before."""
    total = sum(LETTERS.values())
    chances, digit = [], False
    for char in string.lower():
        after = DIGIT_AFTER[digit]
        digit = char.isdigit()
        chances.append(after / 10 if digit else (1 - after) * LETTERS[char] / total)
    return chances


def _normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def random_p_value(string: str) -> float:
    """The chance that typed text looks as random as this string; 1 if a randomness test fails."""
    string = string.rstrip("=")
    present = set(string)
    name, alphabet = next((name, a) for name, a in ALPHABETS.items() if present <= set(a))
    size, n = len(alphabet), len(string)
    values = np.array([alphabet.index(c) for c in string])
    counts = np.bincount(values, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    # Wilson and Hilferty's normal form of the chi-squared distribution.
    spread = 2 / (9 * (size - 1))
    uniform = ((chi / (size - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
    high = values >= size / 2
    up = int(high.sum())
    down = n - up
    if not up or not down:
        return 1.0
    mean = 2 * up * down / n + 1
    runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(
        max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    )
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n)
    if uniform > 0 and _normal_p(uniform) < TEST_LEVEL or min(_normal_p(runs), _normal_p(serial)) < TEST_LEVEL:
        return 1.0
    typed = _typed_chances(string) if name in ONE_CASE else map(_typed_share, string)
    ratio = sum(math.log(1 / size / chance) for chance in typed)
    return math.exp(-max(0.0, ratio))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, by start, then kind as in ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end in spans)
    candidates, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            candidates.append((random_p_value(m[0]), *m.span()))
    candidates.sort()
    found = 0
    for rank, (p, _, _) in enumerate(candidates, 1):
        if p <= FALSE_DISCOVERY_RATE * rank / len(candidates):
            found = rank
    spans += [("random", start, end) for _, start, end in candidates[:found]]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """Secrets of a text column as ``array<struct<kind, start, end>>``."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        keys = ("kind", "start", "end")
        return texts.map(lambda text: [dict(zip(keys, s, strict=True)) for s in find_spans(text)])

    return spans(text_or_empty(text))


def redact(text: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secrets replaced by ``mark``; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(content):
            if content is None:
                return None
            parts, at = [], 0
            for _, start, end in find_spans(content):
                if start >= at:
                    parts += [content[at:start], mark]
                at = max(at, end)
            return "".join([*parts, content[at:]])

        return texts.map(clean)

    return redacted(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """All documents with the secrets in their texts replaced and ``n_chars`` set anew."""
    clean = documents.withColumn("text", redact(F.col("text")))
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def scan_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = read(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
