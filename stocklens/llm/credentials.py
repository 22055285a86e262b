"""Secret scan: known credential formats, and other strings that look randomly generated.

Three formats are always reported: values assigned to credential names, access key ids and long
hexadecimal strings. Any other long run of encoding characters goes through a battery of tests for
the encoding that its characters suggest:

* chi-squared distance from a uniform alphabet, compared with what ordinary words of the same
  length reach, which gives the chance that a word-like string is this uniform;
* a runs test on characters above and below the middle of the alphabet;
* the serial correlation of neighbouring characters.

Strings that the last two tests accept as random are reported if the first chance stays significant
under the Benjamini-Hochberg rule over all runs of the text. Short strings carry little evidence, so
their chance is never small: the battery needs no separate length limit to avoid false alarms.

Runs of digits only are left out. So are runs without a digit that read as words: between separators,
they are in one case apart from the first letter, or every capital is followed by two small letters,
as in names joined from words. About one in 1,000 random strings of 20 letters looks like that, too.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType())
)
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
NAME_HINT = re.compile(r"passw|secret|token|api", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
SEPARATOR = re.compile(r"[+/_-]")
CAPITAL_INSIDE = re.compile(r"[A-Z](?![a-z]{2})")

# The alphabets of common encodings, smallest first, in the order of their character values.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
# Chance that two letters drawn from ordinary text in a European language are equal.
LETTER_COINCIDENCE = 0.07
FALSE_DISCOVERY_RATE = 0.01
ACCEPTED_AS_RANDOM = 0.001


def _below(z: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _reads_as_words(letters: str) -> bool:
    parts = SEPARATOR.split(letters)
    return all(p.isupper() or p[1:].islower() or not CAPITAL_INSIDE.search(p) for p in parts)


def chance_of_words(run: str) -> float:
    """The chance that word-like text is as random as ``run``; 1 if a test finds the run not random."""
    run = run.rstrip("=")
    seen = set(run)
    alphabet = next((a for a in ENCODINGS if seen.issubset(a)), None)
    digits = seen & set("0123456789")
    if alphabet is None or digits == seen or (not digits and _reads_as_words(run)):
        return 1.0
    n, k = len(run), len(alphabet)
    values = np.array([alphabet.index(c) for c in run])

    high = values >= k / 2
    n_high = int(high.sum())
    if n_high in (0, n):
        return 1.0
    expected = 1 + 2 * n_high * (n - n_high) / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + int((high[1:] != high[:-1]).sum())
    if 2 * _below(-abs(runs - expected) / spread) < ACCEPTED_AS_RANDOM:
        return 1.0

    centred = values - values.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    if 2 * _below(-abs(correlation + 1 / n) * math.sqrt(n)) < ACCEPTED_AS_RANDOM:
        return 1.0

    counts = np.bincount(values, minlength=k)
    chi_squared = float(((counts - n / k) ** 2).sum() * k / n)
    excess = (n - 1) * max(k * LETTER_COINCIDENCE - 1, 0)  # what words add to the k - 1 of random strings
    return _below((chi_squared - (k - 1 + excess)) / math.sqrt(2 * (k - 1 + 2 * excess)))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then in the order of ``KINDS``."""
    found = []
    if NAME_HINT.search(text):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(start, end) for _, start, end in found]
    runs = [m.span() for m in RUN.finditer(text)]
    if runs:
        chances = sorted((chance_of_words(text[a:b]), a, b) for a, b in runs)
        significant = [
            i for i, (p, _, _) in enumerate(chances, 1) if p <= FALSE_DISCOVERY_RATE * i / len(chances)
        ]
        for _, a, b in chances[: max(significant, default=0)]:
            if not any(a < end and start < b for start, end in known):
                found.append(("random", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Spans of the secrets in each text, in code points, end exclusive; none in a null text."""
    return texts.fillna("").map(
        lambda text: [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)]
    )


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: numbers of secrets of the known formats, a digest of their places, and all spans."""
    scanned = docs.select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
