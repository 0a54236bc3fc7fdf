"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments to secret-like names, access key ids and long
hexadecimal runs. Any other unbroken string is read through a sliding window:
the Shannon entropy of the window is kept up to date from the counts of the
characters that enter and leave, and compared with the limit of the string's
character class. Strings of harmless forms are suppressed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes, the first that fits a whole string, with the least entropy in bits of a suspicious window.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8),
)
#: Harmless however random they look: words joined by signs, ids in the form 8-4-4-4-12, and paths.
ALLOWED = re.compile(
    r"[+/_=-]*+[A-Z]?+[a-z]*+(?:[+/_=-]++[A-Z]?+[a-z]*+)*+|[A-Z+/_=-]+"
    r"|[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}|/?(?:[a-z0-9_-]{1,16}/)+[a-z0-9_-]{0,16}"
)
_TERMS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(text: str, limit: float) -> list[tuple[int, int]]:
    """Merged (start, end) of the windows of ``text`` whose entropy reaches ``limit`` bits."""
    counts: dict[str, int] = {}
    total, found = 0.0, []
    least = WINDOW * (math.log2(WINDOW) - limit) + 1e-9
    for k, c in enumerate(text):
        if k >= WINDOW:
            old = text[k - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total -= _TERMS[n] - _TERMS[n - 1]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if k >= WINDOW - 1 and total <= least:
            begin = k - WINDOW + 1
            if found and found[-1][1] >= begin:
                found[-1] = (found[-1][0], k + 1)
            else:
                found.append((begin, k + 1))
    return found


def find_secrets(text: str | None) -> list[Span]:
    """(start, end, kind) of every secret of a text in code points, by start and then kind; null has none."""
    text = text or ""
    spans = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if not ALLOWED.fullmatch(m[0]):
            limit = next(least for form, least in CLASSES if form.fullmatch(m[0]))
            if limit < math.inf:
                spans += [(m.start() + a, m.start() + b, 3) for a, b in random_stretches(m[0], limit)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row of ``docs`` (doc_id, text, any others).

    ``secrets`` is an array of (start, end, kind) by start; empty for null and
    blank texts. Rows that repeat a doc_id are scanned each for itself.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)] for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "secrets": found})

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInPandas(scan, "doc_id long, secrets array<struct<start: int, end: int, kind: string>>")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with its secrets masked in ``text``, and ``n_chars``, where there is one, counted anew."""
    hide = F.pandas_udf(lambda texts: texts.map(lambda t: masked(t, mask)), "string")
    clean = docs.withColumn("text", hide("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def span_digest(docs: DataFrame) -> DataFrame:
    """Counts of each known form and a digest of the spans of every document, from :func:`scan_secrets`."""
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(docs).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
