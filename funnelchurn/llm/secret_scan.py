"""Find credentials in documents.

A keyword automaton passes over each text once. Regular expressions run only where a keyword
stands, anchored there, and tokens that carry their own checksum count only if it holds. Runs of
hexadecimal digits have no keyword and are found by their length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "checked")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Access tokens whose last six characters are the CRC-32 of the thirty before, in base 62.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {c: c + 32 for c in range(65, 91)}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def crc_base62(body: str) -> str:
    """The checksum that ends an access token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then by kind."""
    low = text.lower()
    if len(low) != len(text):  # some letters grow when lower-cased, which would shift positions
        low = text.translate(_LOWER)
    found, free = [], dict.fromkeys(_KEYWORDS, 0)  # free: where the kind's last match ended
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in automaton.iter(low))
    for start, kind in hits:
        if start < free[kind]:
            continue
        if kind == "assign" and (m := _ASSIGN.match(text, start)):
            free[kind], keep = m.end(), len(m[2]) >= 6
        elif kind == "access" and (m := _ACCESS.match(text, start)):
            free[kind], keep = m.end(), m.end() - start >= 20
        elif kind == "checked" and (m := _CHECKED.match(text, start)):
            free[kind], keep = m.end(), crc_base62(m[1]) == m[2]
        else:
            continue
        if keep:
            found.append((start, m.end(), kind))
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    for batch in batches:
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t, automaton)]
                 if t else [] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in each row of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id`` and ``secrets``, an array of ``(start, end, kind)`` in code points with an
    exclusive end: ``assign`` (a value given to a password, secret, token or key), ``access``
    (access key ids), ``hex`` (24 or more hexadecimal digits) and ``checked`` (tokens with a valid
    checksum). Spans of different kinds may overlap, those of one kind don't. Null and empty texts
    have none; repeated rows are scanned each; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc_id {id_type}, "
                                  "secrets array<struct<start:int,end:int,kind:string>>")
