"""Search for secrets in texts: known patterns, and random strings that tokenize badly.

A byte-pair vocabulary covers ordinary words and names with few tokens, while random strings
fall into many short ones. Long strings with few characters per token are therefore reported,
unless they have the form of a digest or of a common identifier.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.encoding import kept_model

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before it joins bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
MAX_CHARS_PER_TOKEN = 2.2
MASK = "[SECRET]"

#: A named value, and how long it must be.
_ASSIGN = re.compile(r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ASSIGN_LENGTH = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings of twenty or more characters with a letter.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Digests by their number of hexadecimal digits (md5 to sha-512), and UUIDs.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")

_SPANS = "array<struct<kind:string,start:long,end:long>>"


def _load_vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def _vocabulary(path: str):
    return kept_model(_load_vocabulary, path)


def find_spans(text: str, vocabulary, limit: float = MAX_CHARS_PER_TOKEN) -> list[tuple]:
    """(kind, start, end) of all findings, by start and kind; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= _ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    base, at, covered = sorted(found), 0, 0  # covered: where the spans begun so far end
    for m in _CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] <= m.start():
            covered, at = max(covered, base[at][2]), at + 1
        if (covered < m.end() and not _KNOWN.fullmatch(m[0])
                and len(m[0]) < limit * len(vocabulary.encode_ordinary(m[0]))):
            found.append((m.start(), 3, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def masked(text: str, spans: list[tuple]) -> str:
    """The text with every finding, or run of overlapping findings, replaced by ``MASK``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _scan(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(path)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_spans(text.as_py() or "",
                                                                             vocabulary)]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)],
                                         names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) in code points.

    Whole texts are read; null and empty texts have no spans. Repeated rows are reported each;
    an empty table gives no rows. Other columns are ignored.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(functools.partial(_scan, path=path), f"doc_id long, spans {_SPANS}")


def mask_secrets(text: Column, tokenizer_dir: str) -> Column:
    """The text column with its secrets masked; null stays null."""
    path = os.path.join(tokenizer_dir, VOCABULARY)

    @F.pandas_udf("string")
    def mask(texts):
        vocabulary = _vocabulary(path)
        return texts.map(lambda x: masked(x, find_spans(x, vocabulary)), na_action="ignore")

    return mask(text)
