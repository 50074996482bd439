"""Known licences among texts, found by the digest of their canonical wording.

The canonical form has no letter case, punctuation or line breaks, leaves copyright
lines out, and uses one spelling for words that have several. Two texts with the same
form have the same digest. Whole documents and each of their lines are looked up, so
both licence files and one-line notices are found.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from . import tables
from .licence_texts import NAMES, NOTICES, SPELLINGS, TEXTS, full_texts, gnu_headers
from .words import buffers, hash_column, hash_words, mix, powers, slices

# Typographic quotes, dashes and signs, which count as punctuation.
_SIGNS = "[ ©«»‐-‧‰-⁞]"


def _word(text: str) -> np.uint64:
    return hash_column(pa.array([text])).hashes[0]


class Canonical:
    """Digests of canonical texts and lines."""

    def __init__(self):
        pairs = sorted((int(_word(a)), int(_word(b))) for a, b in SPELLINGS.items())
        self.variants, self.standard = (np.array(x, np.uint64) for x in zip(*pairs))
        self.copyright, self.c, self.all = _word("copyright"), _word("c"), [_word(w) for w in ("all", "rights", "reserved")]

    def digests(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, line (0: the whole text), word count and digest of all texts and lines with words."""
        column = column.fill_null("")
        signs = pc.match_substring_regex(column, _SIGNS)
        if pc.any(signs).as_py():
            column = pc.if_else(signs, pc.replace_substring_regex(column, _SIGNS, " "), column)
        data, offsets = buffers(column)
        words = hash_words(data, offsets)
        h = words.hashes.copy()
        at = np.minimum(np.searchsorted(self.variants, h), len(self.variants) - 1)
        h = np.where(self.variants[at] == h, self.standard[at], h)
        if not len(h):
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        text = np.repeat(np.arange(len(column)), np.diff(words.first))
        feeds = np.concatenate([[0], np.cumsum(data == 10)])
        line = feeds[words.starts] - feeds[offsets[text]] + 1
        opens = np.ones(len(h), bool)
        opens[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        first, group = np.flatnonzero(opens), np.cumsum(opens) - 1
        second, third = (np.concatenate([h[k:], np.zeros(k, np.uint64)])[first] for k in (1, 2))
        owned = (h[first] == self.copyright) | (h[first] == self.c) & (second == self.copyright)
        owned |= (h[first] == self.all[0]) & (second == self.all[1]) & (third == self.all[2])
        keep = ~owned[group]
        whole, n_whole, of_whole = self._sum(h[keep], text[keep])
        part, n_part, of_part = self._sum(h[keep], group[keep])
        return (np.concatenate([whole, text[first][part]]), np.concatenate([np.zeros_like(whole), line[first][part]]),
                np.concatenate([n_whole, n_part]), np.concatenate([of_whole, of_part]))

    @staticmethod
    def _sum(h: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups of consecutive words: number, word count and digest."""
        if not len(h):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        n = np.diff(np.concatenate([first, [len(h)]]))
        place = np.arange(len(h)) - np.repeat(first, n)
        total = np.add.reduceat(h * powers(0xA24BAED4963EE407, int(n.max()))[place], first)
        return group[first], n, mix(total + n.astype(np.uint64))


def known_licences(extra: list[tuple[str, str]] = ()) -> list[tuple[str, int, int]]:
    """(licence, word count, digest) of the known texts and notices, and of ``extra`` (licence, text) pairs."""
    wordings = [*TEXTS, *full_texts(), *gnu_headers(), *extra, *((key, notice.format(name)) for key, names in NAMES.items()
                                  for name in names for notice in NOTICES)]
    text, line, n, digest = Canonical().digests(pa.array([w for _, w in wordings]))
    whole = line == 0
    return sorted({(wordings[t][0], int(k), int(d)) for t, k, d in
                   zip(text[whole], n[whole], digest[whole].view(np.int64))})


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  extra: list[tuple[str, str]] = ()) -> DataFrame:
    """Documents and lines that are a known licence text or notice.

    One row per finding: the id, ``line`` (from 1; 0 when the whole text matches),
    ``license`` and ``n_words``. A text of one line is reported both as the whole and
    as line 1. Null and empty texts and texts of copyright lines alone match nothing;
    each repeated row has its own findings. ``extra`` adds known (licence, text) pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical = Canonical()
        for whole in batches:
            for batch in slices(whole, "text"):
                row, line, n, value = canonical.digests(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row, pa.int64())), pa.array(line, pa.int32()),
                     pa.array(n, pa.int32()), pa.array(value.view(np.int64), pa.int64())],
                    names=["id", "line", "n_words", "digest"])

    chosen = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    digests = chosen.mapInArrow(digest, f"id {chosen.schema['id'].dataType.simpleString()}, line int, n_words int, digest long")
    known = spark.createDataFrame(known_licences(extra), "license string, n_words int, digest long")
    return (digests.join(known, ["digest", "n_words"])
            .select(F.col("id").alias(doc_id), "line", "license", "n_words"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in ``documents``."""
    return find_licences(tables.read(spark, tables_dir, "documents"))
