"""Exact token counts at every word-aligned prefix of a text.

The tokenizer never merges across white space, so the count of a prefix that ends between
words is the count of the shorter prefix plus that of the last word. One pass fills this
table of prefix counts; how many tokens a text has, where it must be cut to fit a budget and
how many tokens lie between two places are then lookups, without encoding again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import ship_package
from eventflow.sources.tables import read_table

#: Characters split into words at once, so that a very long text needs little memory.
PIECE = 1 << 20
_SPACE = re.compile(r"[ \t\n\r]")
#: Words whose token counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
MAX_TOKENS = 2048


class WordTokens:
    """Token counts by word; unseen words are encoded together."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> np.ndarray:
        found = list(map(self.known.get, words))
        if None in found:
            new = list({w for w, n in zip(words, found) if n is None})
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known = {}
                new = list(set(words))
            for first in range(0, len(new), 2048):
                group = new[first:first + 2048]
                encoded = self.tokenizer.encode(group, is_pretokenized=True, add_special_tokens=False)
                places = np.array(encoded.word_ids, dtype=np.int64)
                self.known.update(zip(group, np.bincount(places, minlength=len(group)).tolist()))
            found = list(map(self.known.__getitem__, words))
        return np.array(found, dtype=np.int64)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Parts of ``text`` that end before a white space character, which no part holds."""
    start = 0
    while cut := _SPACE.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def prefix_counts(known: WordTokens, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the text's prefixes in characters, and each prefix's token count.

    Both start with 0. A prefix is listed when white space, or nothing, follows it.
    """
    if "<|" not in text:  # special strings are matched by case, words are not
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    lengths, tokens = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for part in pieces(text):
        words = _SPACE.split(part)
        lengths.append(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        tokens.append(known.counts(words))
    ends = np.cumsum(np.concatenate(lengths)) - 1
    ends[0] = 0
    return ends, np.cumsum(np.concatenate(tokens))


def longest_prefix(ends: np.ndarray, counts: np.ndarray, budget: int) -> int:
    """Characters of the longest listed prefix of at most ``budget`` tokens."""
    return int(ends[np.searchsorted(counts, budget, side="right") - 1])


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_table(spark: SparkSession, tokenizer_file: str, text: Column, budget: int = MAX_TOKENS) -> Column:
    """struct(n_tokens, fits): a text's token count, and how many characters fit ``budget`` tokens.

    The tokenizer's definition is sent to the tasks, so only the caller needs the file. A null
    text counts as empty.
    """
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, fits long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordTokens(_tokenizer(definition.value))
        for texts in batches:
            tables = (prefix_counts(known, t or "") for t in texts)
            rows = [(counts[-1], longest_prefix(ends, counts, budget)) for ends, counts in tables]
            yield pd.DataFrame(rows, columns=["n_tokens", "fits"], dtype="int64")

    return count(text)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's bytes and tokens: doc_id, n_bytes, n_tokens, over_limit (above 2,048 tokens),
    fits (characters of the longest prefix, cut between words, within the limit).

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_table(spark, path, F.col("text")).alias("table"))
    return counted.select("doc_id", "n_bytes", "table.n_tokens",
                          (F.col("table.n_tokens") > MAX_TOKENS).alias("over_limit"), "table.fits")
