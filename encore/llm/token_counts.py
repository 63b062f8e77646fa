"""Count a text's tokens without encoding all of it.

Most pre-tokens of ordinary text are single tokens.  Before any text is read, each
vocabulary string is merged on its own; those that come out as one token are proven, and
a pre-token equal to a proven string counts as one without merging.  Only the other
pre-tokens go through the merges.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import KEPT_PRE_TOKENS, ByteLevelBPE, ChunkTable, chunks, read_definition, tokenizer


def whole_tokens(bpe: ByteLevelBPE) -> frozenset[str]:
    """Vocabulary strings that encode, standing alone, as exactly their own token."""
    return frozenset(s for s, i in bpe.vocabulary.items() if bpe.merge(s) == [i])


class TokenCounter:
    """Counts tokens of texts with one tokenizer and its proven whole tokens."""

    def __init__(self, bpe: ByteLevelBPE, whole: frozenset[str]) -> None:
        self.bpe, self.whole = bpe, whole
        self._pieces = ChunkTable(lambda p: len(bpe.merge(p)), size=KEPT_PRE_TOKENS)
        self._first = ChunkTable(self._count)
        self._inner = ChunkTable(self._count, " ")

    def _count(self, chunk: str) -> int:
        return sum(1 if p in self.whole else self._pieces[p] for p in self.bpe.split(chunk))

    def count(self, text: str) -> int:
        """Number of tokens of a whole text; added tokens inside it count as one each."""
        total = 0
        for part, added in self.bpe.each_part(text):
            if added is not None:
                total += 1
            elif part:
                first, *inner = chunks(part)
                total += self._first[first] + sum(map(self._inner.__getitem__, inner))
        return total


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(tokenizer(definition), whole)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Number of tokens of ``text`` under the byte-level BPE tokenizer file at ``path``.

    Null counts as an empty text, which has none.  Begin and end tokens aren't added.
    """
    definition = read_definition(path)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(tokenizer(definition))))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*shared.value)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
