"""ASCII folding: Unicode NFKD decomposition, then every non-ASCII code
point removed.  Spark has no Unicode normalization function, so this is the
one vectorized Python UDF of the package; jobs apply it to distinct words
only, after counting, so it runs once per vocabulary entry."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def ascii_fold(words: pd.Series) -> pd.Series:
    return words.map(fold_text)


def label(word: str) -> str:
    """The lower-case ASCII form of a word, or the word itself if nothing is left of it."""
    return fold_text(word).lower() or word


@F.pandas_udf(T.ArrayType(T.StringType()))
def distinct_labels(words: pd.Series) -> pd.Series:
    """The different labels of each row's words, in order of appearance."""
    return words.map(lambda row: None if row is None else list(dict.fromkeys(map(label, row))))
