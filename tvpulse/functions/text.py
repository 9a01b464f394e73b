"""Text folding for keywords: the same title typed with other case, accents or spacing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vietnamese letters with tone or vowel marks, lower case, and their bare Latin letters.
_MARKED = "àáảãạăằắẳẵặâầấẩẫậđèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵ"
_BARE = "aaaaaaaaaaaaaaaaadeeeeeeeeeeeiiiiiooooooooooooooooouuuuuuuuuuuyyyyy"


def fold_keyword(col: Column) -> Column:
    """Lower case, without diacritics (composed or decomposed), runs of white space as one space, trimmed."""
    unmarked = F.translate(F.regexp_replace(F.lower(col), r"\p{M}", ""), _MARKED, _BARE)
    return F.trim(F.regexp_replace(unmarked, r"\s+", " "))


def plain_title(text: str) -> str:
    """Lower case, without any combining mark, with single spaces between words."""
    marked = unicodedata.normalize("NFD", text.lower())
    return " ".join("".join(c for c in marked if unicodedata.category(c) != "Mn").replace("đ", "d").split())


@F.pandas_udf(T.StringType())
def title_of(texts: pd.Series) -> pd.Series:
    """:func:`plain_title` of a column; Spark has no function for the canonical decomposition."""
    return texts.map(plain_title, na_action="ignore")


def spelled_title(text: str) -> str:
    """Composed Unicode letters in lower case, with single spaces between words and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(T.StringType())
def spelled_title_of(texts: pd.Series) -> pd.Series:
    """:func:`spelled_title` of a column; Spark has no function for the canonical composition."""
    return texts.map(spelled_title, na_action="ignore")
