"""Normal forms of names, for finding spelling variants of one company."""

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_name_text(name: str | None) -> str | None:
    """NFKC composition, full case folding, blanks trimmed and inner runs of space collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Arrow-batched normal form of a name column (Spark has no NFKC or case folding)."""
    return names.map(normal_name_text, na_action="ignore")


# The characters with Unicode's White_Space property.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_text(text: str) -> str:
    """NFKC composition with white space trimmed and inner runs of it made one space."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", text)).strip(" ")


@F.pandas_udf(T.StructType([T.StructField("plain", T.StringType()), T.StructField("folded", T.StringType())]))
def plain_and_folded(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched plain form of texts, and that form after full case folding."""
    plain = texts.map(plain_text)
    return pd.DataFrame({"plain": plain, "folded": plain.map(str.casefold)})


def normal_person_text(name: str | None) -> str | None:
    """A person's name compared loosely: normal form as above, accents removed."""
    base = normal_name_text(name)
    if base is None:
        return None
    decomposed = unicodedata.normalize("NFKD", base)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def normal_person_name(names: pd.Series) -> pd.Series:
    """Arrow-batched loose form of a person's name."""
    return names.map(normal_person_text, na_action="ignore")


# Ship these helpers to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
