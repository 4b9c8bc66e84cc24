"""Tokenisers expressed with Spark's regular-expression functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a word in the word count and inverted index jobs: ASCII
# letters and the apostrophe. Case is kept.
WORD_CHARS = "A-Za-z'"
WORD_PATTERN = f"[{WORD_CHARS}]+"

# Characters of a term in the TF-IDF jobs: ASCII letters, digits and
# underscore (what `\w+` matches on ASCII text), lower-cased after extraction.
TERM_CHARS = "A-Za-z0-9_"
TERM_PATTERN = f"[{TERM_CHARS}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column, pattern: str = WORD_PATTERN, lowercase: bool = False) -> Column:
    """Array of the maximal runs of `pattern` in `text`; NULL text gives no tokens.

    Lower-casing happens after extraction, so only characters the pattern
    accepted are ever folded.
    """
    found = F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(pattern), 0), F.array().cast("array<string>")
    )
    return F.transform(found, F.lower) if lowercase else found


def split_tokens(text: str | Column, chars: str = WORD_CHARS) -> Column:
    """Tokens as a JVM-style `split` on the separators between runs of `chars`.

    Such a split keeps an empty leading piece when the text starts with a
    separator and has at least one word, returns a single empty piece for an
    empty text, and drops trailing empty pieces (so a text of separators only
    gives nothing). NULL text gives no tokens.
    """
    t = _col(text)
    words = tokens(t, f"[{chars}]+")
    leading_empty = (t == F.lit("")) | (t.rlike(f"^[^{chars}]") & (F.size(words) > 0))
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(
        F.concat(
            F.when(leading_empty, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")),
            words,
        )
    )
