"""Column functions for text fields: stripping, case, blanks, booleans, names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode white-space characters (property White_Space): tab, line feed,
# vertical tab, form feed, carriage return, the file/group/record/unit
# separators, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.  Spark's trim() alone
# removes only the ASCII space.
UNICODE_SPACES = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lower-case Latin letters that look like Cyrillic letters, and the Cyrillic
# letter each one folds into, position by position.
LATIN_LOOKALIKES = "abcehkmoptxyuin"
CYRILLIC_FOLDS = "авсенкмортхууип"

# Raw texts that mean "true" for a boolean flag, compared after lower-casing.
TRUE_TOKENS = ("true", "1", "t")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def clean_text(c: Column | str, case: str | None = None) -> Column:
    """Strip, optionally change case ('lower' or 'upper'), and turn blank into null."""
    out = strip(c)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    elif case is not None:
        raise ValueError(f"unknown case: {case}")
    return F.nullif(out, F.lit(""))


def parse_flag(c: Column | str) -> Column:
    """True exactly when the raw text, lower-cased and not stripped, is a true token."""
    return F.coalesce(F.lower(_col(c)).isin(*TRUE_TOKENS), F.lit(False))


def fold_lookalikes(c: Column | str) -> Column:
    """Lower-case a name and fold Latin look-alike letters into Cyrillic.

    Folding is not transliteration: only letters that look alike are replaced, so
    a Latin 'Anna' becomes 'аппа' and stays apart from the Cyrillic 'Анна'.
    A null name gives ''.  Nothing is stripped.
    """
    return F.translate(F.lower(F.coalesce(_col(c), F.lit(""))), LATIN_LOOKALIKES, CYRILLIC_FOLDS)


def standardize_name(name: str) -> str:
    """Column-name rule for incoming files: lower-case, strip, spaces to '_'."""
    return name.lower().strip().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[standardize_name(c) for c in df.columns])


def row_json(cols: list[str]) -> Column:
    """The given fields of a row as one JSON object, null fields included."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
