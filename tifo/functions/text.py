"""String functions: name normalisation and keyword classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Club affixes removed, in this order, before taking a name's first token.
CLUB_AFFIXES = ("Real ", "Club ", "Deportivo ", "Atlético ", "Sporting ", "Unión ",
                " CF", " FC", " SC", " Balompié", " United")

# Competition keywords, first match wins (case-sensitive); the default is Liga.
COMPETITION_RULES = (("Champions", "Champions"), ("Copa", "Copa"), ("Super", "Super"))
COMPETITION_DEFAULT = "Liga"

# Canonical competition names of the match feed.
COMPETITION_NAMES = ("Liga Nacional", "Champions Continental", "Copa Regional", "Supercopa")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_affixes(col: Column | str, affixes: Sequence[str] = CLUB_AFFIXES) -> Column:
    out = _c(col)
    for affix in affixes:
        out = F.replace(out, F.lit(affix), F.lit(""))
    return F.trim(out)


def name_key(col: Column | str, affixes: Sequence[str] = CLUB_AFFIXES) -> Column:
    """First token, up to a space, of a name with its club affixes removed."""
    return F.split_part(strip_affixes(col, affixes), F.lit(" "), F.lit(1))


def keyword_classify(col: Column | str, rules=COMPETITION_RULES,
                     default: str = COMPETITION_DEFAULT) -> Column:
    """The label of the first rule whose keyword the text contains."""
    text = _c(col)
    out = None
    for keyword, label in rules:
        cond = F.coalesce(text.contains(keyword), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def collapse_spaces(col: Column | str) -> Column:
    return F.regexp_replace(F.trim(_c(col)), r"\s+", " ")


def canonical_choice(col: Column | str, names: Sequence[str] = COMPETITION_NAMES) -> Column:
    """Trim, collapse white space and return the canonical spelling that
    equals the text ignoring case; other text is returned cleaned."""
    cleaned = collapse_spaces(col)
    out = None
    for name in names:
        cond = F.lower(cleaned) == F.lit(name.lower())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(cleaned)


def normalise_token(col: Column | str) -> Column:
    """Trim, lower-case and turn spaces into underscores."""
    return F.replace(F.lower(F.trim(_c(col))), F.lit(" "), F.lit("_"))
