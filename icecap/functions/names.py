"""Player-name spelling.

Feed names arrive upper case with first and last name joined by a dot
(``J.T..MILLER``, ``PIERRE-LUC.DUBOIS``). Display spelling turns the last dot
into a space, title-cases each word on Unicode word boundaries (a hyphen starts
a word, an apostrophe or a dot between letters does not), then upper-cases a
lone letter between two dots again, so ``J.T..MILLER`` reads ``J.T. Miller``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Letters with one capital and one small form, which a word may consist of.
LETTER = "[A-Za-zÀ-ÖØ-Þà-öø-þ]"
PLAIN = rf"^{LETTER}+(-{LETTER}+)*\.{LETTER}+(-{LETTER}+)*\z"
INITIALS = rf"^{LETTER}\.[A-Za-z]\.\.{LETTER}+\z"


def normalize_name(name: Column | str) -> Column:
    """Display spelling of a raw feed name; null stays null."""
    raw = F.col(name) if isinstance(name, str) else name
    spaced = F.regexp_replace(raw, r"\.([^.]*)$", " $1")
    # The UNICODE collation makes initcap follow ICU word boundaries.
    titled = F.collate(F.initcap(F.collate(spaced, "UNICODE")), "UTF8_BINARY")
    tokens = F.regexp_extract_all(titled, F.lit(r"(\.[a-z]\.|(?s).)"), 1)
    fixed = F.array_join(
        F.transform(tokens, lambda t: F.when(F.length(t) == 3, F.upper(t)).otherwise(t)), "")
    spelled = F.when(titled.rlike(r"\.[a-z]\."), fixed).otherwise(titled)
    # Most names are plain words, where the costly word boundaries are just spaces and hyphens.
    words = F.initcap(F.replace(F.replace(raw, F.lit("."), F.lit(" ")), F.lit("-"), F.lit("- ")))
    return (F.when(raw.rlike(PLAIN), F.replace(words, F.lit("- "), F.lit("-")))
            .when(raw.rlike(INITIALS), F.concat(F.upper(F.left(raw, F.lit(4))), F.lit(" "),
                                                F.initcap(F.substr(raw, F.lit(6)))))
            .otherwise(spelled))


def trim_unicode(text: Column) -> Column:
    """Strip all leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
