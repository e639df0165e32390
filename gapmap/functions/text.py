"""Review text normalisation as native Spark expressions.

Scoring needs text without markup or links but with its case and punctuation,
so cleaning only removes tags, links and odd white space.  Everything here is a
``Column -> Column`` function that stays inside the JVM (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` sees it: tab through CR, the four
# information separators U+001C-U+001F, space, NEL (U+0085) and every Unicode
# separator (Zs, Zl, Zp).  Java's ``\s`` alone would miss most of these.
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_WHITE_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

TAG_PATTERN = r"<[^>]+>"
LINK_PATTERN = rf"http{NON_WHITE_SPACE}+|www\.{NON_WHITE_SPACE}+"


def clean_text(text: Column) -> Column:
    """Remove tags, then links, collapse white space runs and trim.

    Each match becomes one space, so ``a < b > c`` gives ``a c``.  Matching is
    case-sensitive and may start inside a word; entities are not decoded.
    Null stays null.
    """
    no_tags = F.regexp_replace(text, TAG_PATTERN, " ")
    no_links = F.regexp_replace(no_tags, LINK_PATTERN, " ")
    single = F.regexp_replace(no_links, f"{WHITE_SPACE}+", " ")
    return F.trim(single)
