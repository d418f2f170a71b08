"""Text helpers: letter-run tokens, URL hosts and HTML element text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER_RUN = r"\p{L}+"


def letter_tokens(text) -> Column:
    """Maximal runs of Unicode letters, lower-cased, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LETTER_RUN), 0),
                       lambda t: F.lower(t))


def url_host(url) -> Column:
    """Lower-cased text between '://' and the next '/', ':' or '?'."""
    c = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_extract(c, r"://([^/:?]*)", 1))


def element_text(html, tag: str) -> Column:
    """Plain text of the first <tag> element, or null when there is none.

    Script and style contents are dropped, inner tags removed, the five basic
    entities decoded and white space (non-breaking included) collapsed.
    """
    c = F.col(html) if isinstance(html, str) else html
    pattern = rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>"
    inner = F.regexp_extract(c, pattern, 1)
    inner = F.regexp_replace(inner, r"(?is)<(script|style)(?:\s[^>]*)?>.*?</\1\s*>", "")
    inner = F.regexp_replace(inner, r"(?s)<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        inner = F.replace(inner, F.lit(entity), F.lit(char))
    inner = F.trim(F.regexp_replace(inner, r"[\s\u00a0]+", " "))
    return F.when(c.rlike(pattern), inner)
