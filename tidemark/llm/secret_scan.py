"""Secrets in documents, and credentials whose parts lie apart.

Plain patterns find assigned secrets, access identifiers and long hexadecimal
runs wherever they stand.  Weaker candidates, such as a lone random-looking
string, mean something only beside the other parts of a credential.  They are
reported when an access identifier or an endpoint lies within the same scope: an
interval join on positions, made an equi-join by cutting each text into cells as
long as the scope.  A cell holds few parts, since parts have a least length, so
the join grows in proportion to the text.

Everything is SQL functions; positions are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Kinds that are reported wherever they stand: pattern, group whose length counts, least length.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: Parts of credentials that need each other: candidates for secrets, and what completes them.
CANDIDATE = r"(?:(?<![A-Za-z0-9+/])(?!(?<=:)//)|(?<=://))(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}={0,2}"
ENDPOINT = r"(?:https?|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://(?::[^\s\"'<>@]+@)?[A-Za-z0-9][^\s\"'<>]{3,}"
#: What stands before an endpoint's host: the scheme and user-info, whose password may hold a slash if no port number can be meant.
BEFORE_HOST = r"^[a-z0-9]+://(?:(?:[^/?#]*|[^/?#:@]*:(?![0-9]*/)[^?#@]*)@)?"
SCOPE = 400

_SPAN = "array<struct<start:int,end:int>>"
#: Appending copies an array, so spans are gathered in blocks of this many.
BLOCK = 256


def _spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start and end of the leftmost matches that do not overlap, without those whose group is too short.

    The pieces between matches and the matches themselves add up to the text, so
    their lengths give the positions.  No pattern matches the empty string.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    each = F.arrays_zip(between.alias("gap"), F.transform(found, lambda x: F.length(x)).alias("size"), F.transform(measured, lambda x: F.length(x)).alias("own"))
    none = F.array().cast(_SPAN)

    def step(done, x):
        begin = done["at"] + x["gap"]
        span = F.struct(begin.alias("start"), (begin + x["size"]).alias("end"))
        return F.struct((begin + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(x["own"] >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def block(done, part):
        return F.aggregate(part, F.struct(done["at"].alias("at"), none.alias("spans")), step,
                           lambda own: F.struct(own["at"].alias("at"), F.concat(done["blocks"], F.array(own["spans"])).alias("blocks")))

    def in_blocks(all_of):
        parts = F.transform(F.sequence(F.lit(1), F.size(all_of), F.lit(BLOCK)), lambda i: F.slice(all_of, i, BLOCK))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks")), block, lambda done: F.flatten(done["blocks"]))
    # An array of one element gives the matches a name, so that they are searched once.
    return F.when(F.size(found) > 0, F.get(F.transform(F.array(each), in_blocks), F.lit(0))).otherwise(none)


def _places(text: Column, endpoints: Column) -> Column:
    """Host and path of each endpoint; user-info before them and query and fragment behind can hold secrets."""
    def place(span, url):
        before = F.length(F.regexp_extract(url, BEFORE_HOST, 0))
        size = F.length(F.regexp_extract(F.substr(url, before + 1), r"^[^?#]*", 0))
        return F.struct((span["start"] + before).alias("start"), (span["start"] + before + size).alias("end"))
    return F.zip_with(endpoints, F.regexp_extract_all(text, F.lit(ENDPOINT), F.lit(0)), place)


def _listed(kinds: list[tuple[str, Column]]) -> Column:
    """kind:start:end of all spans by start, then in the order of the kinds."""
    def ranked(rank: int, kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    rows = F.concat(*[F.transform(spans, ranked(i, k)) for i, (k, spans) in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, folder: str, scope: int = SCOPE) -> DataFrame:
    """One row for each document with the spans of its secrets.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty and other
    columns are ignored.  Returns doc_id, an array of spans for each kind
    (assign, access, hex, and linked: candidates that an access identifier or an
    endpoint within ``scope`` code points completes), base (the first three as
    kind:start:end) and spans (all).  ``folder`` takes intermediate tables, which
    hold positions and no text.
    """
    text = F.coalesce("text", F.lit(""))
    parts = {k: _spans(text, *v) for k, v in BASE.items()} | {"candidate": _spans(text, CANDIDATE), "endpoint": _spans(text, ENDPOINT)}
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text", *[v.alias(k) for k, v in parts.items()])
    places = F.when((F.size("candidate") > 0) & (F.size("endpoint") > 0), _places(text, F.col("endpoint"))).otherwise(F.array().cast(_SPAN))
    found = found.withColumn("place", places).drop("text")
    found = stored(found, f"{folder}/parts")

    def in_cells(spans: str, name: str) -> DataFrame:
        """One row for each span of the documents with candidates and each cell that it touches."""
        cells = F.sequence(F.floor(F.col(f"{name}.start") / scope), F.floor((F.col(f"{name}.end") - 1) / scope))
        return found.where("size(candidate) > 0").select("row", F.explode(F.expr(spans)).alias(name)).where(f"{name}.end > {name}.start").select("row", name, F.explode(cells).alias("cell"))

    overlap = (F.col("s.start") < F.col("c.end")) & (F.col("s.end") > F.col("c.start"))
    known = in_cells("candidate", "c").join(in_cells("concat(assign, access, hex, place)", "s"), ["row", "cell"]).where(overlap).select("row", "c").distinct()
    weak = found.where("size(candidate) > 0").select("row", F.explode("candidate").alias("c")).join(known, ["row", "c"], "left_anti")
    # A candidate can be longer than a cell, and what completes it lies before its start or behind its end.
    weak = weak.select("row", "c", F.explode(F.array_distinct(F.array(F.floor(F.col("c.start") / scope), F.floor(F.col("c.end") / scope)))).alias("cell"))
    others = (found.where("size(candidate) > 0").select("row", F.explode(F.concat("access", "endpoint")).alias("o"))
              .select("row", "o", F.explode(F.sequence(F.floor((F.col("o.start") - scope) / scope), F.floor((F.col("o.end") + scope) / scope))).alias("cell")))
    near = (F.col("o.start") - F.col("c.end") <= scope) & (F.col("c.start") - F.col("o.end") <= scope)
    linked = (weak.join(others, ["row", "cell"]).where(near).groupBy("row").agg(F.array_sort(F.collect_set("c")).alias("linked")))
    out = found.join(linked, "row", "left").withColumn("linked", F.coalesce("linked", F.array().cast(_SPAN)))
    base = [(k, F.col(k)) for k in BASE]
    return out.select("doc_id", *BASE, "linked", _listed(base).alias("base"), _listed([*base, ("linked", F.col("linked"))]).alias("spans"))
