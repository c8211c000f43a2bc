"""Secrets in documents, told from copied examples by who holds them.

Three fixed patterns always report their matches.  Long opaque tokens are only
candidates: their hashes are counted over the whole corpus by distinct
repository and owner.  A value that many owners hold is a copied example; one
held by few owners looks live and is reported too.

Only hashes of candidate values are shuffled, distinct per repository and
owner before they are counted, so an example copied a million times adds one
partial count per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gymledger.llm.common import staged, text_or_empty

# Pattern, group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20),
}
KINDS = list(PATTERNS)
# Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3


def matches(text: Column, kind: str) -> Column:
    """Array of (start, kind, end, hash) for the matches of one pattern, in
    code points.  The text between two matches places the second."""
    pattern, group, least = PATTERNS[kind]
    regex = F.lit(pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    span = "array<struct<start:int,kind:int,end:int,value:string>>"

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            piece["value"].alias("value")))).cast(span).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    placed = F.filter(F.aggregate(pieces, begin, add)["spans"],
                      lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(span))


def candidates(text: Column) -> Column:
    """All base matches of a text, and the opaque tokens clear of them that
    mix letters and digits."""
    base = F.concat(*[matches(text, kind) for kind in KINDS[:3]])
    clear = F.filter(matches(text, "opaque"), lambda t: (
        t["value"].rlike("[0-9]") & t["value"].rlike("[A-Za-z]")
        & ~F.exists(base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))))
    return F.transform(F.concat(base, clear), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("hash")))


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate hash the distinct repositories and owners that hold it,
    from rows of (hash, repository, owner)."""
    return (found.select("hash", "repository", "owner").distinct()
            .groupBy("hash", "owner").agg(F.count("*").alias("held"))
            .groupBy("hash").agg(F.sum("held").alias("n_repositories"),
                                 F.count("*").alias("n_owners")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """The secrets of every document.

    Returns one row per input row: ``id`` and ``secrets``, an array of (start,
    kind, end, live) in order of start and kind, where ``kind`` indexes
    ``KINDS`` and ``live`` is false for values that ``example_owners`` owners or
    more hold.  Opaque tokens are listed only if live.  NULL and empty texts
    have none; NULL repositories and owners count as one each.
    """
    scanned = staged(docs.select(
        F.col(id_col).alias("id"), F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"), candidates(text_or_empty(text_col)).alias("found"))
        .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    found = scanned.select("row", "repository", "owner", F.inline("found"))
    live = F.col("n_owners") < example_owners
    judged = (found.join(ownership(found), "hash")
              .filter(live | (F.col("kind") < KINDS.index("opaque")))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind", "end", live.alias("live")))).alias("secrets")))
    return scanned.select("row", "id").join(judged, "row", "left").select("id", F.coalesce(
        "secrets", F.expr("cast(array() as array<struct<start:int,kind:int,end:int,live:boolean>>)"))
        .alias("secrets"))


def labels(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")
