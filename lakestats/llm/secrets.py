"""Secret scan with corpus-wide ownership frequency, in DataFrame functions only.

Base candidates are key assignments, access key ids and long hex strings;
``opaque`` candidates are long mixed-case tokens without a telling name. The
hash of every candidate is counted over distinct repositories (documents) and
owners (sources): a value that many owners hold is a copied example, a value
of one or two owners looks like a live credential. Opaque candidates count as
secrets only if they are owner-specific.

Null texts have no candidates, a null source is an owner of its own, repeated
rows count once in the frequencies and keep a result row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lakestats.session import work_dir

#: Kind, pattern, group that holds the secret, its least length, and a cheap
#: test that a text must pass to hold a match. Order is the order of spans
#: that start together.
KINDS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 6, r"(?i)passw|secret|token|api_?key"),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20, "AKIA"),
    ("hex", r"([0-9a-f]{24,})", 1, 24, "[0-9a-f]{24}"),
    ("opaque", r"((?<![A-Za-z0-9_-])(?=[a-z_-]*[A-Z0-9])[A-Za-z0-9_-]{32,})", 1, 32,
     "[A-Za-z0-9_-]{32}"),
)
BASE = ("assign", "access", "hex")
#: From so many owners on, a value is a widely copied example.
COPIED_OWNERS = 3

#: Matches in one list; few enough that adding to it costs little.
CHUNK = 128

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:bigint>>"


def _spans(text: Column, rank: int) -> Column:
    """Spans of one kind. Matches are the gaps between the pieces of a split,
    so their offsets are running sums of lengths.

    A running sum adds to a list, which copies it. So the matches are taken in
    chunks, whose lists are short, and these are joined once."""
    kind, pattern, group, least, hint = KINDS[rank]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), hits.alias("hit"),
                         secrets.alias("secret"))

    def add_match(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.xxhash64(part["secret"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["secret"]) >= least, F.concat(
            state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        found = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(_SPAN).alias("found")), add_match)
        # As the only element of a list, the result is worked out once and used twice.
        return F.transform(F.array(found), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["chunks"], F.array(new["found"])).alias("chunks")))[0]

    def all_spans(matches: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(CHUNK)),
                             lambda first: F.slice(matches, first, CHUNK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("chunks"))
        return F.aggregate(chunks, start, add_chunk, lambda state: F.flatten(state["chunks"]))

    return F.when(text.rlike(hint), F.transform(F.array(parts), all_spans)[0]).otherwise(F.array().cast(_SPAN))


def candidates(docs: DataFrame) -> DataFrame:
    """Per row its id, source and the spans of all kinds, by start."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.col("source").alias("owner"), F.monotonically_increasing_id().alias("row"),
        F.array_sort(F.concat(*(_spans(text, k) for k in range(len(KINDS))))).alias("spans"))


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate value, the distinct repositories and owners that hold it.
    Both counts combine before each shuffle, so a value in a third of all
    documents costs one row a task."""
    held = found.select("owner", "doc_id", F.explode("spans.value").alias("value")).distinct()
    return (held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"),
                                  F.count(F.lit(1)).alias("owners")))


def _text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(docs: DataFrame) -> DataFrame:
    """Per document the counts and spans of its secrets, and how many of them
    are owner-specific or widely copied.

    The candidates (no texts) are stored once under the shared folder, because
    both the frequencies and the result read them.
    """
    path = work_dir(docs.sparkSession, "secret-candidates")
    candidates(docs).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    judged = (found.select("row", F.explode("spans").alias("span"))
              .withColumn("value", F.col("span.value"))
              .join(ownership(found), "value")
              .withColumn("copied", F.col("owners") >= COPIED_OWNERS)
              .where(F.col("span.kind").isin(*BASE) | ~F.col("copied"))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("kept"),
                                  F.count_if("copied").alias("n_widely_copied"),
                                  F.count_if(~F.col("copied")).alias("n_owner_specific")))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.join(judged, "row", "left").select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_text(base).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(_text(F.col("kept")), F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_owner_specific", "n_widely_copied")))
