"""Secrets in texts: certain patterns, and weak candidates that make sense together.

Passwords, access keys and long hex strings count on their own. A user name, a
random-looking string or an address counts only near a part that completes it
to a usable credential: a secret needs an identifier or endpoint within its
scope, and these need a secret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.llm.intervals import between, document_key, merge_intervals, with_text


@dataclass(frozen=True)
class Part:
    """A pattern, whether it is a secret (or else says whose or where), and whether it counts alone.

    Matches whose group ``value`` has fewer than ``least`` characters are dropped after the search.
    """

    kind: str
    pattern: str
    secret: bool
    certain: bool
    value: int = 0
    least: int = 1


TOKEN = "[A-Za-z0-9+/_-]"
PARTS = [
    Part("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, True, 2, 6),
    Part("access", r"AKIA[A-Z0-9]+", False, True, 0, 20),
    Part("hex", r"[0-9a-f]{24,}", True, True),
    Part("account", r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", False, False, 1, 3),
    Part("key", f"(?<!{TOKEN})(?={TOKEN}{{32}})(?={TOKEN}*[0-9])(?={TOKEN}*[A-Z])(?={TOKEN}*[a-z]){TOKEN}+", True, False),
    Part("endpoint", r"""https?://[^\s"'<>]+""", False, False),
]
NAME, ADDRESS, SECRET, PATH = 1, 2, 4, 8


def _matches(part: Part, order: int) -> Column:
    """Array of a part's matches with the characters between them, from which their positions follow."""
    text, pattern = F.col("text"), F.lit(part.pattern)
    zipped = F.arrays_zip(
        F.split(text, part.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(part.value)).alias("value"),
    )
    found = F.transform(
        F.filter(zipped, lambda x: x["match"].isNotNull()),
        lambda x, n: F.struct(
            F.lit(order).alias("kind"), n.alias("n"), F.char_length(x["gap"]).cast("long").alias("gap"),
            F.char_length(x["match"]).cast("long").alias("length"), (F.char_length(x["value"]) >= part.least).alias("valid"),
        ),
    )
    return F.when(text.rlike(part.pattern), found)


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """(doc, kind, start, end) of all certain parts and of the weak ones with a complementary part before or after them.

    At most ``scope`` characters lie between the two, however long they are.
    Parts that overlap do not complete each other, except that a certain secret
    completes the address or name that holds it. A random-looking string within
    an address is often its plain path: only a name completes it, and it
    completes no address, so that links alone are no secrets.
    kind is the position in PARTS; start and end count code points, end
    exclusive. Null and empty texts have none.
    """
    matches = F.flatten(F.filter(F.array(*[_matches(part, k) for k, part in enumerate(PARTS)]), lambda x: x.isNotNull()))
    rows = docs.select(document_key(), F.explode(matches).alias("match")).select("doc", "match.*").distinct()
    up_to = Window.partitionBy("doc", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(up_to)
    of_kind = lambda test: F.col("kind").isin([k for k, part in enumerate(PARTS) if test(part)])
    found = rows.withColumn("end", end).where("valid").select("doc", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    address, certain = of_kind(lambda p: p.kind == "endpoint"), of_kind(lambda p: p.certain)
    in_address = F.max(F.when(address, F.col("end"))).over(Window.partitionBy("doc").orderBy("start")) > F.col("start")
    path = of_kind(lambda p: p.kind == "key") & F.coalesce(in_address, F.lit(False))
    # What a part is, and which of these complete it, as sums of NAME, ADDRESS, SECRET and PATH.
    being = F.when(path, PATH).when(of_kind(lambda p: p.secret), SECRET).when(address, ADDRESS).otherwise(NAME)
    needs = F.when(path, NAME).when(of_kind(lambda p: p.secret), NAME + ADDRESS).when(address, SECRET).otherwise(SECRET + PATH)
    # A part looks back from its start for ends of others, and ahead from its end for their starts.
    sides = F.array(F.struct(F.lit(True).alias("opens"), F.col("start").alias("at")), F.struct(F.lit(False).alias("opens"), F.col("end").alias("at")))
    points = found.withColumn("being", being).withColumn("needs", needs).withColumn("side", F.explode(sides)).select("*", "side.*")
    place = Window.partitionBy("doc").orderBy("at")
    before = F.bit_or(F.when(~F.col("opens"), F.col("being"))).over(place.rangeBetween(-scope, 0))
    after = F.bit_or(F.when(F.col("opens"), F.col("being"))).over(place.rangeBetween(0, scope))
    near = F.when(F.col("opens"), before).otherwise(after)
    # Certain secrets that start within a part make its two counts differ.
    secrets = F.count(F.when(F.col("opens") & certain & (F.col("being") == SECRET), 1)).over(place)
    seen = points.withColumn("linked", F.coalesce(near.bitwiseAND(F.col("needs")) > 0, F.lit(False))).withColumn("secrets", secrets)
    parts = seen.groupBy("doc", "kind", "start", "end").agg(F.max("linked").alias("linked"), (F.max("secrets") > F.min("secrets")).alias("holds"))
    return parts.where(certain | F.col("linked") | (F.col("holds") & ~of_kind(lambda p: p.secret))).select("doc", "kind", "start", "end")


def secret_spans(docs: DataFrame, scope: int = 300) -> DataFrame:
    """doc_id and spans of every row of ``docs``: an array of (start, kind, end) sorted by start, then by kind, with kind's position in PARTS.

    The array is empty where nothing was found. Other columns are ignored.
    """
    spans = find_secrets(docs, scope).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    found = docs.select(document_key()).join(spans, "doc", "left")
    return found.select("doc.doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", scope: int = 300) -> DataFrame:
    """``docs`` with ``mask`` in place of each secret (see find_secrets) and n_chars, if there, to match. All other columns and all rows are kept."""
    cuts = merge_intervals(find_secrets(docs, scope).select("doc", "start", "end"))
    joined = docs.withColumn("doc", document_key()).join(cuts, "doc", "left")
    kept = F.transform(between(F.col("cuts"), F.char_length("text")), lambda part: F.substring(F.col("text"), part["start"] + 1, part["length"]))
    return with_text(joined, F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, mask))).select(docs.columns)


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, a digest of these, and all spans."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*[F.lit(part.kind) for part in PARTS])
    certain = F.filter("spans", lambda x: x["kind"] < 3)
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{part.kind}") for k, part in enumerate(PARTS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
