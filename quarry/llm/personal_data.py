"""Personal data: identifiers of known form, and further ones found by learned context.

Four kinds have a form that can be checked (e-mail and IP addresses, payment
cards, phone numbers).  They seed a bootstrap: words that often stand before
seeds of one kind become patterns, patterns give confidence to other tokens
that follow them, and those tokens in turn support patterns.  Tokens after
patterns of high confidence are reported as well.

Secrets such as access keys seed patterns by their form too.  A checksum looks
the same, so a secret is reported only where a learned pattern stands before it.

Everything is DataFrame work.  Spark has no function for the offsets of all
matches, so each text is cut at its matches: the lengths of the pieces and of
the matches before one add up to where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import let, saved, text_key
from quarry.sources.tables import table

#: Kinds in order of report, with the patterns of their candidates.  Look-behinds and possessive
#: quantifiers keep the search linear; they do not change what is found.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of this has no candidate of the kind; cheap to test.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Tokens that may be identifiers of unknown form: six or more characters with a digit or @.
TOKEN = r"(?<![^\s=:;,\"'<>()\[\]{}|])(?=[^\s=:;,\"'<>()\[\]{}|]{6})[^\s=:;,\"'<>()\[\]{}|0-9@]*+[0-9@][^\s=:;,\"'<>()\[\]{}|]*+"
#: Tokens that look like a secret: 32 or more letters and digits, both present.
SECRET = r"^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+=-]{32,}$"
CONTEXT_CHARS = 60
PART = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (F.when(kind == "ip", found.rlike(PART))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def _cut(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Matches as structs (kind, at, gap, found, context); ``gap`` is the length of the text since the last match.

    The context may reach back over the two matches before, which hold its last words at least.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, found, lambda g, f: F.struct(g.alias("g"), f.alias("f")))
    end = lambda piece: F.coalesce(F.right(piece, F.lit(CONTEXT_CHARS)), F.lit(""))
    before = lambda every, i: F.concat(*[end(F.get(every, i - back)[part]) for back in (2, 1) for part in "gf"])
    matches = let(F.filter(pairs, lambda p: p["f"].isNotNull()), lambda every: F.transform(every, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("at"), F.length(p["g"]).alias("gap"), p["f"].alias("found"),
        end(F.when(F.length(p["g"]) < CONTEXT_CHARS, F.concat(before(every, i), p["g"])).otherwise(p["g"])).alias("context"))))
    return F.when(text.rlike(hint), matches)


def find_matches(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``key``, ``kind`` (``token`` for unknown forms), ``found``, ``start``, ``end``, ``context``."""
    text = F.col("text")
    none = F.array().cast("array<struct<kind:string,at:int,gap:int,found:string,context:string>>")
    all_kinds = [_cut(text, kind, pattern, HINTS[kind]) for kind, pattern in KINDS.items()] + [_cut(text, "token", TOKEN, "[0-9@]")]
    cut = (docs.where(text.rlike("[0-9@]"))
           .select("doc_id", text_key(text).alias("key"), F.concat(*[F.coalesce(m, none) for m in all_kinds]).alias("matches"))
           .where(F.size("matches") > 0).dropDuplicates(["doc_id", "key"]))
    before = Window.partitionBy("doc_id", "key", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return (cut.select("doc_id", "key", F.inline("matches"))
            .select("doc_id", "key", "kind", "found", "context", end.alias("end"))
            .withColumn("start", F.col("end") - F.length("found"))
            .where(is_valid(F.col("kind"), F.col("found"))))


def left_context(context: Column) -> Column:
    """The last two words before a match, in lower case with digits as 0; null if there are none.

    Where both are mere signs, as in ``key = "``, the context begins at the last word with a letter.
    """
    last = F.regexp_extract(F.lower(context), r"(\S+\s+)?\S+\s*$", 0)
    last = F.when(last.rlike(r"\p{L}"), last).otherwise(F.coalesce(
        F.nullif(F.regexp_extract(F.lower(context), r"\S*\p{L}[^\p{L}]*$", 0), F.lit("")), last))
    return F.nullif(F.regexp_replace(F.regexp_replace(last, "[0-9]", "0"), r"\s+", " "), F.lit(""))


def learn_contexts(matches: DataFrame, rounds: int = 2, min_support: int = 5, min_confidence: float = 0.8) -> DataFrame:
    """Patterns of high confidence: (``pattern``, ``kind``, ``confidence``).

    The graph ties patterns (words before) to instances (texts found).  A
    pattern's confidence for a kind is the mean confidence of its different
    instances; an instance has that of its best pattern, seeds have 1.  A
    pattern needs ``min_support`` instances that already count as this kind.
    """
    edges = saved(matches.select(left_context(F.col("context")).alias("pattern"), F.lower("found").alias("instance"),
                                 F.when(F.col("kind") != "token", F.col("kind")).when(F.col("found").rlike(SECRET), "secret").alias("seed"))
                  .where("pattern IS NOT NULL").distinct(), "context-graph")
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("instances")).where(F.col("instances") >= min_support)
    believed = edges.where("seed IS NOT NULL").select("pattern", "instance", F.col("seed").alias("kind"), F.lit(1.0).alias("confidence"))
    patterns = None
    for _ in range(rounds):
        support = (believed.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"), F.sum("confidence").alias("total"))
                   .where(F.col("n") >= min_support))
        patterns = saved(support.join(size, "pattern").withColumn("confidence", F.col("total") / F.col("instances"))
                         .where(F.col("confidence") >= min_confidence).groupBy("pattern")
                         .agg(F.max_by(F.struct("kind", "confidence"), F.struct("confidence", "kind")).alias("best"))
                         .select("pattern", "best.*"), "context-patterns")
        found = (edges.where("seed IS NULL").join(patterns, "pattern").groupBy("instance")
                 .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")))
        believed = (edges.where("seed IS NULL").join(saved(found, "context-instances"), "instance").select("pattern", "instance", "kind", "confidence")
                    .union(edges.where("seed IS NOT NULL").select("pattern", "instance", "seed", F.lit(1.0))))
    return patterns


def find_personal_data(docs: DataFrame, **bootstrap: float) -> DataFrame:
    """Spans per document that has any: ``doc_id``, ``key``, ``known``, ``learned`` and ``secrets`` (kind rank, kind, start, end).

    Offsets are code points, the end exclusive.  Learned spans never overlap
    known ones.  Null and empty texts have no spans.  Rows that repeat both
    ``doc_id`` and text are the same document.
    """
    matches = saved(find_matches(docs), "identifier-matches")
    known = matches.where("kind <> 'token'")
    document = Window.partitionBy("doc_id", "key").orderBy("start", F.col("end").desc())
    reach = F.max(F.when(F.col("kind") != "token", F.col("end"))).over(document.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.min(F.when(F.col("kind") != "token", F.col("start"))).over(document.rowsBetween(1, Window.unboundedFollowing))
    free = (matches.withColumn("reach", reach).withColumn("ahead", ahead)
            .where("kind = 'token' AND coalesce(reach <= start, true) AND coalesce(ahead >= end, true)").drop("reach", "ahead"))
    free = saved(free, "free-tokens")
    patterns = learn_contexts(known.unionByName(free), **bootstrap)
    learned = (free.withColumn("pattern", left_context(F.col("context"))).drop("kind").join(patterns, "pattern")
               .select("doc_id", "key", "kind", "start", "end", F.lit(True).alias("learned")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = known.select("doc_id", "key", "kind", "start", "end", F.lit(False).alias("learned")).union(learned)
    span = F.struct(rank.alias("rank"), "start", "end", "kind")
    return spans.groupBy("doc_id", "key").agg(
        F.sort_array(F.collect_list(F.when(~F.col("learned"), span))).alias("known"),
        F.sort_array(F.collect_list(F.when(F.col("learned") & (F.col("kind") != "secret"), span))).alias("learned"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "secret", span))).alias("secrets"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data in every document, secrets apart."""
    docs = table(spark, root, "documents")
    found = find_personal_data(docs).withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    rows = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    none = F.array().cast("array<struct<rank:bigint,start:bigint,end:bigint,kind:string>>")
    rows = rows.select("doc_id", F.coalesce("known", none).alias("known"), F.coalesce("learned", none).alias("learned"),
                       F.coalesce("secrets", none).alias("secrets"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                       written(F.sort_array(F.concat("known", "learned"))).alias("spans"),
                       F.size("secrets").cast("long").alias("n_secret"), written(F.col("secrets")).alias("secrets"))
