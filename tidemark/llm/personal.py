"""Find personal data: fixed formats, and what else stands in the same contexts.

E-mail and network addresses, card and phone numbers in their usual format are found by
pattern.  They are the seeds of a bootstrapped search: the words right before them become
context patterns, weighed by how often such a word is followed by an identifier at all.
Strong contexts vouch for identifiers in unusual formats, which in turn support further
contexts.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.storage import stage

KINDS = ("email", "ip", "card", "phone")
#: A match can only begin where the run of its first characters does, or where the last match ended.
LOCAL, DIGIT = r"(?:(?<![A-Za-z0-9._%+-])|\G)", r"(?:(?<![0-9])|\G)"
FORMATS = {
    "email": LOCAL + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": DIGIT + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Identifiers in any format: seven digits or more with separators in between, or a spelled-out address.
LOOSE = {
    "number": r"(?<![0-9])[0-9](?:[\x20().,/:_-]{0,3}[0-9]){6,}+",
    "address": LOCAL + r"[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
}
#: Where an identifier can begin inside a lower-case word, as the formats have it.
BEGINNING = r"(?<![0-9])(?=[0-9])|(?=\+)|(?<![a-z0-9._%+-])(?=[a-z0-9._%+-])"
CONTEXT_CHARS = 40
MIN_SEEDS = 3       # different identifiers that must stand in a context
CONFIDENCE = 0.5    # how often a context must be followed by an identifier, and what a new one needs
ROUNDS = 3


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: every second one from the right counts double."""
    from_right = F.split(F.reverse(digits), "")
    doubled = F.transform(from_right, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
        F.translate(x, "0123456789", "0246813579").cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def located(docs: DataFrame, formats: dict[str, str]) -> DataFrame:
    """``doc_id, kind, start, end, found, before`` for every match, leftmost first, per kind.

    Positions count characters.  Cutting a text at its matches gives the gaps between
    them, so running sums over gaps and matches give the positions.
    """
    cut = F.array(*[
        F.when(F.contains("text", F.lit("@")) if kind == "email" else F.col("text").rlike("[0-9]" if kind != "address" else r"[\[(]at[\])]"),
               F.struct(F.lit(kind).alias("kind"), F.arrays_zip(F.regexp_extract_all("text", F.lit(regex), F.lit(0)).alias("found"),
                                                                F.split("text", regex, -1).alias("gap")).alias("parts")))
        for kind, regex in formats.items()])
    kinds = docs.select("doc_id", F.explode(F.filter(cut, lambda x: F.size(x["parts"]) > 1)).alias("m"))
    parts = (kinds.select("doc_id", "m.kind", F.posexplode("m.parts").alias("at", "part")).filter("part.found is not null")
             .select("doc_id", "kind", "at", "part.found", F.length("part.gap").alias("gap"),
                     F.substring(F.concat(F.when(F.col("at") == 0, " ").otherwise(""), "part.gap"), -CONTEXT_CHARS, CONTEXT_CHARS)
                     .alias("before")))
    so_far = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("doc_id", "kind").orderBy("at"))
    return (parts.withColumn("end", so_far.cast("long")).withColumn("start", F.col("end") - F.length("found"))
            .select("doc_id", "kind", "start", "end", "found", "before"))


def context(before: Column) -> Column:
    """The word right before an identifier or its part up to there, in lower case; null if there is none.

    It begins after a blank: what follows another identifier without one is no word.
    """
    return F.nullif(F.lower(F.regexp_extract(before, r"\s(\S+)\s*$", 1)), F.lit(""))


def occurrences(words: DataFrame, cues: DataFrame) -> DataFrame:
    """``word, seen``: how often each of ``cues(word)`` stands in ``words(word)``.

    A cue is a whole word, or the part of one up to where an identifier could begin, as in
    'tel:none', whether one does or not.
    """
    pieces = F.split(F.left("word", F.lit(CONTEXT_CHARS)), BEGINNING, -1)
    starts = F.transform("pieces", lambda _, i: F.array_join(F.slice("pieces", 1, i + 1), ""))
    counted = words.groupBy("word").agg(F.count("*").alias("n")).select(pieces.alias("pieces"), "n")
    return (counted.select(F.explode(starts).alias("word"), "n").join(cues, "word", "left_semi")
            .groupBy("word").agg(F.sum("n").alias("seen")))


def discovered(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Spans beyond the usual formats that stand where the seeds stand: same columns as ``seeds``.

    Contexts and identifiers score each other in turn.  A context's score for a kind is the
    share of its occurrences in all texts that are followed by an identifier of that kind,
    each counted by its own score; an identifier's is that of its best context.
    """
    known = seeds.select("kind", "found", context(F.col("before")).alias("word")).filter("word is not null")
    cues = stage(known.groupBy("word").agg(F.countDistinct("found").alias("n")).filter(F.col("n") >= MIN_SEEDS).select("word"), "cues")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), F.lit(0))).alias("word"))
    seen = occurrences(words, cues)
    # Only words that can reach the threshold if all that follows them is an identifier matter from here on.
    followers = known.groupBy("word").agg(F.count("*").alias("seeds"))
    loose = (located(docs, LOOSE).select("doc_id", "start", "end", "found", context(F.col("before")).alias("word"))
             .join(cues, "word", "left_semi"))
    loose = stage(apart_from(loose, seeds), "loose-identifiers")
    follows = loose.groupBy("word").agg(F.count("*").alias("loose"))
    seen = stage(seen.join(followers, "word").join(follows, "word")
                 .filter((F.col("seeds") + F.col("loose")) >= CONFIDENCE * F.col("seen")).select("word", "seen"), "cue-counts")
    sure = known.join(seen, "word").groupBy("word", "kind").agg(F.count("*").cast("double").alias("weight"))
    score = sure.join(seen, "word").select("word", "kind", (F.col("weight") / F.col("seen")).alias("score"))
    for _ in range(ROUNDS):
        best = loose.join(score, "word").groupBy("found", "kind").agg(F.max("score").alias("score"))
        backed = (loose.join(best, "found").groupBy("word", "kind").agg(F.sum("score").alias("more")))
        score = stage(sure.join(backed, ["word", "kind"], "full").join(seen, "word")
                      .select("word", "kind", ((F.coalesce("weight", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))) / F.col("seen"))
                              .alias("score")), "cue-scores")
    vouched = (loose.join(score, "word").groupBy("found").agg(F.max(F.struct("score", "kind")).alias("top"))
               .filter(F.col("top.score") >= CONFIDENCE).select("found", "top.kind"))
    return loose.join(vouched, "found").select("doc_id", "kind", "start", "end", "found")


def apart_from(spans: DataFrame, taken: DataFrame) -> DataFrame:
    """``spans`` that overlap none of ``taken``: none that began earlier still goes on, none begins inside."""
    marked = (spans.withColumn("own", F.lit(True))
              .unionByName(taken.select("doc_id", "start", "end", F.lit(False).alias("own")), allowMissingColumns=True))
    order = Window.partitionBy("doc_id").orderBy("start", "own")
    taken_end, taken_start = F.when(~F.col("own"), F.col("end")), F.when(~F.col("own"), F.col("start"))
    return (marked.withColumn("_before", F.max(taken_end).over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_after", F.min(taken_start).over(order.rowsBetween(1, Window.unboundedFollowing)))
            .filter("own and coalesce(_before <= start, true) and coalesce(_after >= end, true)").drop("own", "_before", "_after"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, found, usual boolean`` for all personal data in ``docs(doc_id, text)``.

    ``usual`` marks spans in a usual format; the others were found by their context.  Usual
    spans of one kind don't overlap, those of two kinds may; the others overlap nothing.
    Positions count characters, ``end`` excluded.  Null and empty texts have no spans.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    spans = located(docs, FORMATS)
    is_valid = reduce(lambda rest, kind: F.when(F.col("kind") == kind, valid(kind, F.col("found"))).otherwise(rest), KINDS, F.lit(False))
    usual = stage(spans.filter(is_valid), "usual-identifiers")
    return (usual.drop("before").withColumn("usual", F.lit(True))
            .unionByName(discovered(docs, usual).withColumn("usual", F.lit(False))))
