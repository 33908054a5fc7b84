"""Fuzzy matching of names and parsing of key-value attribute text.

Both matchers generate candidate pairs through equi joins on short keys that
any qualifying pair must share, then apply the exact measure:

* trigram similarity uses prefix filtering: trigrams are ordered by global
  frequency (rarest first) and a pair with Jaccard >= t must share one of the
  first ``|A| - ceil(t |A|) + 1`` trigrams of each side, so frequent trigrams
  never become join keys that fan out.
* edit distance uses the pigeonhole partition scheme: a string is cut into
  ``d + 1`` segments, and any string within ``d`` edits contains one segment
  unchanged, shifted by at most ``d`` positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import WORD_SPLIT, jaccard, kv_pairs, plain_words, sound, trigram_set


def trigram_join(left: DataFrame, right: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Pairs (lid, rid) whose texts have trigram Jaccard similarity >= threshold.

    ``left``: (lid, ltext); ``right``: (rid, rtext).
    """
    l = left.select("lid", "ltext", trigram_set(F.col("ltext")).alias("lg")).filter(F.size("lg") > 0)
    r = right.select("rid", "rtext", trigram_set(F.col("rtext")).alias("rg")).filter(F.size("rg") > 0)
    freq = (l.select(F.explode("lg").alias("g")).unionByName(r.select(F.explode("rg").alias("g")))
            .groupBy("g").count())

    def prefixes(df: DataFrame, id_col: str, grams: str) -> DataFrame:
        exploded = df.select(id_col, F.size(grams).alias("n"), F.explode(grams).alias("g")).join(freq, "g")
        w = Window.partitionBy(id_col).orderBy("count", "g")
        plen = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1
        return (exploded.withColumn("pos", F.row_number().over(w))
                .filter(F.col("pos") <= plen).select(id_col, "g"))

    cand = prefixes(l, "lid", "lg").join(prefixes(r, "rid", "rg"), "g").select("lid", "rid").distinct()
    sim = jaccard(F.col("lg"), F.col("rg"))
    return (cand.join(l, "lid").join(r, "rid")
            .select("lid", "rid", "ltext", "rtext", sim.alias("similarity"))
            .filter(F.col("similarity") >= threshold - 1e-12))


def word_search(queries: DataFrame, texts: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Texts that hold a word similar to each word of a query: ``query, id, similarity``.

    ``queries(query)`` are distinct, ``texts(id, text)`` may be long.  Each word of a query
    scores its most similar word of the text; the lowest of these scores counts, so neither
    word order nor the length of the text matters.  Words are compared once, however many
    texts hold them.
    """
    def words(text: str):
        return F.explode(F.array_remove(F.array_distinct(F.split(F.lower(text), WORD_SPLIT)), "")).alias("word")

    asked = queries.select("query", words("query"))
    held = texts.select("id", words("text"))
    alike = trigram_join(asked.select(F.col("word").alias("lid"), F.col("word").alias("ltext")).distinct(),
                         held.select(F.col("word").alias("rid"), F.col("word").alias("rtext")).distinct(), threshold)
    found = (alike.select("lid", F.col("rid").alias("word"), "similarity").join(held, "word")
             .groupBy("lid", "id").agg(F.max("similarity").alias("similarity")))
    n_words = asked.groupBy("query").agg(F.count("*").alias("n_words"))
    return (asked.join(found, F.col("word") == F.col("lid")).groupBy("query", "id")
            .agg(F.count("*").alias("n"), F.min("similarity").alias("similarity"))
            .join(n_words, "query").filter("n = n_words").select("query", "id", "similarity"))


def _segments(length: F.Column, d: int):
    """Start (1-based) and length of each of the d + 1 segments of a string of ``length``."""
    parts = d + 1
    out = []
    for i in range(parts):
        start = F.floor(length * i / parts)
        end = F.floor(length * (i + 1) / parts)
        out.append((start + 1, end - start))
    return out


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs (lid, rid) whose strings ``ls``/``rs`` are within ``max_edits`` edits.

    Left strings emit their d + 1 segments keyed by (length, segment number,
    text); right strings emit, for every left length within d of their own, the
    substrings where each segment could sit (shifted by up to d).  The equi join
    on those keys yields candidates; Spark's ``levenshtein`` decides.
    """
    d = max_edits
    lk = left.select("lid", "ls", F.length("ls").alias("L"))
    lseg = lk.select("lid", "L", F.explode(F.array(*[
        F.struct(F.lit(i).alias("seg"), F.substring("ls", s, n).alias("piece"))
        for i, (s, n) in enumerate(_segments(F.col("L"), d))])).alias("p")) \
        .select("lid", "L", "p.seg", "p.piece")
    rk = right.select("rid", "rs", F.length("rs").alias("R"))
    rk = rk.withColumn("L", F.explode(F.sequence(F.greatest(F.col("R") - d, F.lit(0)), F.col("R") + d)))
    keys = []
    for i, (s, n) in enumerate(_segments(F.col("L"), d)):
        for shift in range(-d, d + 1):
            start = s + shift
            ok = (start >= 1) & (start + n - 1 <= F.col("R"))
            keys.append(F.when(ok, F.struct(F.lit(i).alias("seg"),
                                            F.substring(F.col("rs"), start, n).alias("piece"))))
    rseg = (rk.select("rid", "L", F.explode(F.array(*keys)).alias("p")).filter(F.col("p").isNotNull())
            .select("rid", "L", "p.seg", "p.piece").distinct())
    cand = lseg.join(rseg, ["L", "seg", "piece"]).select("lid", "rid").distinct()
    dist = F.levenshtein(F.col("ls"), F.col("rs"))
    return (cand.join(left, "lid").join(right, "rid")
            .select("lid", "rid", dist.alias("edit_distance"))
            .filter(F.col("edit_distance") <= d))


def series_attributes(series: DataFrame) -> DataFrame:
    """One row per (series_id, key) from the key-value attribute text."""
    pairs = (series.filter(F.col("metadata_kv").isNotNull())
             .select("series_id", F.posexplode(kv_pairs(F.col("metadata_kv"))).alias("pos", "kv"))
             .select("series_id", "pos", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))
             .filter(F.col("key") != ""))
    # A key repeated within one text keeps its first value.
    return (pairs.groupBy("series_id", "key")
            .agg(F.min_by("value", "pos").alias("value")))


def names_by_sound(asked: DataFrame, places: DataFrame) -> DataFrame:
    """Places that a typed name may mean: each of its words sounds like some word of the place's name.

    ``asked(typed_name)`` and ``places(place_name, ...)``; adds ``same_spelling``, true if both
    have the same words in order, accents and case aside.  A typed name looks up places by
    the one of its sounds that the fewest places have, so a common word brings no candidates
    unless a name has no other.  Names without words match nothing.
    """
    def with_sounds(df: DataFrame, name: str, prefix: str) -> DataFrame:
        words = df.withColumn(f"{prefix}_words", plain_words(F.col(name))).filter(F.size(f"{prefix}_words") > 0)
        return words.withColumn(f"{prefix}_sounds", F.array_distinct(F.transform(f"{prefix}_words", sound)))

    typed = with_sounds(asked.distinct(), "typed_name", "typed")
    held = with_sounds(places, "place_name", "place").withColumn("key", F.explode("place_sounds"))
    common = held.groupBy("key").agg(F.count("*").alias("n"))
    every = typed.select("typed_name", F.explode("typed_sounds").alias("key")).join(common, "key", "left")
    rarest = every.groupBy("typed_name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "key"))["key"].alias("key"))
    return (typed.join(rarest, "typed_name").join(held, "key").filter(F.size(F.array_except("typed_sounds", "place_sounds")) == 0)
            .select("typed_name", *places.columns, (F.col("typed_words") == F.col("place_words")).alias("same_spelling")))
