"""Remove repeated lines, also when a few characters differ.

Two lines within ``max_edits`` edits share at least one of max_edits + 1 segments, up to a
small shift.  Lines are therefore indexed by their segments and looked up by the
substrings that could match one, given both lengths.  Lines with about the same letters as
one that they meet there are few, but copies of one line that differ in a word or two still
meet each other; they are told apart by their pairs of neighbouring characters, before any
pair is stored.  What is left is compared, with a bit-parallel edit distance that follows a
narrow band of diagonals.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.operators.storage import stage

MAX_EDITS = 2
MIN_CHARS = 20    # in shorter lines a few edits make another meaning, so only equal ones are repeats
COMMON = "etaoinsrhldu"   # letters counted to tell lines apart that share a segment
FILTER_SLOTS = 1 << 18    # rows of 64 bits in the filter of wanted lines, whatever their number


def once(value: Column, use) -> Column:
    """``use(value)`` with value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def looked_up(max_edits: int) -> list[tuple[int, int, int]]:
    """(gap, segment, shift) of the substrings that can match a segment of a line ``gap`` characters shorter.

    A segment can be off its place by at most the edits before it and, counted from the
    end, by those after it; other shifts are covered by another segment.
    """
    return [(gap, i, shift) for gap in range(max_edits + 1) for i in range(max_edits + 1)
            for shift in range(max(-i, gap - (max_edits - i)), min(i, gap + (max_edits - i)) + 1)]


def letter_marks(line: Column, letters: str) -> Column:
    """Two bits for each of up to 32 letters, a Gray code of how often it occurs.

    An edit adds one to or takes one from the counts of at most two letters, and so
    changes at most two bits.
    """
    def bits(letter: str) -> Column:
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        return n.bitwiseAND(2) + F.shiftright(n + 1, 1).bitwiseAND(1)

    return reduce(Column.bitwiseOR, [F.shiftleft(bits(letter).cast("long"), 2 * i) for i, letter in enumerate(letters)])


def pair_marks(line: Column) -> Column:
    """64 bits: whether the pairs of neighbouring characters that share a bit are odd in number.

    An edit takes away two pairs at most and adds as many, and so changes at most four bits.
    """
    def bit(a: Column, b: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(a, b).bitwiseAND(63).cast("int"))

    return once(F.split(line, ""), lambda chars: F.aggregate(
        F.zip_with(F.slice(chars, F.lit(1), F.size(chars) - 1), F.slice(chars, F.lit(2), F.size(chars)), bit),
        F.lit(0).cast("long"), Column.bitwiseXOR))


def alike(a: str, b: str, bits: int) -> Column:
    """Whether at most ``bits`` bits of two columns differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= bits


def line_keys(lines: DataFrame, places: list[tuple[int, int, int]]) -> DataFrame:
    """``key, code, marks`` for each of ``lines(line, code, marks)`` and each place in it, as :func:`looked_up` lists them.

    A key holds a line length, the number of a segment and its characters.  Segments are
    of equal length, but for the last ones, which take one character more if need be.
    """
    parts = max(segment for _, segment, _ in places) + 1
    place = F.explode(F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(place, ("gap", "segment", "shift"))])
                                for place in places])).alias("place")
    length, segment = F.char_length("line") - F.col("place.gap"), F.col("place.segment")
    size, spare = F.floor(length / parts).cast("int"), parts - length % parts
    start = segment * size + F.greatest(segment - spare, F.lit(0)) + F.col("place.shift")
    chars = F.substr("line", start + 1, size + (segment >= spare).cast("int"))
    return lines.select("line", "code", "marks", place).select(F.xxhash64(length, segment, chars).alias("key"), "code", "marks")


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether ``a`` becomes ``b`` by at most ``max_edits`` insertions, deletions and replacements.

    Bit (e, d) of the state says that with e edits the text read so far can end on diagonal
    d, that is d characters further in ``a`` than in ``b``.  One character of ``b`` moves all
    diagonals at once: along a match, or from one edit less by a replacement, an insertion
    (one diagonal down) or a deletion (one diagonal up).
    """
    width = 2 * max_edits + 1
    band = (1 << width) - 1

    def step(chars: Column, levels: Column, j: Column) -> Column:
        match = once(F.get(chars["b"], j), lambda char: sum(
            (F.when(F.get(chars["a"], j + (d - max_edits)) == char, F.lit(1 << d)).otherwise(F.lit(0))
             for d in range(width)), F.lit(0)))
        return once(match, lambda same: advance(levels, same))

    def advance(levels: Column, same: Column) -> Column:
        out = [levels[0].bitwiseAND(same)]
        for e in range(1, max_edits + 1):
            less = levels[e - 1]
            out.append(levels[e].bitwiseAND(same).bitwiseOR(less).bitwiseOR(F.shiftright(less, 1))
                       .bitwiseOR(F.shiftleft(out[-1], 1)).bitwiseAND(F.lit(band)))
        return F.array(*out)

    start = [sum(1 << (max_edits + d) for d in range(e + 1)) for e in range(max_edits + 1)]
    ended = once(F.struct(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.char_length(b) - 1), F.array(*map(F.lit, start)), lambda levels, j: step(chars, levels, j)))
    gap = F.char_length(a) - F.char_length(b)
    reached = F.call_function("getbit", ended[max_edits], gap + max_edits) == 1
    return F.when(F.abs(gap) > max_edits, False).when(F.char_length(b) == 0, True).otherwise(reached)


def probably_in(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose code is in ``codes(code)``, and a few others.

    A filter of fixed size goes to every task, so that most lines need not be shuffled to
    be found unwanted.  The more codes there are, the more other rows pass.
    """
    slot, bit = F.pmod("code", F.lit(FILTER_SLOTS)), F.pmod(F.shiftright("code", 32), F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    slots = codes.groupBy(slot.alias("slot")).agg(F.bit_or(one).alias("bits"))
    return (lines.join(F.broadcast(slots), slot == F.col("slot"))  # at most FILTER_SLOTS rows
            .filter(F.col("bits").bitwiseAND(one) != 0).select(*lines.columns))


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Links ``src, dst`` between the hashes of different ``lines(line, code)`` within ``max_edits`` edits.

    ``code`` is the line's 64-bit hash.  Repeated lines are merged before anything is
    looked up, so a line costs the same however often it occurs.  What is stored on the way
    grows with the number of lines and of links, not with that of lines sharing a segment.
    """
    different = lines.select("line", "code", letter_marks(F.col("line"), COMMON).alias("marks")).distinct()
    segments = [(0, segment, 0) for segment in range(max_edits + 1)]
    held = line_keys(different, segments).toDF("key", "src", "src_marks")
    asked = line_keys(different, looked_up(max_edits)).toDF("key", "dst", "dst_marks")
    meets = (asked["key"] == held["key"]) & (F.col("src") != F.col("dst")) & alike("src_marks", "dst_marks", 2 * max_edits)
    asking = stage(asked.join(held, meets, "left_semi").select("key", "dst").distinct(), "lines-asking")
    keys = asking.select(F.col("key").alias("code")).distinct()
    every_segment = line_keys(lines.withColumn("marks", F.lit(0)), segments).select(F.col("key").alias("code"), F.col("code").alias("src"))
    asked_for = stage(probably_in(every_segment, keys).join(keys, "code", "left_semi").distinct().toDF("key", "src"), "lines-asked-for")

    wanted = stage(asking.select(F.col("dst").alias("code")).union(asked_for.select("src")).distinct(), "line-codes")
    texts = stage(probably_in(lines, wanted).join(wanted, "code", "left_semi").select("code", "line").distinct()
                  .withColumn("pairs", pair_marks(F.col("line"))), "line-texts")
    marks = texts.select("code", "pairs")
    found = (asked_for.join(marks.toDF("src", "src_pairs"), "src").join(asking.join(marks.toDF("dst", "dst_pairs"), "dst"), "key")
             .filter((F.col("src") != F.col("dst")) & alike("src_pairs", "dst_pairs", 4 * max_edits)))
    # Comparing takes long for so few bytes, so the pairs are spread over all tasks.
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = stage(found.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
                  .repartition(n_tasks), "line-pairs")
    return (pairs.join(texts.select("code", "line").toDF("src", "a"), "src").join(texts.select("code", "line").toDF("dst", "b"), "dst")
            .filter(within_edits(F.col("a"), F.col("b"), max_edits)).select("src", "dst"))


def lines_to_keep(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_code, keep array<boolean>``: for each line of a text, whether it stays.

    The first occurrence of a line stays, in order of doc_id and position; later ones go,
    and so do later lines linked to it by steps of at most ``max_edits`` edits.  Lines of
    fewer than ``min_chars`` characters go only if they are equal to an earlier one, and
    blank ones always stay.  Equal rows are treated as one.
    """
    split = F.posexplode(F.split("text", "\n", -1)).alias("at", "line")
    lines = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
             .filter("doc_id is not null").select("doc_id", "text_code", split))
    long_enough = F.char_length("line") >= min_chars
    removable = long_enough | F.col("line").rlike(r"\S")
    coded = lines.select("doc_id", "text_code", "at", "line", F.xxhash64("line").alias("code"))
    links = similar_lines(coded.filter(long_enough).select("line", "code"), max_edits)
    groups = connected_components(links).select(F.col("node").alias("code"), F.col("component").alias("group_code"))

    # A second hash tells apart lines that share the first; linked lines go by their group.
    places = stage(lines.select("doc_id", "text_code", "at", F.when(removable, F.xxhash64("line")).alias("code"),
                                F.when(removable, F.xxhash64(F.lit("line"), F.col("line"))).alias("code2")), "line-places")
    known = places.filter("code is not null").join(groups, "code", "left")
    place = (F.col("doc_id").cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(11,0)") + F.col("at")).cast("decimal(38,0)")
    known = known.select("doc_id", "text_code", "at", F.coalesce("group_code", "code").alias("code"),
                         F.when(F.col("group_code").isNull(), F.col("code2")).otherwise(0).alias("code2"), place.alias("place"))
    repeated = (known.groupBy("code", "code2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .filter("first < last").drop("last"))
    gone = (known.join(repeated, ["code", "code2"]).filter("place > first")
            .groupBy("doc_id", "text_code").agg(F.collect_set("at").alias("gone")))
    n_lines = places.groupBy("doc_id", "text_code").agg((F.max("at") + 1).alias("n"))
    # Sorted numbers of removed lines become one flag per line by filling the gaps between them.
    keep = once(F.concat(F.array(F.lit(-1)), F.array_sort("gone")), lambda stops: F.flatten(F.transform(
        stops, lambda x, i: F.concat(F.array_repeat(F.lit(False), (i > 0).cast("int")),
                                     F.array_repeat(F.lit(True), F.coalesce(F.get(stops, i + 1), F.col("n")) - x - 1)))))
    return gone.join(n_lines, ["doc_id", "text_code"]).select("doc_id", "text_code", keep.alias("keep"))


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; all rows and columns stay.

    A text whose lines all occur earlier becomes empty.  Null texts stay null, and rows
    without a doc_id keep their text.  See :func:`lines_to_keep` for what counts as repeated.
    """
    flags = lines_to_keep(docs, max_edits, min_chars)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = F.filter(F.arrays_zip(F.split("row.text", "\n", -1).alias("line"), F.col("keep")), lambda x: x["keep"])
    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(F.array_join(kept["line"], "\n"))
    return (row.withColumn("doc_id", F.col("row.doc_id")).withColumn("text_code", F.xxhash64("row.text"))
            .join(flags, ["doc_id", "text_code"], "left")
            .select(*[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
