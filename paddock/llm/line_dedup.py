"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, as blanks separate them: the space and 0x09 to
0x0D. Words are ordered by rarity over the whole corpus, so two sets with a
Jaccard similarity of at least the threshold share a word among the rarest few
of each, their prefixes. Lines meet on those words only, and most pairs fall to
bounds from their lengths, from the place of the shared word and from a parity
bitmap before the similarity itself is checked.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.joins import broadcast_if_small
from paddock.scratch import ScratchTables

BUCKETS = 1 << 16
SMALL = 1_000_000
LONG = 48
PLACE = ["_k", "_h", "_n"]


def _spaced(text: Column) -> Column:
    """The text with a space for every other blank that separates words within a line."""
    for blank in "\t\x0b\x0c\r":  # texts without the character pass unchanged and uncopied
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def _words(line: Column) -> Column:
    """Hashes of the spaced line's distinct words."""
    hashes = F.transform(F.split(line, " ", -1), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each line, spaced, with its document's key and text hash and its own number."""
    return docs.select(F.col(key).alias("_k"), F.xxhash64(text).alias("_h"),
                       F.posexplode(F.split(_spaced(F.col(text)), "\n", -1)).alias("_n", "line"))


def _rarity(docs: DataFrame, text: str) -> DataFrame:
    """One row, one array: how common the words of each hash bucket are, on a fine log scale.

    The levels stand in the top bits of longs, ready to be put before a word's hash.
    """
    word = F.explode(F.split(F.replace(_spaced(F.col(text)), F.lit("\n"), F.lit(" ")), " ", -1))
    counts = (docs.select(word.alias("w")).where("w <> ''")
              .groupBy(F.xxhash64("w").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).agg(F.count(F.lit(1)).alias("n")))
    every = docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left")
    level = F.least(F.lit(65_535), F.floor(F.log2(F.coalesce("n", F.lit(0)) + 1) * 1600))
    pairs = F.sort_array(F.collect_list(F.struct("id", F.shiftleft(level.cast("long"), 47).alias("level"))))
    return every.agg(pairs["level"].alias("levels"))


def _ordered(words: Column, levels: Column) -> Column:
    """Word hashes as longs that sort by rarity first; the low hash bits chose the level."""
    # An array that cannot hold NULLs is sorted as plain longs.
    return F.sort_array(F.transform(words, lambda h: F.coalesce(
        F.get(levels, h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")), F.lit(0).cast("long"))
        .bitwiseOR(F.shiftrightunsigned(h, 17))))


def _enough(shared: Column, sizes: Column, threshold: float) -> Column:
    """Whether this many shared words make the threshold for sets of these sizes together."""
    return shared * (1 + threshold) >= sizes * threshold - 1e-9


def _may_match(threshold: float) -> Column:
    """Whether postings a and b share a word and pass the bounds.

    From the shared word on, either set has only so many words left to share;
    and each word that only one set has turns at most one bit of the parities.
    """
    sizes = F.col("a.size") + F.col("b.size")
    reach = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    differ = F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity")))
    return ((F.col("a.word") == F.col("b.word")) & _enough(reach, sizes, threshold)
            & _enough((sizes - differ) / 2, sizes, threshold))


def _postings(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("prefix").alias("at", "word")).drop("prefix")


def _partnered(sets: DataFrame, alike: Column) -> DataFrame:
    """The sets for which another one shares a word of the prefix and is ``alike``."""
    light = _postings(sets.drop("first", "copies"))
    a, b = light.alias("a"), light.alias("b")
    return a.join(b, (F.col("a.set") != F.col("b.set")) & alike, "left_semi").select("set").distinct()


def _part(words: Column) -> Column:
    """A quarter of a long line's words, as their top 15 bits; NULL for a shorter line.

    Sets differ by at least as many words as any part of them does, and words
    that fall together only make sets look closer. The parities of long lines
    differ in half their bits whatever the lines say; a part tells them apart.
    """
    some = F.filter(words, lambda h: h.bitwiseAND(F.lit(3)) == 0)
    return F.when(F.size(words) >= LONG, F.array_distinct(F.transform(some, lambda h: F.shiftright(h, 49).cast("short"))))


def _parts_allow(threshold: float) -> Column:
    """Whether the parts of postings a and b leave room for the threshold."""
    a, b, sizes = F.col("a.part"), F.col("b.part"), F.col("a.size") + F.col("b.size")
    differ = F.size(a) + F.size(b) - 2 * F.size(F.array_intersect(a, b))
    return a.isNull() | b.isNull() | _enough((sizes - differ) / 2, sizes, threshold)


def _verified(later: DataFrame, earlier: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """The sets of the first postings that are similar to an earlier set of the second.

    The join's own condition turns away all pairs but those that are similar or
    nearly so; only these fetch their words.
    """
    a, b, x, y = later.alias("a"), earlier.alias("b"), full.alias("x"), full.alias("y")
    pairs = (a.join(b, (F.col("a.first") > F.col("b.first")) & _may_match(threshold) & _parts_allow(threshold))
             .select(F.col("a.set").alias("set"), F.col("b.set").alias("other")).distinct())
    shared = F.size(F.array_intersect("x.words", "y.words"))
    return (pairs.alias("p").join(x, F.col("p.set") == F.col("x.set")).join(y, F.col("p.other") == F.col("y.set"))
            .where(_enough(shared, F.size("x.words") + F.size("y.words"), threshold))
            .select("p.set").distinct())


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   threshold: float = 0.8) -> DataFrame:
    """The place (_k key, _h text hash, _n line number) of every line that repeats an earlier one.

    Earlier means in a document with a smaller key, or before it in the same
    document. A line goes if any earlier line, kept or not, reaches the
    threshold. Lines without words never go.
    """
    scratch = ScratchTables(docs.sparkSession, "lines")
    lines = _lines(docs, key, text)
    levels = scratch.keep(_rarity(docs, text), "rarity").scalar()
    ordered = (lines.select(*PLACE, _words(F.col("line")).alias("words"), levels.alias("levels"))
               .select(*PLACE, _ordered(F.col("words"), F.col("levels")).alias("words")))
    size = F.size("words")
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))
    prefix = F.slice("words", 1, (size - F.ceil(size * threshold - 1e-9) + 1).cast("int"))
    sets = scratch.keep(ordered.select(
        *PLACE, F.xxhash64("words").alias("set"), size.alias("size"), parity.alias("parity"),
        prefix.alias("prefix")), "sets").where("size > 0")

    same = [F.any_value(c).alias(c) for c in ("size", "parity", "prefix")]
    first = scratch.keep(sets.groupBy("set").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("copies"), *same), "first")
    # Sets with a possible partner: a light join over prefixes alone.
    possible = scratch.keep(_partnered(first, _may_match(threshold)), "possible")
    likely = scratch.keep(first.drop("copies").join(broadcast_if_small(possible, SMALL), "set"), "likely")
    # Their words in full, to check the similarity itself.
    places = likely.select("set", "first.*")
    line, place = lines.alias("l"), broadcast_if_small(places, SMALL).alias("p")
    here = (F.col("l._k").eqNullSafe(F.col("p._k"))  # a document's key may be NULL
            & (F.col("l._h") == F.col("p._h")) & (F.col("l._n") == F.col("p._n")))
    full = scratch.keep(line.join(place, here).select("set", _words(F.col("line")).alias("words")), "words")
    # Long lines pass the light join by chance; a part of their words tells most of them apart.
    parts = scratch.replace(likely.join(full.select("set", _part(F.col("words")).alias("part")), "set"), "likely")
    near = scratch.keep(_partnered(parts, _may_match(threshold) & _parts_allow(threshold)), "near")
    likely = scratch.replace(parts.join(broadcast_if_small(near, SMALL), "set"), "likely")
    # Most repeats already match the earliest set that has one of their words; only the
    # others are held against every earlier set.
    light = _postings(likely)
    earliest = light.groupBy("word").agg(F.min_by(F.struct("first", "set", "size", "parity", "at", "part"),
                                                  F.struct("first", "set")).alias("e"))
    matched = scratch.keep(_verified(light, earliest.select("word", "e.*"), full, threshold), "matched")
    rest = _postings(likely.join(matched, "set", "left_anti"))
    matched = matched.unionAll(scratch.keep(_verified(rest, light, full, threshold), "others"))
    # Of a set that matches no earlier one, the first line stays; of the others, none.
    copied = first.where("copies > 1").select("set", "first").join(matched, "set", "left_anti")
    going = scratch.keep(copied.unionByName(matched, allowMissingColumns=True), "going")
    placed = sets.select(*PLACE, "set").join(broadcast_if_small(going, SMALL), "set")
    repeated = F.col("first").isNull() | (F.struct(*PLACE) != F.col("first"))
    return scratch.finish(placed.where(repeated).select(*PLACE))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """The documents without their repeated lines, and ``lines_removed``.

    Documents whose lines all go stay as empty texts. NULL texts stay NULL.
    Rows equal in key and text count as one document and are treated alike. A
    column named lines_removed is replaced.
    """
    repeated = repeated_lines(docs, key, text, threshold)
    gone = repeated.groupBy("_k", "_h").agg(F.collect_set("_n").alias("_gone"))
    if repeated.count() <= SMALL:  # then so are its arrays together
        gone = F.broadcast(gone)
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    rest = F.array_join(F.transform(F.array_sort(left), lambda i: F.get("_lines", i)), "\n")
    own = docs.select([F.col(c).alias(f"doc_{c}") for c in docs.columns])  # no name of theirs is one of ours
    joined = own.join(gone, F.col(f"doc_{key}").eqNullSafe(F.col("_k")) & (F.xxhash64(f"doc_{text}") == F.col("_h")), "left")
    # Split in a step of its own: within the expression above, each line would split its whole text again.
    joined = joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(f"doc_{text}", "\n", -1)))
    kept = [(F.when(F.col("_gone").isNull(), F.col(f"doc_{c}")).otherwise(rest) if c == text else F.col(f"doc_{c}")).alias(c)
            for c in docs.columns if c.lower() != "lines_removed"]
    return joined.select(*kept, F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("lines_removed"))
