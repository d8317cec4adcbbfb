"""Remove lines that repeat an earlier line of the corpus, up to a few edits.

A line cut into ``edits + 1`` segments keeps at least one of them unchanged under ``edits``
single-character changes. So each line is indexed by its segments, and looked up with its
own substrings of the right length near the right place, for every length that a partner
may have. Lines that meet at a segment and have about the same letters are compared by edit distance
within a band.

Everything here is DataFrame functions. Only hashes of segments are shuffled; the text of a
line moves again only if it met another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import stage_table

FILTER_BITS = 1 << 20
LETTERS = " abcdefghiklmnoprstuvw"
LEADERS = 4
"""Earliest lines at each segment that all others there are compared with first."""


def _maybe_in(wanted: DataFrame, key: str) -> Column:
    """True for every ``key`` in ``wanted`` and few others, by a bit table of fixed size."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    octets = wanted.select(bit.alias("bit")).groupBy((F.col("bit") / 8).cast("int").alias("octet"))
    octets = octets.agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).alias("bits"))
    table = bytearray(FILTER_BITS // 8)
    for row in octets.collect():
        table[row.octet] = row.bits
    octet = F.substring(F.lit(bytes(table)), (bit / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(octet), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def segment_keys(edits: int) -> Column:
    """Keys of column ``line`` such that any two lines within ``edits`` share one.

    A key hashes a segment's number, the length of the line it is cut from, and its
    characters. The keys of a line are its own segments and, for every partner that is up to
    ``edits`` characters shorter, the substrings that this partner's segments may equal.
    """
    parts, own = edits + 1, F.char_length("line")
    keys = []
    for shorter in range(edits + 1):
        total = own - shorter
        cuts = [F.floor(total * number / parts).cast("int") for number in range(parts + 1)]
        for number in range(parts):
            low = max(-number, shorter - (edits - number))
            high = min(number, shorter + (edits - number))
            for shift in range(low, high + 1):
                piece = F.substring("line", cuts[number] + shift + 1, cuts[number + 1] - cuts[number])
                keys.append(F.xxhash64(F.lit(number), total, piece))
    return F.array(*keys)


def letter_counts(line: str) -> Column:
    """How often each of ``LETTERS`` occurs; one edit adds at most one and takes at most one."""
    return F.array(*(F.char_length(line) - F.char_length(F.replace(F.col(line), F.lit(c), F.lit(""))) for c in LETTERS))


def letters_within(a: str, b: str, edits: int) -> Column:
    """False if the letter counts alone show that two lines are more than ``edits`` apart."""

    def more(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: F.greatest(i - j, F.lit(0))), F.lit(0), lambda s, i: s + i)

    return (more(a, b) <= edits) & (more(b, a) <= edits)


def within_edits(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``code`` of every line whose ``other`` line is within ``edits``."""
    pairs = stage_table(pairs.select("code", "other").distinct(), "line-pairs")
    pairs = pairs.join(texts.select("code", "line"), "code")
    pairs = pairs.join(texts.select(F.col("code").alias("other"), F.col("line").alias("other_line")), "other")
    return pairs.where(F.levenshtein("line", "other_line", edits) >= 0).select("code").distinct()


def lines_seen_before(lines: DataFrame, edits: int) -> DataFrame:
    """``code`` of every line that has a different line within ``edits`` at an earlier place.

    ``lines`` has ``code``, ``line`` and its place ``at``; repeated lines are compared once.
    One earlier line is enough. So a line is first compared with a few of the earliest lines
    at each of its segments, which settles most members of a large group of near copies. Only
    the lines that this leaves open are compared with all earlier lines at their segments.
    """
    at_key = Window.partitionBy("key")
    keyed = lines.select("code", F.explode(segment_keys(edits)).alias("key"))
    keyed = keyed.select("*", F.min("code").over(at_key).alias("low"), F.max("code").over(at_key).alias("high"))
    met = stage_table(keyed.where("low < high").select("key", "code").distinct(), "shared-segments")
    wanted = stage_table(met.select("code").distinct(), "wanted-lines")
    texts = lines.where(_maybe_in(wanted, "code")).join(wanted, "code")
    texts = texts.groupBy("code").agg(F.min("at").alias("first"), F.any_value("line").alias("line"))
    texts = stage_table(texts.withColumn("letters", letter_counts("line")), "paired-lines")

    met = stage_table(met.join(texts.select("code", "first", "letters"), "code"), "lines-at-segments")
    earlier = met.select("key", *(F.col(c).alias(f"other_{c}") for c in ("first", "code", "letters")))
    leaders = met.groupBy("key", F.pmod("code", F.lit(LEADERS))).agg(F.min(F.struct("first", "code", "letters")).alias("other"))
    leaders = leaders.select("key", *(F.col(f"other.{c}").alias(f"other_{c}") for c in ("first", "code", "letters")))
    may_match = (F.col("other_first") < F.col("first")) & letters_within("letters", "other_letters", edits)

    def meetings(later: DataFrame, others: DataFrame) -> DataFrame:
        return later.join(others, (later["key"] == others["key"]) & may_match).select("code", F.col("other_code").alias("other"))

    settled = stage_table(within_edits(meetings(met, leaders), texts, edits), "settled-lines")
    still_open = met.join(settled, "code", "left_anti")
    return settled.unionByName(within_edits(meetings(still_open, earlier), texts, edits))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 30) -> DataFrame:
    """Keep only the first of all lines that are equal or, if long, within ``edits`` of each other.

    ``docs`` has ``doc_id``, ``text`` and any other columns, which stay. Lines end at line
    feeds. A line goes when an earlier line, by ``doc_id`` and place, is at most ``edits``
    single-character changes away. In lines of under ``min_chars`` characters a few changes
    can make another statement, so these go only when they are equal to an earlier one.
    Short blank ones always stay, and so do null and empty texts. Rows with the same ``doc_id`` and text count as one document,
    so their lines stay or go together; rows that share only the ``doc_id`` (or have none)
    follow each other in a fixed order.

    Returns the columns of ``docs`` with the shortened ``text``, and ``n_lines`` and
    ``n_removed``, which replace columns of these names.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("text", F.col("text").cast("string"))
    row = F.xxhash64("doc_id", "text")
    lines = docs.select("doc_id", row.alias("row"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long = F.char_length("line") >= min_chars
    lines = lines.where(long | F.col("line").rlike(r"[^\s\p{Z}]")).withColumn("code", F.xxhash64("line"))

    places = stage_table(lines.select("code", F.struct("doc_id", "row", "place").alias("at")), "line-places")
    first = places.groupBy("code").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    near = stage_table(lines_seen_before(lines.where(long).select("code", "line", F.struct("doc_id", "row", "place").alias("at")), edits), "near-lines")
    repeated = first.join(near.withColumn("near", F.lit(True)), "code", "left").where("n > 1 OR near")
    repeated = stage_table(repeated.select("code", "first", "near"), "repeated-lines")
    gone = places.join(repeated, "code").where("near OR at != first").select("at.row", "at.place").distinct()
    gone = stage_table(gone.groupBy(F.col("row").alias("__row")).agg(F.collect_list("place").alias("__gone")), "lines-to-remove")

    marked = docs.withColumn("__row", row).withColumn("__affected", F.coalesce(_maybe_in(gone, "__row"), F.lit(False)))
    affected = marked.where("__affected").join(gone, "__row", "left")
    found = F.split("text", "\n")
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(found)).alias("n_lines")
    rest = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), "__gone")
    shortened = F.array_join(F.transform(rest, lambda i: F.get(found, i)), "\n")
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(shortened).alias("text")
    columns = [F.col(f"`{c}`") if c != "text" else text for c in docs.columns]
    removed = F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone"))
    changed = affected.select(*columns, size, removed.alias("n_removed"))
    same = marked.where("NOT __affected").select(*docs.columns, size, F.lit(0).alias("n_removed"))
    return changed.unionByName(same)
