"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are sets of character shingles. MinHash signatures of the shingles are cut into bands, lines that agree in a band
are candidates, their exact Jaccard similarity decides, and linked lines form components of which one line stays.
Everything is built-in expressions: lines, shingles and signatures never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.components import connected_components
from llm.storage import written, written_in_buckets
from llm.words import scatter

#: Bands of a line's signature and values in each: a pair at a similarity of 0.75 is missed once in 96 times.
BANDS, BAND_VALUES = 12, 4

#: Parts that a line's shingles are dealt to by their hashes. Each part gives values of its own, so that a shingle takes part in few.
PARTS = 8

#: Values of two signatures that may differ before their lines are compared. At a similarity of 0.75, 36 of 48 agree on average,
#: and more than these differ about once in a million times.
MOST_DIFFERENT = 26

#: Characters in a shingle; one begins at every character of a line. A shorter line is a shingle of its own.
SHINGLE = 5
#: Bytes of a character while shingles are cut: at a fixed width, each is found without reading the line before it.
_WIDTH = 4

#: Lines of a band that meet in one task at most, on average.
BLOCK_LINES = 512


def plain_line(line: Column) -> Column:
    """A line without white space at its ends, in lower case."""
    return F.lower(F.btrim(line, F.lit(" \t\v\f\r")))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc, at, plain)`` for each line with a visible character; ``at`` counts all lines from 0."""
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
    return lines.select("doc", "at", plain_line(F.col("line")).alias("plain")).where("plain != ''")


def _wide(line: Column) -> Column:
    """A line's characters at a fixed width, as ``_starts`` and ``_shingle`` take them."""
    return F.encode(line, "UTF-32")


def _starts(wide: Column) -> Column:
    last = F.greatest(F.octet_length(wide) - _WIDTH * SHINGLE, F.lit(0)) + 1
    return F.sequence(F.lit(1), last, F.lit(_WIDTH))


def _shingle(wide: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(wide, start, F.lit(_WIDTH * SHINGLE)))


def _shingles(line: Column) -> Column:
    """The set of a line's shingles."""
    # Each match takes one character and looks at those after it.
    found = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))."), F.lit(1))
    return F.array_distinct(F.when(F.char_length(line) < SHINGLE, F.array(line)).otherwise(found))


def _similar(one: Column, other: Column, similarity: float) -> Column:
    """Whether two sets of shingles overlap by ``similarity`` of their union; sizes too different are told without a look inside."""
    total, least = F.size(one) + F.size(other), F.least(F.size(one), F.size(other))
    # common >= similarity * (total - common), asked first of the most that the sets can have in common
    enough = lambda common: (1 + similarity) * common >= similarity * total
    return enough(least) & enough(F.size(F.array_intersect(one, other)))


def _order(i: int) -> Column:
    """The hash ``h`` with its bits turned and some of them flipped: another order of all hashes, for less than another hash."""
    turn, flips = 21 * i + 1, int(scatter(i, 1)[0] >> 1)
    turned = F.shiftleft("h", turn).bitwiseOR(F.shiftrightunsigned("h", 64 - turn))
    return turned.bitwiseXOR(F.lit(flips))


def _signatures(hashed: DataFrame) -> DataFrame:
    """``(line, values)``: the least and greatest shingles of each part of a line, in several orders, from rows ``(line, h)``."""
    size = BANDS * BAND_VALUES
    # Both ends of every order are part of the signature, so each order gives two values for a part.
    orders = size // PARTS // 2
    ends = [end(_order(i)).alias(f"e{i + first}") for first, end in ((0, F.min), (orders, F.max)) for i in range(orders)]
    parts = hashed.groupBy("line", F.shiftright("h", 10).bitwiseAND(F.lit(PARTS - 1)).alias("part")).agg(*ends)
    values = [F.min(F.when(F.col("part") == i % PARTS, F.col(f"e{i // PARTS}"))).alias(f"m{i}") for i in range(size)]
    whole = parts.groupBy("line").agg(F.count(F.lit(1)).alias("parts"), *values)
    whole = whole.select("line", "parts", F.array(*(f"m{i}" for i in range(size))).alias("values"))

    def borrowed(i: Column) -> Column:
        """A value for an empty part of a short line: the least of the others' values, in an order of its own."""
        others = F.slice("values", i - i % PARTS + 1, PARTS)
        return F.array_min(F.transform(others, lambda x: F.when(x.isNotNull(), F.xxhash64(x, i))))

    filled = F.transform("values", lambda x, i: F.coalesce(x, borrowed(i)))
    return whole.select("line", F.when(F.col("parts") == PARTS, F.col("values")).otherwise(filled).alias("values"))


def _signed(lines: DataFrame) -> DataFrame:
    """``(line, bands, marks)`` of distinct lines ``(line, plain)``; ``marks`` holds the last four bits of each signature value."""
    wide = lines.select("line", _wide(F.col("plain")).alias("wide"))
    starts = wide.select("line", "wide", F.explode(_starts(F.col("wide"))).alias("start"))
    signatures = _signatures(starts.select("line", _shingle(F.col("wide"), F.col("start")).alias("h")))
    size, value = BANDS * BAND_VALUES, lambda i: F.get("values", F.lit(i))
    bands = [F.xxhash64(F.lit(b), *(value(b + BANDS * i) for i in range(BAND_VALUES))) for b in range(BANDS)]
    mark = lambda i: F.shiftleft(value(i).bitwiseAND(F.lit(15)), 4 * (i % 16))
    marks = [reduce(Column.bitwiseOR, map(mark, range(i, min(i + 16, size)))) for i in range(0, size, 16)]
    return signatures.select("line", F.array(*bands).alias("bands"), F.array(*marks).alias("marks"))


def _alike(one: Column, other: Column) -> Column:
    """Whether two signatures agree so often that their lines may be similar."""
    different = F.lit(0)
    for i in range(-(-BANDS * BAND_VALUES // 16)):
        bits = one[i].bitwiseXOR(other[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different = different + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return different <= MOST_DIFFERENT


def _confirmed(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets of shingles are similar."""
    pairs = written(pairs.distinct(), "lines")
    # Few lines have a partner: their texts are picked by a hash join, which sorts no others.
    partners = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = written(lines.join(partners.hint("shuffle_hash"), "line", "left_semi").groupBy("line").agg(F.min("plain").alias("plain")), "lines")
    both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("plain").alias("one")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("plain").alias("other")), "b"))
    # A filter isn't moved below a row number. Moved there, this one would make the sets anew for each mention of them.
    sets = both.select("a", "b", _shingles(F.col("one")).alias("one"), _shingles(F.col("other")).alias("other"), F.monotonically_increasing_id().alias("row"))
    return written(sets.where(_similar(F.col("one"), F.col("other"), similarity) & (F.col("row") >= 0)).select("a", "b"), "lines")


def line_links(lines: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Links ``(a, b)`` between similar lines ``(line, plain)``; copies have the same ``line``.

    In each band, lines are first compared with up to four lines of their group, which links most groups of copies as a whole.
    Where a group still falls into parts, all lines of different parts are compared, so that no two similar lines of a band
    stay apart. Only pairs whose whole signatures allow it have their texts joined and compared.
    """
    signed = written_in_buckets(_signed(lines.groupBy("line").agg(F.min("plain").alias("plain"))), "line", "lines")
    # Most bands hold one line, so all bands move without the signatures, which then join the few that are shared.
    banded = signed.select("line", F.explode("bands").alias("band"))
    several = banded.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band"))).where("n > 1").drop("n")
    shared = written(several.join(signed.select("line", "marks"), "line"), "lines")
    # The lines at both ends of two orders. In groups of up to three lines, all pairs are among the candidates.
    plain, other = F.struct("line", "marks"), F.struct(F.xxhash64("line"), "line", "marks")
    last = lambda end: F.struct(end["line"].alias("line"), end["marks"].alias("marks"))
    ends = [F.min(plain), F.max(plain), last(F.min(other)), last(F.max(other))]
    heads = shared.groupBy("band").agg(F.array_distinct(F.array(*ends)).alias("heads"))
    pairs = shared.join(heads, "band").select("line", "marks", F.explode("heads").alias("head"))
    pairs = pairs.where((F.col("line") != F.col("head.line")) & _alike(F.col("marks"), F.col("head.marks")))
    pairs = pairs.select(F.least("line", "head.line").alias("a"), F.greatest("line", "head.line").alias("b"))
    links = _confirmed(pairs, lines, similarity)
    return links.union(_confirmed(_pairs_between_parts(shared, links), lines, similarity))


def _pairs_between_parts(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with like signatures that share a band but are in different components of ``links``."""
    large = shared.groupBy("band").count().where("count > 3").select("band")  # in smaller groups all pairs were compared
    parts = shared.join(large, "band").join(connected_components(links), F.col("line") == F.col("node"), "left")
    parts = written(parts.select("band", "line", "marks", F.coalesce("component", "line").alias("part")), "lines")
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_LINES)
    apart = parts.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count(F.lit(1)).alias("n"),
                                      F.bit_xor(F.xxhash64("line")).alias("content"), blocks.alias("blocks")).where("least != most")
    apart = apart.groupBy("content", "n", "blocks").agg(F.min("band").alias("band"))  # bands of the same lines count once
    dealt = parts.join(apart.select("band", "blocks"), "band").withColumn("block", F.pmod(F.xxhash64("line"), F.col("blocks")))
    dealt = written(dealt.groupBy("band", "blocks", "block").agg(F.collect_list(F.struct("line", "part", "marks")).alias("lines")), "lines")
    # Each block meets itself and those after it.
    met = dealt.select("band", F.col("lines").alias("one"), F.col("block").alias("mine"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    met = met.join(dealt.select("band", "block", F.col("lines").alias("other")), ["band", "block"])
    fresh = lambda x, y: (x["part"] != y["part"]) & (~F.col("same") | (x["line"] < y["line"]))
    met = met.select("other", (F.col("mine") == F.col("block")).alias("same"), F.explode("one").alias("x"))
    near = F.filter("other", lambda y: fresh(F.col("x"), y) & _alike(F.col("x.marks"), y["marks"]))
    met = met.select(F.col("x.line").alias("one"), F.explode(F.transform(near, lambda y: y["line"])).alias("two"))
    return met.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """Find the lines to remove so that one line of each group of similar lines stays.

    Returns ``key`` and ``removed``, the numbers (from 0) of the document's lines that repeat the line of a
    document with a smaller key, or an earlier line of the same one. Documents that lose nothing have no row. Lines are
    compared without white space at their ends and in lower case; lines without a visible character always stay. Null texts
    have no lines. Keys must be unique and not null; other columns are ignored.
    """
    lines = _lines(docs, key, text).withColumn("line", F.xxhash64("plain"))
    # Written to buckets by the tasks that read them, the texts are on disk once; copies meet in their bucket.
    texts = written_in_buckets(lines.select("line", "plain"), "line", "lines")
    groups = connected_components(line_links(texts, similarity))
    placed = lines.select("doc", "at", "line").join(groups, F.col("line") == F.col("node"), "left")
    placed = written(placed.select("doc", "at", F.coalesce("component", "line").alias("component")), "lines")
    first = placed.groupBy("component").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = placed.join(first.where("n > 1"), "component").where(F.struct("doc", "at") != F.col("first"))
    return later.groupBy("doc").agg(F.sort_array(F.collect_list("at")).alias("removed")).withColumnRenamed("doc", key)


def remove_lines(docs: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` lists; all rows and columns stay."""
    gone = removed.select(F.col(key).alias("_key"), F.map_from_arrays("removed", F.transform("removed", lambda x: F.lit(True))).alias("_gone"))
    left = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.map_contains_key("_gone", i))
    cut = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return docs.join(gone, F.col(key) == F.col("_key"), "left").withColumn(text, cut).select(docs.columns)
