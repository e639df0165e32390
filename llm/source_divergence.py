"""How the sources of a language differ from each other, and which terms set a source apart.

Terms are counted by group (language and source). Two questions are asked of the smoothed shares of the terms in each group:
how far apart two sources of a language are, summed over all terms, and which terms a source uses more than its language does.

A term can't lead its group's list if enough others are used at least as often in the group, at most as often in the language, and
come earlier by name: they lead it whatever the totals are. So each task first keeps the terms that fewer than ``top`` others dominate (a skyband), these are
merged, and only what is left gets its exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.storage import written
from llm.words import LETTERS, find_words, small_batches, word_values

#: Shares are whole numbers of this part of one; each term counts as often more as ``SMOOTHING`` says.
UNIT, SMOOTHING = 1_000_000_000, 5

#: Sources that one task compares with each other, and rows that it takes of a language on average.
TILE, SLICE_ROWS = 256, 20_000


def _counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of the terms of each group, added up for some megabytes of text at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 16 << 20):
            words = find_words(batch.column(2), LETTERS, lower=True)
            group = np.unique(_numbers(batch.column(0), batch.column(1)), return_inverse=True)[1]
            terms = word_values(words).dictionary_encode()
            term, size = terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
            in_doc = np.sort(words.row * size + term)
            new = np.flatnonzero(np.append(True, in_doc[1:] != in_doc[:-1])[:len(in_doc)])
            n, row, term = np.diff(new, append=len(in_doc)), in_doc[new] // max(size, 1), in_doc[new] % max(size, 1)
            cell = group[row] * size + term
            order = np.argsort(cell, kind="stable")
            first = np.flatnonzero(np.append(True, cell[order][1:] != cell[order][:-1])[:len(order)])
            total = np.add.reduceat(n[order], first) if len(first) else n
            chosen = order[first]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row[chosen])), batch.column(1).take(pa.array(row[chosen])),
                terms.dictionary.take(pa.array(term[chosen])).cast(pa.string()), pa.array(total, pa.int64()),
                pa.array(np.diff(first, append=len(order)), pa.int64()),
            ], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _numbers(one: pa.Array, other: pa.Array) -> np.ndarray:
    """A number for each distinct pair of two text columns without nulls."""
    one, other = one.dictionary_encode(), other.dictionary_encode()
    return one.indices.to_numpy().astype(np.int64) * len(other.dictionary) + other.indices.to_numpy()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms))`` in whole numbers, by three digits at a time against overflow."""
    rest, whole, out = count + SMOOTHING, F.greatest(total + SMOOTHING * terms, F.lit(1)), F.lit(1).cast("long")
    digits = lambda x: F.call_function("div", x, whole)
    out = out + digits(rest) * UNIT
    for unit in (UNIT // 1_000, UNIT // 1_000_000, 1):
        rest = rest % whole * 1_000
        out = out + digits(rest) * unit
    return out


def _skyband(rows: DataFrame, top: int) -> DataFrame:
    """In each task and group, the rows that fewer than ``top`` others dominate: ``n`` no lower, ``lang_n`` no higher, and an earlier ``term``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held = None, None
        for batch in batches:
            cuts = np.flatnonzero(np.diff(_numbers(batch.column(0), batch.column(1)), prepend=-1)) if len(batch) else []
            for begin, end in zip(cuts, [*cuts[1:], len(batch)]):
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                group = part["lang"][0].as_py(), part["source"][0].as_py()
                if group == name:
                    part = pa.concat_tables([held, part])
                elif held is not None:
                    yield from held.to_batches()
                name, held = group, undominated(part, top)
        if held is not None:
            yield from held.to_batches()

    rows = rows.select("lang", "source", "term", "n", "lang_n").sortWithinPartitions("lang", "source")
    return rows.mapInArrow(keep, rows.schema)


def undominated(rows: pa.Table, top: int, step: int = 512) -> pa.Table:
    """The rows of one group that fewer than ``top`` others dominate.

    All that dominate a row come before it in the order taken here, and if there are ``top``, then there are as many among the rows kept.
    """
    rows = rows.append_column("name", rows["term"].cast(pa.binary())).sort_by([("n", "descending"), ("lang_n", "ascending"), ("name", "ascending")])
    lang_n = rows["lang_n"].to_numpy()
    name = np.empty(len(rows), np.int64)
    name[pc.sort_indices(rows["name"]).to_numpy()] = np.arange(len(rows))
    kept = np.zeros(0, np.int64)
    for begin in range(0, len(rows), step):
        new = np.arange(begin, min(begin + step, len(rows)))
        before = np.concatenate([kept, new])
        over = (lang_n[before] <= lang_n[new, None]) & (name[before] < name[new, None]) & (before < new[:, None])
        kept = np.concatenate([kept, new[over.sum(axis=1) < top]])
    return rows.take(pa.array(kept)).drop_columns("name")


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for all pairs of sources of a language, both ways: the summed differences of their shares.

    Sources are compared in tiles, so that no task holds more than two tiles of them, and terms in slices.
    A pair differs by the same amount in every term that neither has. That is counted once for all terms, and slices add what differs from it.
    """
    per_lang = Window.partitionBy("lang")
    numbered = groups.withColumn("number", F.row_number().over(per_lang.orderBy("source")) - 1).withColumn("tiles", F.ceil(F.count(F.lit(1)).over(per_lang) / TILE).cast("int"))
    numbered = numbered.withColumn("slices", F.ceil((F.sum("kinds").over(per_lang) + 1) / SLICE_ROWS).cast("int"))
    numbered = numbered.select("lang", "source", "terms", "none", "slices", F.floor(F.col("number") / TILE).cast("int").alias("tile"), "tiles")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = numbered.withColumn("other", other).withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    # Each slice gets a row without a term for each source, which brings the share of terms that the source lacks.
    heads = tiled.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    heads = heads.select("lang", "low", "high", "slice", "source", "tile", F.lit(None).cast("string").alias("term"), F.col("none").alias("share"), "terms")
    rows = cells.select("lang", "source", "term", "share").join(tiled.drop("terms", "none"), ["lang", "source"])
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("term"), F.col("slices")).cast("int"))
    rows = heads.unionByName(rows.select("lang", "low", "high", "slice", "source", "tile", "term", "share", F.lit(0).cast("long").alias("terms")))

    def compare(rows: pa.Table) -> pa.Table:
        is_head = rows["term"].is_null().to_numpy()
        heads = rows.filter(pa.array(is_head)).sort_by("source")
        body = rows.filter(pa.array(~is_head))
        names, tile, none = heads["source"].combine_chunks(), heads["tile"].to_numpy(), heads["share"].to_numpy()
        source = pc.index_in(body["source"], names).to_numpy().astype(np.int64)
        term = body["term"].combine_chunks().dictionary_encode()
        terms, term = len(term.dictionary), term.indices.to_numpy()
        low, high, slice_ = (rows[x][0].as_py() for x in ("low", "high", "slice"))
        value = np.zeros((len(none), len(none)), np.int64)
        apart = np.abs(none[:, None] - none)
        if slice_ == 0:
            value += apart * heads["terms"].to_numpy()[0]
        order, step = np.argsort(term, kind="stable"), max(1, (4 << 20) // len(none))
        cuts = np.searchsorted(term[order], np.arange(0, terms + step, step))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            shares = np.repeat(none[:, None], min(step, terms - i * step), axis=1)
            chosen = order[a:b]
            shares[source[chosen], term[chosen] - i * step] = body["share"].to_numpy()[chosen]
            for k in range(len(none)):
                value[k] += np.abs(shares - shares[k]).sum(axis=1)
        value -= apart * terms
        one, other = np.nonzero(~np.eye(len(none), dtype=bool) if low == high else tile[:, None] != tile)
        return pa.table({"lang": pa.repeat(rows["lang"][0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": value[one, other]})

    parts = rows.groupBy("lang", "low", "high", "slice").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least_docs`` documents of the language hold.

    Terms are runs of letters, A-Z in lower case. In a group with ``total`` occurrences of ``terms`` terms, a term with ``count`` of them has the share
    ``1 + floor(10^9 (count + 5) / (total + 5 terms))``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by
    falling value, then by the bytes of the item):

    - part ``pair``: each other source of the language, with the summed differences of the shares of all terms;
    - part ``term``: the ``top`` terms that the source has and uses more than its language, with the difference.

    Null texts, languages and sources count as empty ones, and repeated rows as documents of their own. A source without terms is
    compared too; a language without terms has distances of 0. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(y) for x, y in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = written(_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    cells = written(counted.drop("docs").join(terms.drop("docs"), ["lang", "term"]), "divergence")

    group = ["lang", "source"]
    totals = cells.groupBy(group).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    langs = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    groups = docs.select(group).distinct().join(totals, group, "left").join(langs, "lang", "left").fillna(0)
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = written(groups.withColumn("none", none), "divergence")

    share = _share(F.col("n"), F.col("total"), F.col("terms"))
    pairs = _distances(cells.join(groups, group).withColumn("share", share), groups)
    # The skybands of all tasks meet by group and are thinned out once more.
    leading = _skyband(_skyband(cells, top).repartition(*group), top).join(groups, group)
    above = leading.select(*group, F.col("term").alias("item"), (share - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"))

    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select(*group, F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").union(ranked(above.where("value > 0"), "term").where(F.col("rank") <= top))
