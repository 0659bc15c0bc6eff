"""The index through which texts within a few edits of each other meet, made of SQL functions.

This is the partition of Li et al., "Pass-Join" (2011). A text is cut into one segment more than the
edits allowed, so a similar text must contain one of them untouched, near its old position. A key
stands for a segment's content, its number and the length of the text that it was cut from.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count_if,
    elt,
    explode,
    floor,
    least,
    left,
    lit,
    posexplode,
    reverse,
    right,
    split,
    transform,
    when,
    xxhash64,
)

from martwright.llm.edit_distance import common_prefix_length
from martwright.llm.frames import let, join_lookup
from martwright.session import checkpoint, checkpoint_with_metrics

# A key with more segments than this, as from a template, is split before lines are compared.
HOT_KEY_THRESHOLD = 32


class Probe(NamedTuple):
    """Where a text looks for one segment of texts that are ``shorter_by`` so many characters."""

    shorter_by: int
    segment: int
    shift: int
    segments: int

    def key(self, text: Column, length: Column) -> Column:
        """Give the key under which the probed substring would be indexed."""
        start, end = self._extent(length)
        piece = text.substr(start + 1, end - start)
        return xxhash64(length - self.shorter_by, lit(self.segment), piece)

    def rest(self, text: Column, length: Column) -> Column:
        """Give the text without the probed substring."""
        start, end = self._extent(length)
        return concat(left(text, start), right(text, length - end))

    def _extent(self, length: Column) -> list[Column]:
        indexed_length = (length - self.shorter_by).cast("bigint")
        return [
            floor(indexed_length * cut / self.segments).cast("int") + self.shift
            for cut in (self.segment, self.segment + 1)
        ]


def generate_probes(edits: int) -> list[Probe]:
    """List the substrings that a text must look up. The first ``edits + 1`` are its own segments.

    Some untouched segment i has at most i edits before it and the rest after it, which bounds its
    shift from both sides.
    """
    found = [
        Probe(gap, segment, shift, edits + 1)
        for gap in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= edits - segment
    ]
    return sorted(found, key=lambda probe: (probe.shorter_by, abs(probe.shift)))


def split_hot_keys(entries: DataFrame, edits: int) -> DataFrame:
    """Give finer keys to entries (``place``, ``line``, ``key``, ``probe``), losing no similar pair.

    Under one key, all edits lie outside the matched segment and outside the start and the end that
    the whole crowd shares. What remains is partitioned again, and so on, as long as that makes
    fewer entries per line than the crowd has lines. A crowd whose remains are too long for that is
    split by parts of the alphabet instead.
    """
    done, columns = [], entries.columns
    entries = entries.withColumn("text", col("line"))
    while True:
        text, rest = col("text"), col("rest")
        rests = [probe.rest(text, F.length(text)) for probe in generate_probes(edits)]
        entries = checkpoint(
            entries.select(*columns, elt(col("probe") + 1, *rests).alias("rest"))
        )
        judged, totals = checkpoint_with_metrics(
            join_lookup(entries, ["key"], _plan_key_splits(entries, edits), "inner"),
            again=count_if("again"),
        )
        middle = rest.substr(
            col("start") + 1, F.length(rest) - col("start") - col("end")
        )
        parts = when(
            col("by_alphabet"), _alphabet_partition_hashes(middle, edits)
        ).otherwise(lit([0]))
        settled = judged.filter(~col("again")).withColumn("part", explode(parts))
        done.append(settled.withColumn("key", xxhash64("key", "part")).select(*columns))
        if not totals["again"]:
            return reduce(DataFrame.unionByName, done)
        remains = judged.filter("again").select("place", "line", middle.alias("text"))
        entries = _index_remainders(remains.distinct(), edits)


def _plan_key_splits(entries: DataFrame, edits: int) -> DataFrame:
    """Measure the shared ``start`` and ``end`` of each key's rests, and choose how to split it."""
    rest = col("rest")
    segments = count_if(col("probe") <= edits)
    shortest = col("shortest") - col("start") - col("end")
    # Each level cuts a third off and gives a line up to six crowded entries.
    entries_per_line = F.pow(shortest / 4, 4)
    is_crowded = (col("segments") > HOT_KEY_THRESHOLD) & (shortest > edits)
    return (
        entries.groupBy("key")
        .agg(
            F.count("*").alias("entries"),
            segments.alias("segments"),
            F.min(F.length(rest)).alias("shortest"),
            common_prefix_length(F.min(rest), F.max(rest)).alias("start"),
            common_prefix_length(F.min(reverse(rest)), F.max(reverse(rest))).alias(
                "end"
            ),
        )
        .filter((col("entries") > 1) & (col("segments") > 0))
        .withColumn("end", least("end", col("shortest") - col("start")))
        .select(
            "key",
            "start",
            "end",
            (is_crowded & (col("segments") > entries_per_line)).alias("again"),
            is_crowded.alias("by_alphabet"),
        )
    )


def _index_remainders(remains: DataFrame, edits: int) -> DataFrame:
    """Index the remaining ``text`` of each line, apart from lines that lost other characters."""

    def character_sum(text: str) -> Column:
        return aggregate(
            split(text, ""), lit(0).cast("bigint"), lambda s, c: s + F.hash(c)
        )

    text = col("text")
    keys = [
        xxhash64("lost", probe.key(text, F.length(text)))
        for probe in generate_probes(edits)
    ]
    marked = remains.withColumn("lost", character_sum("line") - character_sum("text"))
    return marked.select(
        *remains.columns, posexplode(array(*keys)).alias("probe", "key")
    )


def _alphabet_partition_hashes(text: Column, edits: int) -> Column:
    """Hash what remains of a text in each of ``2 * edits + 1`` parts of the alphabet.

    An edit touches at most two parts, so similar texts agree in one. Texts that differ in many
    characters seldom do, wherever those stand.
    """
    count = 2 * edits + 1

    def hashed(codes: Column, part: Column) -> Column:
        return xxhash64(part, F.filter(codes, lambda code: code % count == part))

    return let(
        transform(split(text, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            lit(list(range(count))), lambda part: hashed(codes, part)
        ),
    )
