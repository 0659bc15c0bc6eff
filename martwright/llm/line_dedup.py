"""Corpus-wide removal of exact and near-duplicate lines.

Candidates are found with a segment index and verified by edit distance, using only DataFrame
functions. The corpus-wide index holds only hashes; text is fetched just for candidate lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.functions.names import column
from martwright.llm.edit_distance import MAX_EDITS, edit_distance
from martwright.llm.frames import (
    document_key,
    let,
    join_lookup,
    pack_columns,
    unpack_columns,
)
from martwright.llm.segment_index import (
    HOT_KEY_THRESHOLD,
    generate_probes,
    split_hot_keys,
)
from martwright.session import checkpoint

# Two hashes, 96 bits in total, that together identify a line's text.
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then position, so the first occurrence
    is kept and no two remaining lines are similar. Lines shorter than ``min_length`` code points
    match only exact duplicates, since a few edits can change their meaning entirely. Blank lines
    are always kept.

    Returns:
        Every document with its text rewritten, and the zero-based numbers of the removed lines in
        ``repeated_lines`` (exact duplicates) and ``similar_lines``. Null and empty texts are
        unchanged, and a text with all lines removed becomes empty. Long lines are never truncated
        for comparison. Null ids sort last, and ties on id are broken by a hash of the text. Rows
        with the same id and text are treated as one document and get the same result. Empty input
        gives empty output.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(
            f"Need 0 <= max_edits <= {MAX_EDITS}, and min_length above max_edits"
        )
    packed = pack_columns(
        docs, doc=document_key(column(id_column), xxhash64(column(text_column)))
    )
    text = col("row").getField(text_column)
    texts = packed.select("doc", text.alias("text"))

    lines = checkpoint(_hash_lines(texts, max_edits, min_length))
    near_duplicates = _find_near_duplicates(
        checkpoint(_find_candidates(lines, texts, max_edits)), max_edits
    )
    is_exact = col("exact")
    removals = (
        _find_exact_duplicates(lines)
        .withColumn("exact", lit(True))
        .unionByName(near_duplicates.withColumn("exact", lit(False)))
        .groupBy("place.doc")
        .agg(
            _collect_line_numbers(is_exact).alias("repeated"),
            _collect_line_numbers(~is_exact).alias("similar"),
        )
    )
    removed_line_numbers = concat("repeated", "similar")
    empty_array = array().cast("array<int>")
    results = {
        text_column: when(removed_line_numbers.isNull(), text).otherwise(
            _remove_lines(text, removed_line_numbers)
        ),
        "repeated_lines": coalesce("repeated", empty_array),
        "similar_lines": coalesce("similar", empty_array),
    }
    return unpack_columns(join_lookup(packed, ["doc"], removals, "left"), results)


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def _hash_lines(texts: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return each non-blank line's position (``place``), hashes and index probe ``keys``."""
    line, length = col("line"), col("length")
    keys = array(*[probe.key(line, length) for probe in generate_probes(max_edits)])
    return (
        texts.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(has_content(line))
        .withColumn("length", F.length(line))
        .select(
            struct("doc", "line_no").alias("place"),
            xxhash64(line).alias("line_hash"),
            F.hash(line).alias("line_check"),
            when(length >= min_length, keys).alias("keys"),
        )
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the position of each line that exactly duplicates an earlier one."""
    first_occurrences = (
        lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min("place").alias("first_place"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    occurrences = join_lookup(
        lines.drop("keys"), _LINE_KEY_COLUMNS, first_occurrences, "inner"
    )
    return occurrences.filter(col("place") != col("first_place")).select("place")


def _find_candidates(lines: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence and text of each line sharing an index key with a different line.

    ``meetings`` lists the index entries for those shared keys.
    """
    entries = lines.select(
        "place", *_LINE_KEY_COLUMNS, posexplode("keys").alias("probe", "key")
    )
    shared_keys = (
        entries.groupBy("key")
        .agg(
            count_if(col("probe") <= max_edits).alias("segments"),
            (F.min("line_check") != F.max("line_check")).alias("is_mixed"),
        )
        .filter(col("is_mixed") & (col("segments") > 0))
        .select("key", (col("segments") > HOT_KEY_THRESHOLD).alias("is_crowded"))
    )
    candidates_by_doc = (
        join_lookup(entries, ["key"], shared_keys, "inner")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(
            F.min("place").alias("place"),
            collect_set(struct("key", "probe", "is_crowded")).alias("meetings"),
        )
        .groupBy("place.doc")
        .agg(collect_list(struct("place", "meetings")).alias("wanted"))
    )

    def add_line_text(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", doc_lines[candidate["place"]["line_no"]]
            ),
        )

    candidate_docs = join_lookup(texts, ["doc"], candidates_by_doc, "inner")
    return candidate_docs.select(inline(let(split("text", "\n"), add_line_text)))


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the position of each candidate that is within ``max_edits`` of an earlier one.

    The semi-join stops at a line's first match and emits no pairs. Every entry is compared with the
    segments under its key. Segments are also compared with probe-only entries, since either line
    may come first.
    """
    is_segment = col("is_segment")
    is_hot_key = col("is_crowded")
    candidate_entries = candidates.select("place", "line", inline("meetings"))
    regular_entries, hot_entries = (
        candidate_entries.filter(predicate).drop("is_crowded")
        for predicate in (~is_hot_key, is_hot_key)
    )
    entries = regular_entries.unionByName(split_hot_keys(hot_entries, max_edits))
    entries = entries.withColumn("is_segment", col("probe") <= max_edits)
    target_segment_flags = when(is_segment, lit([True, False])).otherwise(lit([True]))
    left = entries.withColumn("seeks_segment", explode(target_segment_flags)).alias(
        "own"
    )
    join_conditions = [
        col("own.key") == col("other.key"),
        col("own.seeks_segment") == col("other.is_segment"),
        col("own.place") > col("other.place"),
        edit_distance(col("own.line"), col("other.line"), max_edits) <= max_edits,
    ]
    return left.join(
        entries.alias("other").hint("merge"), join_conditions, "left_semi"
    ).select("place")


def _collect_line_numbers(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("place.line_no"))))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
