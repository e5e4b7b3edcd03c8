"""Deduplicate lines, paragraphs and passages across a corpus.

Digests are shuffled once to find their first occurrence, and texts are shuffled once to join with the spans to remove.
Each text emits each distinct unit once, and frequent digests are pre-aggregated before the shuffle, so a licence that
appears in a third of all documents causes no skew. Short lines are emitted at every occurrence, because their frequency
determines whether they are removed.

Duplicate text rarely aligns with unit boundaries, so each end of a duplicate span is compared with the words around
the first occurrence and extended outwards while they match.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from gramloom.llm.batches import map_rows
from gramloom.llm.keyed import KeyedTable
from gramloom.llm.text_units import (
    SpanContext,
    DedupUnitConfig,
    remove_spans,
    hash_short_lines,
    hash_units,
    classify_removed_spans,
)
from gramloom.operators.lookups import look_up, salted_join, with_group_minimum
from gramloom.sources.scratch import materialize

# Join keys for a margin (the context words next to a span): source document, start offset and read direction.
_MARGIN_KEYS = ["owner", "edge", "forward"]

# Estimated Python memory footprint of one unit.
_UNIT_BYTES = 200


def remove_repeated_passages(
    docs: DataFrame, units: DedupUnitConfig = DedupUnitConfig()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the deduplicated ``text``, and ``removed`` spans as (start, end, kind).

    Among identical units (see :class:`DedupUnitConfig`), the first occurrence in the document with the smallest id is
    kept. Null ids sort last, and among duplicate rows one keeps its text. Spans are zero-based, end-exclusive code
    point offsets into the original text. They are sorted and disjoint, and ``text`` is exactly what lies outside them.
    Texts with nothing to remove, including null and empty ones, are returned unchanged. Other columns are dropped.

    A span's kind is ``line`` or ``paragraph`` if it matched entirely as whole units of that type, else ``passage``.
    """

    def remove_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, doc_id, text, boundaries in rows:
            if boundaries:
                context = SpanContext(text)
                matches = [
                    (boundary["start"], boundary.pop("lines") * boundary["forward"])
                    for boundary in boundaries
                ]
                remaining, removed = remove_spans(
                    text, (context.widen(**boundary) for boundary in boundaries)
                )
                kinds = classify_removed_spans(text, removed, matches, units)
                yield doc_id, remaining, [
                    (*span, kind) for span, kind in zip(removed, kinds)
                ]
            else:
                yield doc_id, text, []

    # Keys are never null, but an inner join would infer this filter on its branch only, preventing shuffle reuse.
    texts = KeyedTable(docs).select("doc_id", "text").filter("key IS NOT NULL")
    duplicates = _with_margins(
        materialize(_merge_overlapping_units(_find_repeated_spans(texts, units))),
        texts,
        units,
    )
    spans_by_key = duplicates.groupBy("key").agg(
        collect_list(struct("start", "end", "forward", "margin", "lines"))
    )
    schema = "doc_id BIGINT, text STRING, removed ARRAY<STRUCT<start: INT, end: INT, kind: STRING>>"
    return map_rows(
        texts.join(spans_by_key.toDF("key", "ends"), "key", "left"),
        remove_duplicates,
        schema,
    )


def _find_repeated_spans(texts: DataFrame, units: DedupUnitConfig) -> DataFrame:
    """Return each duplicate's ``key``, ``start``, ``end``, whole ``lines`` and ``earliest`` match in another text."""
    hashed = materialize(_units_by_text(texts, units))
    distinct_units, local_duplicates, short_lines = (
        hashed.select("key", inline(kind)) for kind in hashed.columns[1:]
    )
    with_earliest = with_group_minimum(
        distinct_units, ["digest"], struct("key", "start", "end"), "earliest"
    )
    duplicates = with_earliest.filter("key != earliest.key").unionByName(
        local_duplicates, allowMissingColumns=True
    )
    if units.min_repeated_words:
        duplicates = duplicates.unionByName(
            _find_boilerplate(short_lines, units), allowMissingColumns=True
        )
    return duplicates.drop("digest")


def _units_by_text(texts: DataFrame, units: DedupUnitConfig) -> DataFrame:
    """Hash each text into one row with a column per unit kind, so downstream steps can prune unused columns."""

    def hash_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            hashed = list(hash_units(text or "", units))
            short_lines = (
                list(hash_short_lines(text or "", units))
                if units.min_repeated_words
                else []
            )
            yield key, [unit for unit in hashed if unit[0]], [
                unit for unit in hashed if not unit[0]
            ], short_lines

    def estimate_bytes(row: tuple) -> int:
        return _UNIT_BYTES * (1 + sum(map(len, row[1:])))

    kinds = {"firsts": "lines", "within_text": "lines", "short_lines": "line_words"}
    fields = (
        f"{kind} ARRAY<STRUCT<digest: BINARY, start: INT, end: INT, {size}: INT>>"
        for kind, size in kinds.items()
    )
    return map_rows(
        texts.select("key", "text"),
        hash_texts,
        ", ".join(["key BIGINT", *fields]),
        estimate_bytes,
    )


def _find_boilerplate(lines: DataFrame, units: DedupUnitConfig) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of all but the first occurrence of each frequent short line."""
    position = struct("key", "start")
    repeated_words = F.sum("line_words") - F.max("line_words")
    stats = lines.groupBy("digest").agg(
        F.min(position).alias("first_place"), repeated_words.alias("repeated_words")
    )
    frequent = materialize(
        stats.filter(col("repeated_words") >= units.min_repeated_words).drop(
            "repeated_words"
        )
    )
    matched = look_up(lines, frequent, ["digest"], "inner", spread_by=["key", "start"])
    return matched.filter(position != col("first_place")).selectExpr(
        "key", "start", "end", "1 AS lines"
    )


def _merge_overlapping_units(occurrences: DataFrame) -> DataFrame:
    """Merge a text's overlapping units per source document (``owner``), keeping their outer offsets in that source."""
    with_owner = occurrences.withColumn("owner", col("earliest.key"))
    window = Window.partitionBy("key", "owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = with_owner.withColumn("opens", col("start") > prev_max_end)
    with_run_id = flagged.withColumn("run", count_if("opens").over(window))
    return with_run_id.groupBy("key", "owner", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("lines").alias("lines"),
        min_by("earliest.start", struct("start", "end")).alias("owner_start"),
        max_by("earliest.end", struct("end", "start")).alias("owner_end"),
    )


def _with_margins(
    spans: DataFrame, texts: DataFrame, units: DedupUnitConfig
) -> DataFrame:
    """Return one row per span boundary with the source document's adjacent context as ``margin``, or null if none.

    Source texts are joined with all their columns, so this join and the span removal join reuse the same shuffle.
    """

    def extract_margins(rows: Iterator[tuple]) -> Iterator[tuple]:
        for owner, _, text, requested_edges in rows:
            context = SpanContext(text)
            for edge in requested_edges:
                yield owner, *edge.values(), context.digests(
                    **edge, words=units.margin_words
                )

    boundaries = spans.selectExpr(
        "*", "stack(2, owner_start, false, owner_end, true) AS (edge, forward)"
    )
    if not units.margin_words:
        return boundaries.withColumn("margin", lit(None).cast("binary"))
    edges = (
        boundaries.filter("owner IS NOT NULL")
        .groupBy("owner")
        .agg(collect_set(struct("edge", "forward")))
    )
    source_texts = texts.join(edges.toDF("key", "wanted"), "key")
    margins = map_rows(
        source_texts,
        extract_margins,
        "owner BIGINT, edge INT, forward BOOLEAN, margin BINARY",
    )
    return salted_join(boundaries, margins, _MARGIN_KEYS, spread_by=["key"])
