"""Find and replace text spans using built-in Spark functions. Offsets are zero-based and count code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.corpus import let

MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
BYTES_PER_CHARACTER = 4
SCAN_CHUNK_SIZE = 128


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of a non-empty array of non-negative numbers under ``combine``.

    ``numbers`` is evaluated many times. Appending to an array copies it, so the scan runs in small chunks, each
    seeded with the carry from the preceding chunks.
    """

    def scan(items: Column, carry: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(carry), step)

    def get_chunk(start: Column) -> Column:
        indices = F.sequence(
            start, F.least(start + SCAN_CHUNK_SIZE, F.array_size(numbers)) - 1
        )
        return F.transform(indices, lambda i: numbers[i])

    def scan_chunks(chunks: Column) -> Column:
        carries = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        chunk_carries = F.slice(carries, 1, F.array_size(chunks))
        return F.zip_with(
            chunks,
            chunk_carries,
            lambda chunk, carry: F.slice(scan(chunk, carry), 2, SCAN_CHUNK_SIZE),
        )

    chunk_starts = F.sequence(
        F.lit(0), F.array_size(numbers) - 1, F.lit(SCAN_CHUNK_SIZE)
    )
    return F.flatten(let(F.transform(chunk_starts, get_chunk), scan_chunks))


def locate(
    text: Column, pattern: Column, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Return ``start, end, value`` of the leftmost non-overlapping ``pattern`` matches, filtered by ``predicate``.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """
    is_valid = predicate or (lambda value: F.lit(True))

    def to_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(values))
        deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = let(
            deltas,
            lambda bound_deltas: prefix_scan(
                bound_deltas, lambda acc, delta: acc + delta
            ),
        )
        return F.filter(
            F.zip_with(values, ends, to_span), lambda match: is_valid(match["value"])
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda values: F.when(F.array_size(values) > 0, with_offsets(values)).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        ),
    )


def with_fast_substring(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a ``substring(start, end)`` function over ``text`` that is linear in the substring's length.

    Indexing into UTF-8 requires a scan from the start, so the text is first encoded as fixed-width UTF-32.
    """

    def make_substring_fn(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        def substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes,
                start * BYTES_PER_CHARACTER + 1,
                (end - start) * BYTES_PER_CHARACTER,
            )
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return substring

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: body(make_substring_fn(utf32_bytes)),
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return ``text`` with each span replaced. ``spans`` must be non-empty and sorted by start.

    ``replacement_fn`` receives a span and the number of its characters not covered by an earlier span. Spans that
    are fully covered by earlier ones are skipped.
    """

    def build_text(
        substring: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, index - 1))
            start = F.greatest(span["start"], prev_end)
            segment = F.concat(
                substring(prev_end, start), replacement_fn(span, span["end"] - start)
            )
            return F.when(span["end"] > prev_end, segment)

        suffix = substring(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = let(
        spans["end"],
        lambda ends: prefix_scan(ends, lambda acc, end: F.greatest(acc, end)),
    )
    return with_fast_substring(
        text,
        lambda substring: let(
            running_max_ends, lambda max_ends: build_text(substring, max_ends)
        ),
    )
