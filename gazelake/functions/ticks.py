"""Tick sets: bitmaps of the sample timestamps in each 1,024 ms bucket of a session.

A tick set is a struct of the bucket's start time and one bit per millisecond, stored in sixteen 64-bit words.
It is built with fixed-size aggregates that combine map-side and ignore duplicate rows. Timestamp-only queries,
such as checking for a sample at a marker or counting the samples after a given time, then scan about a
thousandth of the rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    named_struct,
    reverse,
    sequence,
    shiftright,
    size,
    transform,
    try_subtract,
    when,
)

BUCKET_MS = 1024

_WORD_MS = 64
_WORDS_PER_BUCKET = BUCKET_MS // _WORD_MS


def floor_to_bucket(time: Column) -> Column:
    """Round ``time`` down to the start of its bucket."""
    return time.bitwiseAND(-BUCKET_MS)


def floor_to_word(time: Column) -> Column:
    """Round ``time`` down to the start of its 64 ms word."""
    return time.bitwiseAND(-_WORD_MS)


def collect_word(time: Column) -> Column:
    """Aggregate the timestamps within one word into a 64-bit mask."""
    return bit_or(_shift_to_bit_position(1, time))


def collect_ticks(word_start_col: str, bits_col: str) -> Column:
    """Aggregate the words of one bucket into a tick set, given their start time and bitmask columns."""
    offsets = range(0, BUCKET_MS, _WORD_MS)
    word_exprs = [
        f"bit_or(if({word_start_col} & {BUCKET_MS - 1} = {offset}, {bits_col}, 0))"
        for offset in offsets
    ]
    return _make_tick_set(
        floor_to_bucket(F.min(word_start_col)), expr(f"array({', '.join(word_exprs)})")
    )


def has_tick(ticks: Column, time: Column) -> Column:
    """Return true if ``time`` is in ``ticks``, which must be the tick set for that timestamp's bucket."""
    return (
        get(ticks["words"], _word_index(_offset_in_bucket(ticks, time))).bitwiseAND(
            _shift_to_bit_position(1, time)
        )
        != 0
    )


def ticks_from(ticks: Column, time: Column) -> Column:
    """Return the ticks at or after ``time``."""
    words = ticks["words"]
    start_offset = greatest(_offset_in_bucket(ticks, time), lit(0))
    index = _word_index(start_offset)
    boundary_word = coalesce(
        get(words, index).bitwiseAND(_shift_to_bit_position(-1, start_offset)), lit(0)
    )
    masked_words = concat(
        array_repeat(lit(0).cast("long"), index),
        array(boundary_word),
        F.slice(words, index + 2, _WORDS_PER_BUCKET),
    )
    return _make_tick_set(ticks["start_ms"], masked_words)


def ticks_through(ticks: Column, time: Column) -> Column:
    """Return the ticks at or before ``time``, or all ticks if ``time`` is null."""
    words = ticks["words"]
    end_offset = _offset_in_bucket(ticks, time) + 1
    index = _word_index(end_offset)
    boundary_word = coalesce(
        get(words, index).bitwiseAND(
            bitwise_not(_shift_to_bit_position(-1, end_offset))
        ),
        lit(0),
    )
    return _make_tick_set(
        ticks["start_ms"], concat(F.slice(words, 1, index), array(boundary_word))
    )


def tick_count(ticks: Column) -> Column:
    return aggregate(
        ticks["words"], lit(0), lambda acc, word: acc + bit_count(word)
    ).cast("long")


def first_tick(ticks: Column) -> Column:
    """Return the earliest timestamp in the set, or null if the set is empty."""
    words = ticks["words"]
    word = get(array_remove(words, 0), 0)
    return _bit_to_time(
        ticks, array_position(words, word) - 1, instr(reverse(F.bin(word)), "1") - 1
    )


def last_tick(ticks: Column) -> Column:
    """Return the latest timestamp in the set, or null if the set is empty."""
    reversed_words = reverse(ticks["words"])
    word = get(array_remove(reversed_words, 0), 0)
    return _bit_to_time(
        ticks,
        size(reversed_words) - array_position(reversed_words, word),
        length(F.bin(word)) - 1,
    )


def tick_offsets(words: Column) -> Column:
    """Return each tick's offset from the bucket start in milliseconds, in ascending order."""

    def decode_word(word: Column, index: Column) -> Column:
        offsets = sequence(index * _WORD_MS, (index + 1) * _WORD_MS - 1)
        return F.filter(
            offsets,
            lambda offset: word.bitwiseAND(_shift_to_bit_position(1, offset)) != 0,
        )

    return flatten(transform(words, decode_word))


def _make_tick_set(start: Column, words: Column) -> Column:
    return named_struct(lit("start_ms"), start, lit("words"), words)


def _offset_in_bucket(ticks: Column, time: Column) -> Column:
    """Return the offset of ``time`` in the bucket: -1 if before the bucket, ``BUCKET_MS`` if after it or null."""
    start = ticks["start_ms"]
    return when(time < start, -1).otherwise(
        least(try_subtract(time, start), lit(BUCKET_MS)).cast("int")
    )


def _word_index(offset: Column) -> Column:
    return shiftright(offset, _WORD_MS.bit_length() - 1)


def _shift_to_bit_position(mask: int, time: Column) -> Column:
    """Left-shift ``mask`` to the bit position of ``time`` within its word."""
    return call_function(
        "shiftleft", lit(mask).cast("long"), time.bitwiseAND(_WORD_MS - 1).cast("int")
    )


def _bit_to_time(ticks: Column, word_index: Column, bit_index: Column) -> Column:
    return ticks["start_ms"] + (word_index * _WORD_MS + bit_index)
