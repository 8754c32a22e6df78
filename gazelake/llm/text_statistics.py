"""Per-row text counts and ratios for quality filtering, computed with Spark built-in functions only.

A word is a run of characters other than ASCII whitespace. Lengths are in code points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    try_divide,
    when,
    zip_with,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def with_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with its counts and ``RATIOS``. A zero denominator gives 0.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once, including their first occurrence. Spark prunes any statistics
    that are not used downstream.
    """
    other_cols = [column for column in texts.columns if column != "text"]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    tokenized = texts.withColumns(
        {"words": regexp_extract_all("text", lit(_WORD), 0), "lines": lines}
    )
    with_trigrams = tokenized.withColumn("windows", _sorted_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\x20\x09-\x0D]")),
    }
    counts_df = with_trigrams.select(
        *other_cols, *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    return counts_df.withColumns(
        {name: coalesce(try_divide(*cols), lit(0.0)) for name, cols in RATIOS.items()}
    )


def _sorted_windows(words: Column) -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = size(words) - 2
    shifted = [
        F.slice(words, start, count).alias(f"word{start}") for start in (1, 2, 3)
    ]
    return when(
        count > 1, sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("at")))
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def get_matching_positions(left: Column, right: Column) -> Column:
        is_match = (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )
        return when(
            is_match,
            array(
                *[window.at + offset for window in (left, right) for offset in range(3)]
            ),
        )

    positions = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_matching_positions
    )
    return coalesce(
        array_size(array_distinct(flatten(array_compact(positions)))), lit(0)
    )
