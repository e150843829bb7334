"""Text statistics for quality filtering, implemented as built-in Spark expressions.

All statistics are computed per row, in time nearly linear in the text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lapledger.functions.arrays import let
from lapledger.llm.columns import WORD_PATTERN, text_or_empty, split_words

# Regex character class contents. SYMBOLS are characters typical of markup, menus and price lists.
SYMBOLS, CAPITALS, DIGITS, STOPS = "#*$%&|<>", r"\p{Lu}", "0-9", ".!?"

_NGRAM_SIZE = 3
_START_BITS = 32


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(_NGRAM_SIZE)]


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start indices of n-grams with a duplicate hash, a superset of the true repeats.

    Each n-gram is packed into a long, with its hash in the high bits and its start index in the low
    bits. Sorting these keys is much cheaper than sorting by words.
    """

    def pack_key(start: Column) -> Column:
        ngram_hash = F.hash(*_ngram_at(words, start))
        return shiftleft(ngram_hash.cast("long"), _START_BITS).bitwiseOR(start)

    def find_duplicates(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, index: Column) -> Column:
            differences = (
                key.bitwiseXOR(get(keys, index + offset)) for offset in (-1, 1)
            )
            same_as_prev, same_as_next = (
                shiftright(bits, _START_BITS) == 0 for bits in differences
            )
            return same_as_prev | same_as_next

        return F.filter(keys, has_duplicate_hash)

    keys = sort_array(transform(sequence(lit(0), size(words) - _NGRAM_SIZE), pack_key))
    start_mask = (1 << _START_BITS) - 1
    return transform(
        let(keys, find_duplicates), lambda key: key.bitwiseAND(start_mask).cast("int")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Candidates are compared by their actual words, so hash collisions do not affect the result.
    """

    def to_ngram_struct(start: Column) -> Column:
        ngram = concat_ws(" ", *_ngram_at(words, start))
        return struct(ngram.alias("run"), start.alias("start"))

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["run"] for offset in (-1, 1)
            )
            return (entry["run"] == prev_ngram) | (entry["run"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_repeated)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + (_NGRAM_SIZE - 1))
        )
        return size(array_distinct(flatten(positions)))

    candidates = sort_array(transform(_candidate_repeat_starts(words), to_ngram_struct))
    return when(size(words) > _NGRAM_SIZE, let(candidates, count_covered)).otherwise(0)


def _keep_characters(char_class: str, text: Column) -> Column:
    return regexp_replace(text, f"[^{char_class}]+", "")


def _count_expressions(
    words: Column, lines: Column, filtered_chars: Column
) -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return length(_keep_characters(char_class, filtered_chars))

    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": count_chars(CAPITALS),
        "n_digits": count_chars(DIGITS),
        "n_stops": count_chars(STOPS),
    }


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each row's full text. All are 0 for null or blank text.

    n_words, word_chars: Number of words and their total length in code points.
    n_lines, n_dup_lines: Number of non-blank lines and of those that duplicate an earlier line.
    n_repeat_words: Number of words in repeated trigrams, including the first occurrence.
    n_symbols, n_capitals, n_digits, n_stops: Character counts by class. Stops are sentence-ending
        punctuation.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Extract the relevant characters in one pass, so each per-class count scans a short string.
    filtered_chars = _keep_characters(SYMBOLS + CAPITALS + DIGITS + STOPS, text)
    parsed = struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        filtered_chars.alias("marks"),
    )

    def compute_counts(parts: Column) -> Column:
        counts = _count_expressions(parts["words"], parts["lines"], parts["marks"])
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # The generator blocks predicate pushdown, so downstream filters don't recompute the counts.
    statistics = inline(transform(array(parsed), compute_counts))
    return docs.drop(*docs.select(statistics).columns).select("*", statistics)


def quality_features() -> dict[str, Column]:
    """Return length-normalized ratios of the counts from :func:`with_text_statistics`."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
    }
