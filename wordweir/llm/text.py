"""SQL expression builders for word tokenization, shingles and text statistics. All expressions run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. Otherwise Spark may re-evaluate the value for every array element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def terms(text: str) -> str:
    """Build SQL that extracts lowercase alphanumeric tokens. Null text yields an empty array."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"


def shingles(words: str, width: int) -> str:
    """Build SQL that computes a 64-bit hash of each sliding window of ``width`` elements in ``words``, in order."""
    window = ", ".join(
        ["word", *(f"items[i + {offset}]" for offset in range(1, width))]
    )
    start_words = f"slice(items, 1, greatest(size(items) - {width - 1}, 0))"
    return let(
        "items", words, f"transform({start_words}, (word, i) -> xxhash64({window}))"
    )


def statistics(text: str = "text") -> Column:
    """Return a column that expands in a ``select`` to the BIGINT ``STATISTICS`` columns, all 0 for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are ``#*$%&|<>``.
    Lines are split on line feeds and blank lines are ignored; a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once in the text.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(body) - size(pieces) + 1",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": let(
            "windows",
            shingles("words", REPEAT_WINDOW),
            _repeat_coverage_expr("windows"),
        ),
    }
    row_sql = "struct({})".format(
        ", ".join(f"bigint({count_exprs[name]}) AS {name}" for name in STATISTICS)
    )
    row_sql = let(
        "lines", r"filter(split(body, '\n'), line -> line RLIKE r'\S')", row_sql
    )
    row_sql = let(
        "pieces",
        r"split(body, r'\s')",
        let("words", "array_remove(pieces, '')", row_sql),
    )
    return F.inline(
        F.expr(f"transform(array(coalesce({text}, '')), body -> {row_sql})")
    )


def transformed_statistics(prior_words: float) -> dict[str, str]:
    """Build log and arcsine transforms of ``STATISTICS`` that are roughly normally distributed for prose.

    Ratios are noisy for short texts, so they are smoothed with a prior of ``prior_words`` typical words.
    Size saturates at a few thousand words so that book-length documents are not penalized.
    """
    words = f"(n_words + {prior_words}D)"
    chars = f"(word_chars + {5 * prior_words}D)"
    return {
        "size": "ln((1 + n_words) / (1 + n_words / 5000))",
        "word_length": f"ln({chars} / {words})",
        "symbols": f"asin(sqrt(n_symbols / {chars}))",
        "capitals": f"asin(sqrt(n_capitals / {chars}))",
        "dup_lines": f"asin(sqrt(n_dup_lines / (n_lines + {prior_words / 4}D)))",
        "repeats": f"asin(sqrt(n_repeat_words / {words}))",
    }


def _repeat_coverage_expr(windows: str) -> str:
    """Build SQL that counts the words covered by repeated windows.

    Sorting makes equal windows adjacent. Each repeated window is counted only up to the start of the next one,
    so overlaps are not double-counted.
    """
    sorted_windows = f"sort_array(transform({windows}, (hash, start) -> struct(hash AS hash, start AS start)))"
    repeat_starts = "filter(ordered, (own, k) -> own.hash IN (get(ordered, k - 1).hash, get(ordered, k + 1).hash)).start"
    lengths = f"transform(starts, (start, k) -> least({REPEAT_WINDOW}, get(starts, k + 1) - start))"
    total = f"aggregate({lengths}, 0, (total, length) -> total + length)"
    coverage = let(
        "ordered", sorted_windows, let("starts", f"sort_array({repeat_starts})", total)
    )
    return f"if(size(array_distinct({windows})) = size({windows}), 0, {coverage})"
