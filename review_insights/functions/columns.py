"""Column expressions shared by every job.

Each function takes and returns a ``Column`` built from native Spark SQL
expressions, so the work stays inside whole-stage code generation; nothing here
runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character with the Unicode White_Space property separates tokens.
WHITESPACE_RUN = r"(?U)\s+"

# Everything that is neither an ASCII letter nor ASCII whitespace.
NOT_LETTER_OR_SPACE = r"[^A-Za-z \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def helpfulness(helpful: Column | str = "helpful") -> Column:
    """Share of useful votes, ``up / (total + 1)`` for a ``[up, total]`` pair.

    A missing pair, a pair of the wrong length or an unusable total gives 0, so
    a review without votes still counts in a reviewer's mean.
    """
    h = _col(helpful)
    ratio = F.try_divide(h.getItem(0).cast("double"), h.getItem(1).cast("double") + F.lit(1.0))
    return F.coalesce(F.when(F.size(h) == 2, ratio), F.lit(0.0))


def binary_label(rating: Column | str = "overall") -> Column:
    """0 for one and two stars, 1 for any other rating, null for no rating."""
    r = _col(rating)
    return F.when(r.isNull(), F.lit(None).cast("int")).otherwise((~r.isin(1.0, 2.0)).cast("int"))


def letters_only(text: Column | str = "summary") -> Column:
    """Delete every character that is not an ASCII letter or ASCII whitespace."""
    return F.regexp_replace(_col(text), NOT_LETTER_OR_SPACE, "")


def has_letter(text: Column | str) -> Column:
    """True when a cleaned text is not blank, that is, holds at least one letter."""
    return _col(text).rlike("[A-Za-z]")


def tokens(text: Column | str) -> Column:
    """Lower-case, split on whitespace, drop empty pieces; null text gives ``[]``.

    Punctuation stays attached, so ``noisy,`` and ``noisy`` are different tokens.
    """
    t = _col(text)
    pieces = F.array_remove(F.split(F.lower(t), WHITESPACE_RUN), "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def has_token(token_array: Column | str, word: Column | str) -> Column:
    """True when the token array holds ``word`` exactly (no trimming or case folding)."""
    w = F.lit(word) if isinstance(word, str) else word
    return F.array_contains(_col(token_array), w)


def token_count(text: Column | str) -> Column:
    """Number of whitespace-separated non-empty pieces; 0 for null text."""
    return F.size(tokens(text))


def leaf_category(categories: Column | str = "categories") -> Column:
    """Last item of the first category path; null when there is no such item."""
    first_path = F.try_element_at(_col(categories), F.lit(1))
    return F.when(F.size(first_path) > 0, F.try_element_at(first_path, F.lit(-1)))


def dataset_name(file_name: Column | str = "source_file") -> Column:
    """Department of a review file: the text between ``reviews_`` and ``_5.``,
    with underscores shown as spaces."""
    return F.translate(F.regexp_extract(_col(file_name), r"^reviews_(.*?)_5\.", 1), "_", " ")


def unit_hash(seed: int | str, *keys: Column | str) -> Column:
    """Seeded uniform number in [0, 1) from the key columns.

    The first 8 hex digits of ``md5('<seed>:' + k1 + '|' + k2 ...)`` read as an
    unsigned 32-bit integer and divided by 2^32. It depends only on the row's
    values, so a split made with it does not change with partitioning.
    """
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit("|"))
        parts.append(_col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def sanitize(text: Column | str) -> Column:
    """Replace the delimiter ``|`` and the NUL character by ``?``."""
    return F.translate(_col(text), "|\u0000", "??")


def percent_label(share: Column | str) -> Column:
    """Share as a truncated whole percent, e.g. 0.0491 as ``4%``; null stays null."""
    s = _col(share)
    return F.concat(F.floor(s * F.lit(100.0)).cast("string"), F.lit("%"))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays, in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def class_probability(probabilities: Column | str, index: int) -> Column:
    """Item ``index`` of a class-probability vector (0 negative, 1 positive)."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(probabilities))[index]


def confidence(probabilities: Column | str) -> Column:
    """The largest class probability of a probability vector."""
    from pyspark.ml.functions import vector_to_array

    return F.array_max(vector_to_array(_col(probabilities)))


def collapse_whitespace(text: Column | str) -> Column:
    """Squeeze whitespace runs to one space and trim both ends."""
    squeezed = F.regexp_replace(_col(text), r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch time in seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(_col(epoch_seconds) / F.lit(86400)).cast("int"))


def utc_month_start(epoch_seconds: Column | str) -> Column:
    """First instant of the UTC calendar month of an epoch time in seconds.

    Computed on whole days, so the result does not depend on the session time
    zone.
    """
    month = F.trunc(utc_day(epoch_seconds), "month")
    return F.timestamp_seconds(F.datediff(month, F.lit("1970-01-01").cast("date")).cast("long") * F.lit(86400))
