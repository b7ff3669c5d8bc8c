"""Text expressions: cleaning, tokenising and splitting, all JVM-side.

The word rules follow the review jobs: every character that is not a
Unicode letter (categories Lu, Ll, Lt, Lm, Lo, including letters above
U+FFFF) becomes one space, the result is lowercased with the full Unicode
mapping, and words are the non-empty runs between spaces.  Cleaning comes
before lowercasing, so a dotted capital I keeps its combining dot inside
the word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the White_Space
# property plus the information separators U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (tabs, NBSP, ideographic space...)."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def letters_only(c: Column | str) -> Column:
    """Replace every character that is not a Unicode letter with one space."""
    return F.regexp_replace(_col(c), r"[^\p{L}]", " ")


def normalize_text(c: Column | str) -> Column:
    """Letters only, then lower case.  Spaces are neither collapsed nor trimmed."""
    return F.lower(letters_only(c))


def words(c: Column | str) -> Column:
    """array<string> of the words of a text; null text gives null (no words).

    The words of the normalized text are exactly its runs of letters,
    lowercased one by one: the runs are bounded by non-letters, which are
    spaces after cleaning, so the context of a final sigma is the same, and a
    combining dot produced by lowercasing stays inside its run.  One regular
    expression pass extracts the runs.
    """
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))


def words_keep_empty(c: Column | str) -> Column:
    """Words under the alternative split that keeps a leading empty piece.

    Splitting the normalized text on runs of spaces keeps one leading empty
    piece when the text is empty, or when it starts with a space and still
    holds a non-space character.  A text made only of non-letters gives no
    words at all, and null text gives null.
    """
    text = _col(c)
    norm = normalize_text(text)
    lead = (text == "") | (norm.startswith(" ") & norm.rlike("[^ ]"))
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.concat(
            F.when(lead, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")),
            words(text),
        )
    )


def split_categories(c: Column | str, drop_trailing: bool = False) -> Column:
    """array<string> of the category entries of a comma-separated list.

    The whole string is stripped of Unicode white space, split at every
    comma and each piece stripped again; empty pieces stay as ''.  With
    ``drop_trailing`` the pieces that are empty before stripping are removed
    from the end of the list first (the string '' still gives one '').
    Null gives null, i.e. no rows once exploded.
    """
    s = strip_ws(c)
    if drop_trailing:
        pieces = F.when(s.rlike(r"^,+\z"), F.array().cast("array<string>")).otherwise(
            F.split(F.regexp_replace(s, r",+\z", ""), ",")
        )
    else:
        pieces = F.split(s, ",")
    return F.transform(pieces, lambda p: strip_ws(p))


def year_prefix(c: Column | str) -> Column:
    """The first four characters of a date text, or all of it if shorter."""
    return F.substring(_col(c), 1, 4)


def digit_year(c: Column | str) -> Column:
    """The leading four characters when they are ASCII digits, else null."""
    d = _col(c)
    return F.when(d.rlike("^[0-9]{4}"), F.substring(d, 1, 4))


def iso_day(c: Column | str) -> Column:
    """The calendar date of the leading YYYY-MM-DD of a date text, else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def calendar_day(c: Column | str) -> Column:
    """The date that a text starts with, as YYYY-MM-DD or MM/DD/YYYY, else null."""
    head = F.substring(_col(c), 1, 10)
    american = F.when(head.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(head, "MM/dd/yyyy"))
    return F.coalesce(iso_day(c), american)


def moment(c: Column | str) -> Column:
    """The UTC time of a text that is exactly a date, or a date with a time of day, else null.

    Times of day follow an ISO date as `` HH:MM:SS`` or ``THH:MM:SSZ``; a date
    alone, ISO or MM/DD/YYYY, means midnight.
    """
    text = _col(c)
    clock = F.regexp_extract(text, r"^.{10}(?: (..:..:..)|T(..:..:..)Z)\z", 0)
    part = lambda at: F.substring(clock, at, 2).try_cast("int")
    valid = clock.rlike(r"^.{10}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]") & text.rlike("^[0-9]{4}-")
    seconds = F.when(F.char_length(text) == 10, F.lit(0)).when(valid, part(12) * 3600 + part(15) * 60 + part(18))
    return F.timestamp_seconds(F.unix_date(calendar_day(text)).cast("bigint") * 86400 + seconds)
