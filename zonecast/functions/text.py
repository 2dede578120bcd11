"""Text expressions: canonical station names, line labels and display order."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the subway line codes reported by the arrival feed
# (line code -> badge label). Codes outside this map have no label.
LINE_LABELS = {
    "1001": "1호선", "1002": "2호선", "1003": "3호선", "1004": "4호선",
    "1005": "5호선", "1006": "6호선", "1007": "7호선", "1008": "8호선",
    "1009": "9호선", "1063": "경의중앙선", "1065": "공항철도", "1067": "경춘선",
    "1075": "수인분당선", "1077": "신분당선", "1092": "우이신설선", "1093": "서해선",
}

# Stations shown first on the arrival board, in this order; all others follow
# by name with rank 99.
STATION_PRIORITY = ["강남", "잠실", "사당"]
OTHER_STATION_RANK = 99

# White space as Python's str.strip() sees it: ASCII space and controls,
# the file/group/record/unit separators, NEL, and Unicode space separators.
_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGE_SPACE = rf"^{_SPACE}+|{_SPACE}+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove white space (Unicode-aware) at both ends."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


# Printable ASCII and precomposed Hangul syllables: text made only of these is
# already in NFC (nothing in the set decomposes, and only conjoining jamo, which
# are outside it, compose with a syllable).
_NFC_STABLE = r"^[\x{20}-\x{7E}\x{AC00}-\x{D7A3}]*$"

# The same without white space at either end.
_CANONICAL = r"^[\x{21}-\x{7E}\x{AC00}-\x{D7A3}]([\x{20}-\x{7E}\x{AC00}-\x{D7A3}]*[\x{21}-\x{7E}\x{AC00}-\x{D7A3}])?\z"


def nfc(col: Column | str) -> Column:
    """Unicode NFC of a string column, null-safe, evaluated in the JVM (ICU).

    Text that is NFC by construction skips the reflective ICU call.
    """
    c = _c(col)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike(_NFC_STABLE), c).when(c.isNotNull(), composed)


def canonical_name(col: Column | str) -> Column:
    """Station name in NFC with surrounding white space removed.

    Names that differ only in normalization form or surrounding space map to
    the same value. Inner spaces and case are kept. Ordinary names, which are
    canonical already, cost one pattern match.
    """
    c = _c(col)
    return F.when(c.rlike(_CANONICAL), c).otherwise(strip_space(nfc(c)))


def line_label(col: Column | str) -> Column:
    """Display label of a line code, '' when the code is unmapped or null."""
    labels = F.create_map(*[F.lit(x) for x in chain.from_iterable(LINE_LABELS.items())])
    return F.coalesce(F.try_element_at(labels, _c(col)), F.lit(""))


def station_rank(col: Column | str) -> Column:
    """0-based rank of a priority station, 99 for every other (or null) name."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STATION_PRIORITY]), _c(col))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(F.lit(OTHER_STATION_RANK))


# Run ids carry the run's (UTC) date: 'scheduled__2026-07-13T09:20:00...' or 'manual__...'.
RUN_DAY_PATTERN = r"__(\d{4}-\d{2}-\d{2})T"


def run_day(col: Column | str) -> Column:
    """Date embedded in a collection run id; 1970-01-01 when the id carries none.

    Never null, so it can be a partition column joined with plain equality.
    """
    text = F.regexp_extract(_c(col), RUN_DAY_PATTERN, 1)
    parsed = F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    return F.coalesce(parsed, F.lit("1970-01-01").cast("date"))
