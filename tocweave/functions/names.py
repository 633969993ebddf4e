"""Column functions that derive names, scopes and tokens from URLs.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and behave the same in batch and streaming plans, with ANSI mode on
or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(url: Column | str) -> Column:
    """Text after the last '/': all of it without a '/', '' after a trailing '/'.

    URLs are not parsed, so a query string that holds '/' yields its tail.
    """
    return F.substring_index(_col(url), "/", -1)


def network_file_name(url: Column | str) -> Column:
    """Name of an in-network file: the last '/'-segment of its location."""
    return last_segment(url)


def index_file_name(toc_url: Column | str) -> Column:
    """Name of a TOC document: its last '/'-segment, cut before the first '.'."""
    return F.substring_index(last_segment(toc_url), ".", 1)


def document_date_text(name: Column | str) -> Column:
    """First 'dddd-dd-dd' in a document name, or NULL when there is none."""
    return F.regexp_substr(_col(name), F.lit(_DATE))


def reporting_month(name: Column | str) -> Column:
    """The document date rewritten as MM-YYYY, with no calendar check."""
    d = document_date_text(name)
    return F.concat(F.substring(d, 6, 2), F.lit("-"), F.substring(d, 1, 4))


def month_number(month: Column | str) -> Column:
    """Sortable year*12+month of an MM-YYYY text; NULL unless the month is 01..12."""
    m = _col(month)
    mm = F.substring(m, 1, 2).try_cast("int")
    yyyy = F.substring(m, 4, 4).try_cast("int")
    return F.when(mm.between(1, 12), yyyy * 12 + mm - 1)


def month_text(number: Column | str) -> Column:
    """Inverse of month_number: year*12+month back to MM-YYYY."""
    n = _col(number)
    return F.concat(
        F.lpad((n % 12 + 1).cast("string"), 2, "0"),
        F.lit("-"),
        F.floor(n / 12).cast("string"),
    )


def _tokens(name: Column | str) -> Column:
    return F.split(_col(name), "_", -1)


def state1(name: Column | str) -> Column:
    """First '_'-token of a file name (the whole name without '_')."""
    return F.get(_tokens(name), 0)


def state2(name: Column | str) -> Column:
    """Third '_'-token of a file name; NULL when the name has fewer than two '_'.

    `get` returns NULL out of range in both ANSI and legacy mode, where
    `getItem` would throw under ANSI.
    """
    return F.get(_tokens(name), 2)


def host(url: Column | str) -> Column:
    """Text after the first '://' up to the next '/', '?' or the end; NULL without '://'."""
    u = _col(url)
    at = F.locate("://", u)
    return F.when(at > 0, F.regexp_extract(F.substr(u, at + 3), r"^([^/?]*)", 1))


def path_name(url: Column | str) -> Column:
    """Last '/'-segment of the part of a URL before its first '?'."""
    return last_segment(F.substring_index(_col(url), "?", 1))


def file_id(insurer: Column | str, month: Column | str, url: Column | str) -> Column:
    """Stable identifier of a file within its scope.

    SHA-256 over a length-prefixed encoding of the three values, where NULL has
    its own marker. It depends only on the values, so batch and streaming runs,
    any partitioning and any cluster give the same id.
    """

    def part(c: Column) -> Column:
        return F.when(c.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), c)
        )

    return F.sha2(
        F.concat(part(_col(insurer)), part(_col(month)), part(_col(url))), 256
    )
