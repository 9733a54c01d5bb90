"""Matching and composing text with built-in expressions."""

from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# The ampersand comes first, so that the other replacements aren't escaped again.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

ACRONYMS = {
    "id": "ID",
    "amc": "AMC",
    "aum": "AUM",
    "nav": "NAV",
    "sip": "SIP",
    "sips": "SIPs",
}


def strip_whitespace(text: Column | str) -> Column:
    """The text without outer ASCII white space; `trim` alone removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """The digits that the first match captures; null without a match or beyond 64 bits."""
    return F.regexp_extract(text, pattern, group).try_cast("bigint")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """The value of the first (condition, value) case whose condition holds."""
    chain = None
    for condition, value in cases:
        chain = (
            F.when(condition, value) if chain is None else chain.when(condition, value)
        )
    return F.lit(default) if chain is None else chain.otherwise(default)


def map_lookup(
    key: str, values: Mapping[str, object], default: object = None
) -> Column:
    """The literal or column that `values` holds under the row's value of `key`."""
    return case_when(
        ((F.col(key) == name, value) for name, value in values.items()), default
    )


def format_template(template: str, **values: Column) -> Column:
    """A `str.format` template as a column; a field without a given value names a column.

    A null value prints as None instead of making the whole text null.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(
                to_display_string(values[field] if field in values else F.col(field))
            )
    return F.concat(*parts)


def to_display_string(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("None"))


def concat_ordered(
    position: Column | str, text: Column | str, separator: str
) -> Column:
    """An aggregate that joins a group's texts by ascending position; for bounded groups only."""
    entry = F.named_struct(F.lit("position"), position, F.lit("text"), text)
    return F.array_join(F.sort_array(F.collect_list(entry))["text"], separator)


def escape_html(text: Column) -> Column:
    for sign, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(sign), F.lit(entity))
    return text


def format_column_label(column: str) -> str:
    """A column name as a heading: "total_aum" becomes "Total AUM"."""
    return " ".join(ACRONYMS.get(word, word.capitalize()) for word in column.split("_"))
