"""Test that free-text regexes match their reference patterns and stay fast on adversarial input.

All input strings are synthetic test data.
"""

import random
import re
import time

from pyspark.sql import functions as F

from foliospark.assistant import vocabulary
from tests.expected import values
from tests.samples import make_df, questions

REFERENCE_AFTER_FOR = r"for\s+(.+?)\s*[.?!]*\Z"
REFERENCE_COMPARISON = (
    r"compare\s+(amc|advisor|scheme)s?\s+(.+?)\s+(?:and|vs)\s+(.+?)[\s.?!]*\Z"
)
FILLER_TOKENS = [" ", " ", "  ", "\n", "\r", "\t", ".", "?", "x", "😀"]


def random_texts(prefix: str, *words: str) -> set[str]:
    rng = random.Random(1)
    tokens = [*words, *FILLER_TOKENS]
    return {
        prefix + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(30_000)
    }


def groups(pattern: str, text: str) -> tuple[str, ...]:
    compiled = re.compile(pattern, re.ASCII | re.IGNORECASE)
    return (
        match.groups() if (match := compiled.search(text)) else ("",) * compiled.groups
    )


def extract_comparison_groups() -> list:
    return [
        F.regexp_extract("text", vocabulary.COMPARISON_PATTERN, group)
        for group in (1, 2, 3)
    ]


def test_comparison_pattern_matches_reference_regex(spark):
    texts = random_texts(
        "compare amc", "and", " and ", " VS", "and\n", "Compare\nschemes "
    )
    df = make_df(spark, "text string", list(zip(texts))).select(
        "text", *extract_comparison_groups()
    )
    assert set(values(df)) == {
        (text, *groups(REFERENCE_COMPARISON, text)) for text in texts
    }
