import random
import re
from collections import Counter

import numpy as np
import pytest

from foliospark.llm import suffix_dedup
from foliospark.llm.suffix_dedup import remove_duplicate_substrings
from foliospark.llm.suffixes import RunFormat, multikey_quicksort
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


def brute_force(rows, length):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (row[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
            seen.add(data[offset : offset + length])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results[row] = (
            row[0],
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return Counter(results[row] for row in rows)


def found(df) -> Counter:
    return Counter(
        (doc_id, n_bytes, tuple(map(tuple, spans)), retained)
        for doc_id, n_bytes, spans, retained in df.collect()
    )


@pytest.mark.parametrize(
    "length, bucket_bytes", [(100, 2**24), (100, 2**15), (9, 2**15)]
)
def test_deduplication_matches_brute_force_across_bucket_and_pass_counts(
    spark, monkeypatch, length, bucket_bytes
):
    monkeypatch.setattr(suffix_dedup, "SPLITTERS_PER_PASS", 70)
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 9)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SORT", 1_000)
    rng = random.Random(4)
    source = generate_prose(1, 400)
    common_passage = generate_prose(2, 30)

    def sample_excerpt() -> str:
        offset = rng.randrange(len(source))
        return source[offset : offset + rng.choice([40, 90, 99, 100, 101, 130, 400])]

    texts = [
        f"{sample_excerpt()}{i}{common_passage if i % 3 else ''}{i}{sample_excerpt()}"
        for i in range(200)
    ]
    digits = "".join(rng.choices("0123456789", k=200))
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[50:150]}>",
        digits[:60],
        digits[60:120],
    ]
    texts += [
        "a" * 3_000,
        "\0" * 150,
        "abc" * 200,
        "é" * 51,
        generate_prose(3, 12_000) * 2,
    ]
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, common_passage),
    ]
    docs = documents(spark, rows, clashing="position version start spans kept")
    assert found(
        remove_duplicate_substrings(docs, length, bucket_bytes)
    ) == brute_force(rows, length)


def test_shared_passage_is_removed_from_only_one_of_two_texts_with_same_id(spark):
    shared_passage = "".join(map(str, range(100)))
    result = remove_duplicate_substrings(
        documents(spark, [(1, f"a{shared_passage}"), (1, f"b{shared_passage}")])
    )
    assert sorted(len(row.kept) for row in result.collect()) == [1, 191]


def test_passage_in_every_document_does_not_skew_buckets(spark):
    docs = documents(spark, [(i, generate_prose(1, 20)) for i in range(6_000)])
    run_format = RunFormat(100)
    suffixes = docs.selectExpr("doc_id AS position", "0L AS version", "text")
    ((splitters, _),) = suffix_dedup._iter_sort_passes(
        suffix_dedup._sample_splitters(suffixes, run_format, 100_000), run_format
    )
    runs = np.concatenate(
        [r for batch in suffixes.toArrow().to_batches() for r in run_format.cut(batch)]
    )
    bucket_sizes = (
        np.bincount(np.searchsorted(splitters, run_format.sort_keys(runs)))
        * runs.itemsize
    )
    assert bucket_sizes.max() < 3 * 100_000


def test_buckets_stay_small_when_sample_spans_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(session, [(i, generate_prose(i, 200)) for i in range(400)])
    run_format = RunFormat(100)
    suffixes = docs.selectExpr("doc_id AS position", "0L AS version", "text")
    runs = np.concatenate(
        [r for batch in suffixes.toArrow().to_batches() for r in run_format.cut(batch)]
    )
    keys = suffix_dedup._sample_splitters(suffixes, run_format, runs.nbytes // 12)
    ((splitters, _),) = suffix_dedup._iter_sort_passes(keys, run_format)
    assert (
        np.bincount(np.searchsorted(splitters, run_format.sort_keys(runs))).max()
        < len(runs) / 5
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_multikey_quicksort_matches_builtin_sort():
    rng = np.random.default_rng(1)
    data = rng.choice(np.array([0, 255], np.uint8), 3_000, p=[0.95, 0.05])
    starts = np.arange(2_900)
    groups = rng.integers(3, size=2_900)
    keys = [
        (group, data[start : start + 21].tobytes())
        for start, group in zip(starts, groups)
    ]
    sorted_keys = sorted(keys)
    assert multikey_quicksort(data, starts, 21, groups).tolist() == [
        *map(sorted_keys.index, keys)
    ]
