import random
from collections import Counter
from itertools import product

import pytest
import tiktoken

from foliospark.llm import bpe
from foliospark.llm.pretokens import WORD_PATTERN
from tests.expected import get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"ab1,. \n\t\r!é語😀  　\u0085\x1c€\0",
    "  ",
    "'s",
    "'LL",
    " the",
    "<|endoftext|>",
]


def assert_encodes_like_tiktoken(spark, rows, ranks, **options):
    reference = tiktoken.Encoding(
        "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(
        documents(spark, rows, clashing="token_ids words word"), ranks, **options
    )
    actual = (
        encoded_df.select("*", bpe.decode("token_ids", ranks))
        .toArrow()
        .to_pydict()
        .values()
    )
    assert Counter(
        (i, tuple(ids), decoded) for i, ids, decoded in zip(*actual)
    ) == Counter(
        (i, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for i, text in rows
    )


def test_edge_case_random_and_long_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)
    ]
    long_word = generate_prose(2, 3_000).replace(" ", "").replace(".", "")
    texts += [
        generate_prose(1, 8_000) * 50,
        long_word,
        "a" * 254,
        "a" * 255,
        "a" * 256,
        " " * 20_000 + "x",
    ]
    assert_encodes_like_tiktoken(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts)], bpe.load_ranks()
    )


@pytest.mark.parametrize("shared_words", [0, 20])
def test_ties_merge_leftmost_first_and_merges_can_enable_lower_ranks(
    spark, shared_words
):
    merges = [b"abc", b"aa", b"bc", b"ab", b"aaa", b"caab", b"ca", b"bbb"]
    rng = random.Random(6)
    texts = ["".join(rng.choices("abc", k=size)) for size in [*range(12), 300] * 30]
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    assert_encodes_like_tiktoken(
        spark, list(enumerate(texts)), ranks, shared_words=shared_words
    )


def test_random_ranks_with_ambiguous_splits_match_tiktoken(spark):
    rng = random.Random(7)
    merges = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(rng.sample(merges, 100))
    }
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(2_000)]
    assert_encodes_like_tiktoken(spark, list(enumerate(texts)), ranks)


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = table(
        spark, [(0, None), (1, [255, None, -1, 999, 97])], "no int, ids array<int>"
    )
    decoded_df = ids_df.orderBy("no").select(bpe.decode("ids", BYTE_RANKS))
    assert [row[0] for row in decoded_df.collect()] == [None, b"\xffa"]


def test_encode_handles_empty_input_and_does_not_shuffle(spark):
    encoded_df = bpe.encode(documents(spark, []), BYTE_RANKS)
    assert "Exchange" not in get_query_plan(
        encoded_df
    ) and "from_json" not in get_query_plan(encoded_df)
    assert encoded_df.count() == 0


def test_vocabulary_is_parsed_once_and_omitted_from_explain_output(spark, configure):
    ranks = BYTE_RANKS | {bytes(divmod(i, 256)): 256 + i for i in range(5_000)}
    encoded_df = bpe.encode(documents(spark, []), ranks)
    decoded_df = encoded_df.select(bpe.decode("token_ids", ranks).alias("bytes"))
    assert len(get_query_plan(decoded_df)) < 20_000
    configure("spark.sql.debug.maxToStringFields", 1_000)
    full_plan = get_query_plan(decoded_df.select("bytes"))
    assert len(full_plan) > 100_000 and "from_json" not in full_plan


def test_ranks_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(documents(spark, []), {b"a": 0})
