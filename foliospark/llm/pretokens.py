"""Pre-tokenization of a batch of texts into the distinct words that BPE merges operate on."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from foliospark.llm import arrays

Ranks = Mapping[bytes, int]

# The GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PLAIN_WORD_PATTERN = r"\A ?\p{L}+\z"
# Possible lead bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEAD_BYTES = b"\x09\x0a\x0b\x0c\x0d\x20\xc2\xe1\xe2\xe3"

MAX_FOLDED_BYTES = 255
PHRASES_PER_BATCH = 2**15


def split(texts: pa.Array, ranks: Ranks) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct pre-tokens and, for each text, a list of indices into them."""
    phrases_by_text = [_split_phrases(chunk) for chunk in arrays.slice_texts(texts)]
    phrases = _dictionary_encode([chunk.values for chunk in phrases_by_text])
    is_plain = pc.and_(
        pc.match_substring_regex(
            phrases.dictionary.view(pa.string()), PLAIN_WORD_PATTERN
        ),
        pc.less_equal(pc.binary_length(phrases.dictionary), MAX_FOLDED_BYTES),
    )
    plain_words, complex_phrases = (
        phrases.dictionary.filter(mask) for mask in (is_plain, pc.invert(is_plain))
    )
    words_by_phrase = [
        arrays.to_list_array(plain_words, np.ones(len(plain_words), np.int64))
    ] + [
        _pretokenize_phrases(complex_phrases[start : start + PHRASES_PER_BATCH], ranks)
        for start in range(0, len(complex_phrases), PHRASES_PER_BATCH)
    ]
    words = _dictionary_encode([chunk.values for chunk in words_by_phrase])

    inverse_order = np.argsort(
        np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
    )
    word_ids = (
        arrays.to_list_array(words.indices, _list_lengths(words_by_phrase))
        .take(inverse_order)
        .take(phrases.indices)
    )
    text_offsets = word_ids.offsets.take(
        arrays.sizes_to_offsets(_list_lengths(phrases_by_text))
    )
    return words.dictionary, pa.ListArray.from_arrays(text_offsets, word_ids.values)


def _split_phrases(texts: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed match boundaries so the regex only runs on distinct phrases.

    Splits occur at a space before non-whitespace and at a comma or period after a lowercase letter.
    """
    data, offsets = arrays.raw_bytes(texts)
    candidates = np.flatnonzero(
        (data == ord(" ")) | (data == ord(",")) | (data == ord("."))
    )
    prev_bytes, next_bytes = (
        data.take(candidates + shift, mode="clip") for shift in (-1, 1)
    )
    is_non_whitespace = ~np.isin(np.arange(256), list(WHITE_SPACE_LEAD_BYTES))
    follows_lowercase = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    split_points = candidates[
        follows_lowercase
        | (data.take(candidates) == ord(" ")) & is_non_whitespace.take(next_bytes)
    ]

    insert_indices = np.searchsorted(split_points, offsets)
    phrase_offsets = np.insert(split_points.astype(np.int32), insert_indices, offsets)
    buffers = [None, pa.py_buffer(phrase_offsets), pa.py_buffer(data)]
    phrases = pa.Array.from_buffers(pa.binary(), len(phrase_offsets) - 1, buffers)
    return arrays.to_list_array(phrases, np.diff(insert_indices) + 1)


def _pretokenize_phrases(phrases: pa.Array, ranks: Ranks) -> pa.ListArray:
    find_all = regex.compile(WORD_PATTERN).findall

    def pretokenize(phrase: bytes) -> list:
        matches = find_all(phrase.decode(errors="replace"))
        if len(phrase) <= MAX_FOLDED_BYTES:
            return matches
        return [
            part
            for word in matches
            for part in _split_oversized_word(word.encode(), ranks)
        ]

    word_lists = [
        pretokenize(phrase) for phrase in phrases.to_numpy(zero_copy_only=False)
    ]
    return pa.array(word_lists, pa.list_(pa.binary()))


def _split_oversized_word(word: bytes, ranks: Ranks) -> list[bytes]:
    """Return the word unchanged, or its final BPE tokens if it is too long for fold-based merging.

    The fold copies all parts on every merge, which would take hours for a 1 MB word. This function
    applies the same merges using a min-heap.
    """
    if len(word) <= MAX_FOLDED_BYTES or word in ranks:
        return [word]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap = []

    def push_merge_candidate(boundary: int) -> None:
        start = start_by_end.get(boundary)
        end = end_by_start.get(boundary)
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(merge_heap, (ranks[word[start:end]], start, boundary, end))

    for boundary in end_by_start:
        push_merge_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_merge_candidate(start)
            push_merge_candidate(end)
    return [word[start:end] for start, end in end_by_start.items()]


def _dictionary_encode(chunks: list[pa.Array]) -> pa.DictionaryArray:
    return pa.chunked_array(chunks).dictionary_encode().combine_chunks()


def _list_lengths(chunks: list[pa.ListArray]) -> np.ndarray:
    return np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks])
