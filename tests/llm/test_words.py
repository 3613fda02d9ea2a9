from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfindex.llm import decontamination, jaccard, kneser_ney, tokenizing
from shelfindex.llm.arrays import TextBuffer, merge_spans
from shelfindex.llm.tokenizing import Encoder
from shelfindex.llm.words import LETTERS_AND_DIGITS, NON_SPACE, Words, iter_word_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, load_reference_tokenizer, generate_text

FRAGMENTS = [
    *"aAbZ9 \n\t\r.,'-_\0\x1c\x7f\x85\xa0\u2003éÉ×ß東😀",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "abcdefgh",
    "<|endoftext|>",
]
texts_strategy = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-space", "letters-and-digits"],
)
@given(texts_strategy)
@settings(deadline=None)
def test_words_match_regex_and_map_one_to_one_to_hashes(alphabet, pattern, texts):
    words = Words.of(
        TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:]), alphabet
    )
    expected = [
        re.findall(pattern, (text or "").encode().lower().decode()) for text in texts
    ]
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    assert words.counts.tolist() == [
        len(matches) for matches in expected
    ] and tokens == sum(expected, [])
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
@settings(deadline=None)
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = [
        position
        for start, end in zip(merged_starts, merged_ends)
        for position in range(start, end)
    ]
    assert covered == sorted(
        {start + offset for start, length in spans for offset in range(length)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(file_name):
    tokenizer = load_reference_tokenizer(file_name)
    encoder = Encoder(tokenizer.to_str())

    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    all_latin_chars_text = " ".join(
        f"a{chr(code_point)}b{chr(code_point)}." for code_point in range(0x250)
    )
    assert_token_ids_match(
        [*EDGE_CASE_TEXTS, generate_text(1, 3000), all_latin_chars_text, "x" * 20_000]
    )
    settings(deadline=None, max_examples=400)(
        given(texts_strategy)(assert_token_ids_match)
    )()


def test_chunked_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 23)
    monkeypatch.setattr(tokenizing, "_LOOK_AHEAD_BYTES", 9)
    tokenizer = load_reference_tokenizer()
    text = "".join(np.random.default_rng(0).choice(FRAGMENTS, 5000)) + generate_text(
        1, 500
    )
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    st.integers(0, 4),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_chunks_overlap_on_word_boundaries(text, overlap, limit):
    text_buffer = TextBuffer.of(pa.array([text]))
    starts = []
    hashes = []
    for words, byte_offset, word_offset, n_overlapping in iter_word_chunks(
        text_buffer, NON_SPACE, overlap, limit
    ):
        assert (
            n_overlapping == (overlap if starts else 0)
            and words.hashes[:n_overlapping].tolist() == hashes[word_offset:]
        )
        starts += (byte_offset + words.starts[n_overlapping:]).tolist()
        hashes += words.hashes[n_overlapping:].tolist()
    expected = Words.of(text_buffer, NON_SPACE)
    assert (starts, hashes) == (expected.starts.tolist(), expected.hashes.tolist())


@pytest.mark.parametrize(
    "work",
    [
        lambda batch: sum(
            len(word) for *_, word in kneser_ney._iter_trigrams(batch["text"])
        ),
        lambda batch: jaccard._count_shingles(5, batch),
        lambda batch: decontamination._WindowIndex.of([("a", b"red fox")], 10).hits(
            TextBuffer.of(batch["text"])
        ),
    ],
    ids=["toxicity", "near-duplicates", "decontamination"],
)
def test_peak_memory_for_large_text_is_bounded_by_chunk_size(work):
    def measure_peak_bytes(megabytes: int) -> int:
        batch = pa.record_batch(
            {
                "text": pa.array(
                    [f"{generate_text(1, 10_000)} " * 10 * megabytes], pa.large_string()
                )
            }
        )
        tracemalloc.start()
        work(batch)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(20) < 2.5 * measure_peak_bytes(1)
