import base64
import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import spelling
from cohortlens.llm.alignment import AlignedCorpus
from cohortlens.llm.galloping import Alignment, galloping_search, search_sorted
from cohortlens.llm.jobs import token_alignment, resolve_tokenizer_path
from cohortlens.llm.spelling import ValidatingEncoder, CachingEncoder, WordBatch
from cohortlens.llm.token_counts import TokenizerFile
from tests.checks import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)

TOKENIZER_NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@cache
def _files():
    return [
        TokenizerFile.read(resolve_tokenizer_path(name)) for name in TOKENIZER_NAMES
    ]


@cache
def _spellers():
    return [ValidatingEncoder(file) for file in _files()]


@cache
def _load_reference_tokenizers():
    tokenizer_a = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(TOKENIZER_NAMES[0])
    )
    tokenizer_a.encode_special_tokens = True
    ranks = map(
        bytes.split,
        Path(resolve_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines(),
    )
    a_bytes = {int(rank): base64.b64decode(token) for token, rank in ranks}
    return (
        tokenizer_a,
        a_bytes,
        sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(TOKENIZER_NAMES[1])
        ),
    )


def _tokenize_whole_text(text):
    """Return each reference tokenizer's (token ID, bytes) pairs, or an empty list if they do not round-trip."""
    tokenizer_a, a_bytes, tokenizer_b = _load_reference_tokenizers()

    def get_b_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    encodings = (
        [
            (token_id, a_bytes[token_id])
            for token_id in tokenizer_a.encode(" " + text, add_special_tokens=False).ids
        ],
        [(token_id, get_b_bytes(token_id)) for token_id in tokenizer_b.encode(text)],
    )
    return [
        (
            tokens
            if text
            and b"".join(token_bytes for _, token_bytes in tokens)
            == f" {text}".encode()
            else []
        )
        for tokens in encodings
    ]


def _reference_alignment(a_sizes, b_sizes):
    """Align two tokenizations by mapping each byte to the index of the token that contains it."""
    byte_to_token = [
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    ]
    links = list(dict.fromkeys(zip(*byte_to_token, strict=True)))
    shared_boundaries = sorted(set(accumulate(a_sizes)) & set(accumulate(b_sizes)))
    cuts = [
        [token_indices[end - 1] + 1 for end in shared_boundaries]
        for token_indices in byte_to_token
    ]
    return dict(
        zip(
            Alignment._fields,
            [*cuts, [a for a, _ in links], [b for _, b in links]],
            strict=True,
        )
    )


def _reference_corpus_alignment(ids, texts):
    rows, pairs_by_doc = [], []
    for doc_id, text in zip(ids, texts, strict=True):
        encodings = _tokenize_whole_text(text or "")
        encodings = encodings if all(encodings) else [[], []]
        a_ids, b_ids = ([token_id for token_id, _ in tokens] for tokens in encodings)
        row = _reference_alignment(
            *([len(token_bytes) for _, token_bytes in tokens] for tokens in encodings)
        )
        serialized_groups = (
            [
                ",".join(map(str, token_ids[start:end]))
                for start, end in pairwise([0, *row[cuts_column]])
            ]
            for token_ids, cuts_column in ((a_ids, "a_cuts"), (b_ids, "b_cuts"))
        )
        groups = ";".join(map("|".join, zip(*serialized_groups, strict=True)))
        rows.append(
            {"doc_id": doc_id, "a_ids": a_ids, "b_ids": b_ids, **row, "groups": groups}
        )
        pairs_by_doc.append(
            [
                (a_ids[i], b_ids[j])
                for i, j in zip(row["a_links"], row["b_links"], strict=True)
            ]
        )
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in doc_pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for row, doc_pairs in zip(rows, pairs_by_doc, strict=True):
        row["n_best"] = sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs)
        row["count_sum"] = sum(counts[pair] for pair in doc_pairs)
    return rows, [
        {"a_id": a, "b_id": b, "count": n, "is_best": n == max_counts[b]}
        for (a, b), n in counts.items()
    ]


@given(
    st.integers(0, 10**6),
    st.integers(0, 3000),
    st.floats(0.001, 1),
    st.floats(0.001, 1),
)
def test_galloping_alignment_matches_bytewise_reference(
    seed, n_bytes, a_density, b_density
):
    rng = np.random.default_rng(seed)
    a_ends, b_ends = (
        np.flatnonzero(
            (rng.random(n_bytes) < density) | (np.arange(n_bytes) == n_bytes - 1)
        )
        + 1
        for density in (a_density, b_density)
    )
    assert list(search_sorted(b_ends, a_ends)) == list(np.searchsorted(b_ends, a_ends))
    actual = {
        name: list(values)
        for name, values in Alignment.of(a_ends, b_ends)._asdict().items()
    }
    assert actual == _reference_alignment(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )


@pytest.mark.parametrize("distance", [0, 1, 5, 1000, 500_000])
def test_galloping_search_probe_count_is_logarithmic_in_distance(distance):
    class ProbeRecorder(list):
        def __getitem__(self, indices):
            self.extend(indices)
            return indices

        def __len__(self):
            return 10**9

    probes = ProbeRecorder()
    assert galloping_search(probes, np.array([70 + distance]), np.array([70])) == [
        70 + distance
    ]
    assert list.__len__(probes) <= 2 * distance.bit_length() + 1


_FRAGMENTS = [*" \t\n\r\x1c\x85\xa0\u2003\u2028\u3000\u2581a1.é中😀\x00"]
_FRAGMENTS += ["  ", " the", "'s", "<s>", "<|endoftext|>", "да"]


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_encoding_distinct_words_matches_encoding_whole_texts(texts):
    words = WordBatch.of([text.encode() for text in texts])
    expected = [_tokenize_whole_text(text) for text in texts]
    for side, encoder in enumerate(_spellers()):
        ids, counts = encoder.encode(words)
        assert encoder.respects_words
        assert list(counts) == [len(encodings[side]) for encodings in expected]
        assert list(ids) == [
            token_id for encodings in expected for token_id, _ in encodings[side]
        ]


@pytest.mark.parametrize("max_bytes", [0, 3000, 10**9])
def test_word_caching_and_eviction_do_not_change_tokens(monkeypatch, max_bytes):
    monkeypatch.setattr(spelling, "MAX_REMEMBERED_BYTES", max_bytes)
    encoder = CachingEncoder(*_files())
    rng = random.Random(0)
    for n_texts in [0, 3, 1, 0, *[4] * 40]:
        texts = [
            "".join(rng.choices([*_FRAGMENTS, *[" a", " b"] * 9], k=rng.randrange(20)))
            for _ in range(n_texts)
        ]
        for side, (ids, counts) in enumerate(
            encoder.encode([text.encode() for text in texts])
        ):
            expected = [
                [token_id for token_id, _ in _tokenize_whole_text(text)[side]]
                for text in texts
            ]
            assert (list(counts), list(ids)) == (
                list(map(len, expected)),
                sum(expected, []),
            )


def test_invalid_utf8_produces_no_tokens():
    for encoder in _spellers():
        assert list(encoder.encode(WordBatch.of([b"a \xff b", b"a b"])).counts) == [
            0,
            2,
        ]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_edge_case_rows_match_reference(spark, max_broadcast_pairs):
    texts = [
        *EDGE_CASE_TEXTS,
        "a \u2581 b",
        " ",
        *["twice over"] * 2,
        prose(1, 150_000, "south"),
        prose(2, 99, "east"),
    ]
    ids = [None, None, *range(7), 9, 9, 9, 2**62]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "a_ids", "groups", "content", "aligned"
    )
    corpus, (rows, counts) = AlignedCorpus.encode(
        docs, *_files()
    ), _reference_corpus_alignment(ids, texts)
    assert_same_rows(corpus.supported_alignments(max_broadcast_pairs), rows)
    assert_same_rows(corpus.link_counts(), counts)
    assert [bool(row["a_ids"]) for row in rows[:2] + rows[7:9]] == [
        False,
        False,
        False,
        True,
    ]


def test_alignment_is_symmetric_in_tokenizer_order(spark):
    docs, (a, b) = documents(spark, [prose(3, 50)]), _files()
    forward, backward = (
        AlignedCorpus.encode(docs, *files).alignments().first()
        for files in ((a, b), (b, a))
    )
    assert (forward.a_ids, forward.a_cuts, forward.a_links) == (
        backward.b_ids,
        backward.b_cuts,
        backward.b_links,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, texts):
    corpus = AlignedCorpus.encode(documents(spark, texts), *_files())
    assert_same_rows(
        corpus.supported_alignments(),
        _reference_corpus_alignment(range(len(texts)), texts)[0],
    )


def test_token_alignment_job_matches_reference(spark, small_dir):
    texts = read_column_by_id(small_dir)
    expected = [
        {name: row[name] for name in ("doc_id", "n_best", "count_sum")}
        | {
            "n_a": len(row["a_ids"]),
            "n_b": len(row["b_ids"]),
            "n_groups": len(row["b_cuts"]),
        }
        | {"n_links": len(row["b_links"])}
        | {
            "groups_sha256": row["groups"]
            and hashlib.sha256(row["groups"].encode()).hexdigest()
        }
        for row in _reference_corpus_alignment(texts, texts.values())[0]
    ]
    assert_same_rows(token_alignment(spark, small_dir), expected)
