import base64
import hashlib
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import byte_bpe, queries
from lakeferry.llm.chunk_encoder import ChunkEncoder, vocabulary_file
from lakeferry.llm.packing import assemble_sequences, pack_documents
from lakeferry.runtime import create_local_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows

EDGE_CASE_STRINGS = [
    *" \n\t.,'s1aZé́İΣςǅ 　\x85\x1c日😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)


@cache
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(queries.PACKING_VOCABULARY))


@cache
def byte_tokenizer() -> Tokenizer:
    return byte_bpe.tokenizer_from_ranks(
        Path(vocabulary_file(queries.RANK_FILE)).read_bytes()
    )


@cache
def second_library() -> tiktoken.Encoding:
    lines = Path(vocabulary_file(queries.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@cache
def forgetful(tokenizer: Tokenizer) -> ChunkEncoder:
    return ChunkEncoder(tokenizer, cache_bytes=2000)


def word_ids(text: str | None) -> list[int]:
    return word_tokenizer().encode(text or "", add_special_tokens=False).ids


@given(TEXTS)
@settings(max_examples=400, deadline=None)
def test_chunked_encoding_matches_full_text_encoding(texts):
    assert forgetful(word_tokenizer()).encode(pa.array(texts)).to_pylist() == list(
        map(word_ids, texts)
    )
    expected = list(map(second_library().encode_ordinary, texts))
    assert forgetful(byte_tokenizer()).encode(pa.array(texts)).to_pylist() == expected


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, tmp_path):
    def build_expected_row(doc_id, text):
        ids = second_library().encode_ordinary(text or "")
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *digests

    result = queries.bpe_round_trip(
        spark, write_documents(tmp_path, make_edge_case_rows())
    )
    assert collect_multiset(result.drop("offsets_hash")) == Counter(
        build_expected_row(*row) for row in make_edge_case_rows()
    )


def test_offsets_match_huggingface_tokenizer(spark):
    texts = ["", "Zoë 🧬 owns\n 𝔘𝔫𝔦 ", None, "plain words"]
    encoded = byte_bpe.encode(
        documents(spark, enumerate(texts)).coalesce(1),
        vocabulary_file(queries.RANK_FILE),
    )
    for row in encoded.collect():
        assert (
            list(zip(row.starts, row.ends, strict=True))
            == byte_tokenizer().encode(texts[row.doc_id] or "").offsets
        )


def test_round_trip_matches_encode_then_decode(spark):
    texts = ["", "Zoë 🧬 owns\n 𝔘𝔫𝔦 ", None, generate_text(1, 200)]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    rank_file = vocabulary_file(queries.RANK_FILE)
    encoded = byte_bpe.encode(docs, rank_file)
    assert_same_rows(
        byte_bpe.round_trip(docs, rank_file),
        encoded.join(byte_bpe.decode(encoded, rank_file), "doc_id"),
    )


def test_decode_reassembles_multibyte_characters_and_replaces_invalid_input(spark):
    ids = second_library().encode_ordinary("a🧬")
    cases = [
        (ids, "a🧬"),
        (ids[:-1], "a�"),
        ([10**6, -1, None], "�" * 3),
        (None, ""),
        ([], ""),
    ]
    encoded = create_local_dataframe(
        spark,
        [(n, case[0]) for n, case in enumerate(cases)],
        "doc_id long, ids array<int>",
    )
    decoded = byte_bpe.decode(
        encoded.coalesce(2), vocabulary_file(queries.RANK_FILE)
    ).orderBy("doc_id")
    assert len(ids) > 2
    assert [row.text for row in decoded.collect()] == [text for _, text in cases]


def test_packed_pieces_cover_every_token_once_without_gaps(spark, tmp_path):
    rows = [(n, generate_text(n, 37 * n)) for n in range(30)] + make_edge_case_rows()
    pieces = (
        queries.packed_pieces(spark, write_documents(tmp_path, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )

    tokenized_docs = [
        (doc_id, np.array([*word_ids(text), 1], "<u4")) for doc_id, text in rows
    ]
    tokens_by_doc = {(doc_id, len(tokens)): tokens for doc_id, tokens in tokenized_docs}
    global_offsets = list(accumulate((piece.length for piece in pieces), initial=0))
    assert [
        2048 * piece.sequence_id + piece.offset for piece in pieces
    ] == global_offsets[:-1]
    assert global_offsets[-1] == sum(len(tokens) for _, tokens in tokenized_docs)
    first_piece_counts = Counter(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    )
    assert first_piece_counts == Counter(
        (doc_id, len(tokens)) for doc_id, tokens in tokenized_docs
    )
    expected_start = 0
    for piece in pieces:
        assert piece.start == expected_start
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id, piece.doc_tokens][piece.start :][: piece.length]
        )
        expected_start = (piece.start + piece.length) % piece.doc_tokens


def test_packing_preserves_token_order_and_pads_only_last_sequence(spark):
    rows = [(n, generate_text(n, 9)) for n in range(6)]
    pieces = pack_documents(
        documents(spark, rows),
        vocabulary_file(queries.PACKING_VOCABULARY),
        1,
        sequence_tokens=16,
    )
    sequences = (
        assemble_sequences(pieces, pad_id=7, sequence_tokens=16)
        .orderBy("sequence_id")
        .collect()
    )
    expected_ids = [token for _, text in rows for token in (*word_ids(text), 1)]
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == expected_ids + [7] * (-len(expected_ids) % 16)
    assert all(
        sum(piece.length for piece in row.boundaries) == row.n_tokens
        for row in sequences
    )
