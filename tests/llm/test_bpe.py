"""Test BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from changefold.llm.batches import Texts
from changefold.llm.bpe import (
    decode_documents,
    encode_documents,
    encode_texts,
    round_trip,
)
from changefold.llm.tokenizer_files import load_tokenizer
from changefold.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents_df, make_random_text

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's 12:30, they'LL say... aaaaaaa   bbb\r\n",
    "a<|endoftext|><|startoftext|> b <|ENDOFTEXT|>",
    "<|endoftext|>",
    "ΟΔΟΣ İstanbul é ﬁ 漢字 \U0001f600 \x00\x1c\x85\xa0",
    "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000)) + "!" * 999,
    make_random_text("long", 30_000),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return load_tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def assert_same_ids(pair, texts):
    ids, offsets = encode_texts(pair[0], pa.array(texts, pa.binary()))
    expected = [
        encoding.ids
        for encoding in pair[1].encode_batch(texts, add_special_tokens=False)
    ]
    for text, actual_ids, expected_ids in zip(
        texts, np.split(ids, offsets[1:-1]), expected, strict=True
    ):
        assert actual_ids.tolist() == expected_ids, text


def test_fast_path_characters_match_reference(pair):
    characters = map(chr, (*range(0x400), *range(0x2000, 0x2100)))
    assert_same_ids(pair, [f"{c}a{c}{c}1 {c} .{c}'{c}" for c in characters])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text() | st.text("abeilnost' .1É\n", max_size=120), min_size=1, max_size=8
    )
)
def test_arbitrary_text_encoding_matches_reference(pair, texts):
    assert_same_ids(pair, texts)


def test_document_round_trip_matches_reference(spark, pair):
    tokenizer, reference = pair
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2, EDGE_CASE_TEXTS[2]),
        (None, "no id"),
        (99, None),
    ]
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), reference.decode(ids, False))
        for doc_id, ids in encoded
    ]
    docs = make_documents_df(spark, rows, clashing=("token_ids", "n_tokens"))
    assert_rows(round_trip(docs, tokenizer), expected)
    assert_rows(
        decode_documents(encode_documents(docs, tokenizer), tokenizer),
        [row[::3] for row in expected],
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_decoding_invalid_ids_matches_reference(spark, pair):
    tokenizer, reference = pair
    encoded_df = create_local_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 160, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert_rows(
        decode_documents(encoded_df, tokenizer),
        [(1, ""), (2, reference.decode([64, 10**6, 160, 65]))],
    )


def test_splits_words_only_at_boundaries_no_token_spans(pair):
    assert pair[0].merges.cuts(Texts.of(pa.array([b"the\x01the", b"an"]))).tolist() == [
        0,
        3,
        4,
        7,
        9,
    ]


def test_rejects_tokenizer_with_unsupported_decoder(pair, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(pair[1].to_str()) | {"decoder": {"type": "Fuse"}})
    )
    with pytest.raises(ValueError, match="decoder"):
        load_tokenizer(tmp_path / "other.json")
