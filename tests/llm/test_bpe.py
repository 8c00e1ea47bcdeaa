import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.rows import ODD_TEXTS, documents, odd_documents

from tidemark.llm.bpe import SPLIT_PATTERN, Transducer, encode_documents, read_ranks, token_digests

FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def rank_file():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))


@pytest.fixture(scope="module", params=FILES)
def coders(request):
    lines = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param)).splitlines()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return known, [Transducer(ranks), Transducer(ranks, kept=20, kept_pieces=20)]


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet="thean'ing s.\n=-", max_size=60)))
def test_ids_equal_the_known_encoder(coders, text):
    known, own = coders
    assert all(list(coder.encode(text)) == known.encode_ordinary(text) for coder in own)


def test_odd_texts_and_full_tables(coders):
    known, own = coders
    for text in [t for t in ODD_TEXTS if t] + ["ab" * 2000, "=" * 777]:
        assert all(list(coder.encode(text)) == known.encode_ordinary(text) for coder in own)


def test_stream_holds_back_unfinished_characters(coders):
    coder = coders[1][0]
    ids = [coder.ranks[bytes([b])] for b in "a\U0001f600é".encode()]
    parts = list(coder.decode_stream([i] for i in ids))
    assert parts == ["a", "", "", "", "\U0001f600", "", "é", ""]


def test_documents_round_trip(spark, rank_file):
    docs = odd_documents(spark)
    rows = token_digests(docs, rank_file).collect()
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}
    assert len(rows) == 14 and all(r.decoded_sha256 == texts[r.doc_id] for r in rows)
    ids = {r.doc_id: r.ids for r in encode_documents(docs, rank_file).collect()}
    assert all(len(ids[r.doc_id]) == r.n_tokens for r in rows) and ids[0] == []
    assert encode_documents(documents(spark, []), rank_file).collect() == []
