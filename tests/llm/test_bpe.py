import hashlib
import os
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from kassa.llm import bpe
from tests.llm.rows import ODD, docs, odd


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), encoding="ascii") as lines:
        return bpe.parse_ranks(lines)


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks, most_pieces=50)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text("abehinorst .,'\n$=-019", max_size=80)))
def test_encodes_like_the_merge_rules(encoder, reference, text):
    assert array("I", encoder.encode(text)).tolist() == reference.encode_ordinary(text)


def test_long_pieces_are_emitted_in_parts(encoder, reference):
    for piece in ("ab" * 20_000, "=" * 9_999, " " * 5_001, "thequickbrown" * 900):
        assert array("I", encoder.encode(piece)).tolist() == reference.encode_ordinary(piece)


@pytest.mark.parametrize("piece", ["ab" * 20_000, "=" * 9_999, " " * 20_000, "thequickbrown" * 900, "aaab" * 10_000, "\u6587\u5b57" * 5_000])
def test_little_of_a_long_piece_is_held_back(ranks, piece):
    transducer, piece = bpe.Transducer(ranks), piece.encode()
    emitted = 0
    for number, part in enumerate(transducer.parts(piece), 1):
        emitted += sum(map(transducer.length.__getitem__, part))
        assert min(number * transducer.LOOK_AHEAD, len(piece)) - emitted <= transducer.LOOK_AHEAD + 4 * max(transducer.length.values())
    assert emitted == len(piece)


def test_decoder_carries_cut_characters(ranks, encoder):
    text = "naïve 🙂🙂 文字 " * 50
    assert "".join(bpe.Decoder(ranks).chunks(encoder.encode(text), tokens=1)) == text


def test_forgotten_pairs_are_worked_out_again(ranks, reference):
    small = bpe.Transducer(ranks, most_pairs=5, most_moves=5)
    for word in ("thereof", "hereafter", "another", "thereof"):
        assert small.encode(word.encode()) == reference.encode_ordinary(word)


def test_documents(spark, reference):
    shared = bpe.read_ranks(spark)
    found = {r["doc_id"]: r for r in bpe.round_trip(odd(spark), shared).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD, 1):
        ids = reference.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    back = bpe.decode(bpe.encode(odd(spark), shared), shared)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(ODD, 1)}
    assert bpe.round_trip(docs(spark, []), shared).count() == 0


def test_the_corpus_pipeline_decodes_what_it_encodes(spark):
    rows = corpus_pipeline.STAGES[-1][1](spark, odd(spark), "").collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD, 1)}
    assert all(r["ids"] for r in rows if ODD[r["doc_id"] - 1])
