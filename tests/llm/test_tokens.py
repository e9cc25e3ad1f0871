"""Byte-pair streams, the entropy coder and the token archive, against the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsentry.llm import bpe, token_archive
from cardsentry.llm.rans import FrequencyTable, decode_block, encode_block
from cardsentry.llm.tokenizer_text import tokenizer_definition
from tests.llm.frames import documents, odd_rows, prose

DEFINITION = tokenizer_definition()
LIBRARY = Tokenizer.from_str(DEFINITION)
# Characters without an assigned meaning are left out: libraries know different versions of Unicode.
TEXTS = st.one_of(
    st.text(alphabet=st.characters(exclude_categories=("Cs", "Cn")), max_size=60),
    st.text(alphabet="aeéÉİΣσςßJ̌ \t\x1c'’sSdlvt.,!0١中😀́", max_size=60),
    st.lists(st.sampled_from(["the", "ing", "'s", "É", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n"]), max_size=80).map("".join),
)


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def own_ids(text):
    return [i for part in bpe.merges_of(DEFINITION).encode(text) for i in part]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoding_and_names_equal_the_library(text):
    ids = library_ids(text)
    assert own_ids(text) == ids
    assert bpe.Decoder(bpe.merges_of(DEFINITION), names=True).feed(ids, final=True) == LIBRARY.decode(ids, skip_special_tokens=False)
    assert np.frombuffer(token_archive.word_tokenizer(DEFINITION).encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("text", ["a" * 3000, "theing" * 700, "=" * 999, "é" * 500, "thing" * 30 + ". " + "!?" * 90])
def test_long_runs_leave_in_stable_tokens(text):
    assert own_ids(text) == library_ids(text)


def test_long_runs_are_not_held():
    merges, taken = bpe.merges_of(DEFINITION), 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield b"thingou"[taken % 7]

    stream = merges.stream(endless())
    for count in range(1, 2000):
        next(stream)
        assert taken < merges.lookahead * (count + 10)
    assert taken < 2000 * merges.lookahead


def test_decoding_gives_the_text_even_if_characters_are_split():
    merges, text = bpe.merges_of(DEFINITION), "héllo 中文 w😀rld"
    decoder = bpe.Decoder(merges)
    assert "".join(decoder.feed([i]) for i in own_ids(text)) == "héllo 中文 w 😀 rld "


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=3000), st.data())
def test_blocks_decode_whole_and_in_part(values, data):
    ids = np.array(values, np.uint32)
    table = FrequencyTable.from_bytes(FrequencyTable.of(ids).to_bytes())
    block = encode_block(ids, table)
    start = data.draw(st.integers(0, len(ids)))
    assert decode_block(block, table).tolist() == values
    assert decode_block(block, table, start, start + 10).tolist() == values[start : start + 10]


def test_checkpoints_and_checksums():
    ids = np.random.default_rng(1).zipf(1.4, 900_000).astype(np.uint32) % 40_000
    table = FrequencyTable.of(ids)
    block = encode_block(ids, table)
    assert (decode_block(block, table, 700_000, 700_100) == ids[700_000:700_100]).all()
    assert len(block) < 2 * len(ids)
    broken = bytearray(block)
    broken[-5] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(broken), table)


@pytest.mark.parametrize("segment", [1 << 22, 100])
def test_archive_round_trip(spark, scratch_dir, monkeypatch, segment):
    monkeypatch.setattr(token_archive, "SEGMENT", segment)
    rows = [row for row in odd_rows() if row != (9, prose("other", 60))] + [(i, prose(i, i)) for i in range(50, 90)]
    path = f"{scratch_dir}/tokens"
    token_archive.write_archive(documents(spark, rows), path, DEFINITION)
    found = token_archive.read_archive(spark.read.parquet(path), with_ids=True).orderBy("start").collect()
    ids = {doc_id: [*library_ids(text or ""), 2] for doc_id, text in rows if doc_id is not None}
    assert [row.doc_id for row in found] == sorted((doc_id for doc_id, _ in rows), key=lambda i: (i is not None, i or 0))
    start = 0
    for row in found:
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4").tobytes()))
        assert row.doc_id is None or row.ids == ids[row.doc_id]
        start += row.n_tokens


def test_digests_of_odd_texts(spark):
    table = documents(spark, odd_rows())
    found = table.select("text", bpe.round_trip_digests(table.text, DEFINITION).alias("d")).select("text", "d.*").collect()
    for row in found:
        ids = library_ids(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()
