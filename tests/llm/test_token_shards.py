"""Tests for the Feistel permutation, tokenization and the round trip through shard files."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256, shake_128

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from rolemirror.llm import queries
from rolemirror.llm.feistel import FeistelPermutation
from rolemirror.llm.shard_files import read_manifest, read_sequences
from rolemirror.llm.token_shards import ShardLayout, write_token_shards
from rolemirror.llm.tokenizer import Tokenizer, batch_encoder
from rolemirror.runtime.session import session_settings
from tests.llm.corpora import make_documents, generate_text, read_sample_rows

LAYOUT = ShardLayout(sequence_length=64, sequences_per_shard=100)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture
def rows(rng):
    texts = [None, "", "<|endoftext|> 😀\0", " " * 30_000, generate_text(rng, 10_000)]
    texts += [generate_text(rng, rng.randint(1, 80)) for _ in range(100)]
    return [*enumerate(texts), (7, texts[7]), (None, "no id")]


def shard_bytes(folder) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("shard-*.bin"))]


def feistel_permute(index: int, size: int, key: str) -> int:
    """Permute one index with a cycle-walking Feistel network, using native Python integers."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = shake_128(key.encode()).digest(64)
    while True:
        left, right = divmod(index, 1 << half_bits)
        for start in range(0, len(round_keys), 8):
            mixed = (
                right + int.from_bytes(round_keys[start : start + 8], "little")
            ) % 2**64
            for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                mixed = (mixed ^ mixed >> 30) * multiplier % 2**64
            left, right = right, left ^ mixed >> 64 - half_bits
        if (index := left << half_bits | right) < size:
            return index


def expected_bytes(
    rows: list[tuple], tokenizer: Tokenizer, layout: ShardLayout
) -> bytes:
    """Return the concatenated bytes of all shards, computed sequentially without Spark."""

    def get_sort_key(row: tuple) -> int:
        digest = xxh64_intdigest(layout.key.encode(), 42)
        if row[0] is not None:
            digest = xxh64_intdigest(row[0].to_bytes(8, "little"), digest)
        return xxh64_intdigest((row[1] or "").encode(), digest)

    encode = tokenizer.encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    stream = [
        token
        for _, text in sorted(rows, key=get_sort_key)
        for token in (*encode(text or ""), eot_token)
    ]
    stream += [eot_token] * (-len(stream) % layout.sequence_length)
    sequences = np.array(stream, tokenizer.dtype).reshape(-1, layout.sequence_length)
    shuffled_indices = sorted(
        range(len(sequences)),
        key=lambda n: feistel_permute(n, len(sequences), layout.key),
    )
    return sequences[shuffled_indices].tobytes()


@pytest.mark.parametrize("is_sample", [False, True])
def test_shards_match_reference(spark, tmp_path, tokenizer, rows, sample, is_sample):
    rows = (
        read_sample_rows(sample, "documents", "doc_id", "text") if is_sample else rows
    )
    layout = ShardLayout() if is_sample else LAYOUT
    write_token_shards(make_documents(spark, rows), str(tmp_path), tokenizer, layout)
    actual = b"".join(shard_bytes(tmp_path))
    expected = expected_bytes(rows, tokenizer, layout)
    assert sha256(actual).digest() == sha256(expected).digest()


@settings(deadline=None)
@given(st.integers(0, 3000), st.text(max_size=5))
def test_permutation_is_bijective_for_any_size(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices)
    assert list(permutation.backward(slots)) == list(indices)


def test_large_permutation_is_uniform_and_key_dependent():
    indices, size = np.arange(10_000), 10**13
    slots_a, slots_b = (FeistelPermutation(size, key).forward(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    assert np.histogram(slots_a, 10, (0, size))[0].min() > 850


def test_chunking_long_text_preserves_tokens(tokenizer, rng):
    text = generate_text(rng, 20_000).replace(" the ", " \n\n  the's ")
    expected = [*tokenizer.encoding().encode_ordinary(text), tokenizer.end_of_text]
    (tokens,) = batch_encoder(tokenizer).encode(pa.array([text]))
    assert tokens.tolist() == expected


def test_batch_encoding_matches_per_text_encoding(tokenizer):
    encoder = batch_encoder(tokenizer)
    reference_encode = tokenizer.encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    fragments = st.sampled_from(
        [*"   \n\t\0\x1c\x85\xa0\u2003.'7sé😀", "'ll", "the", " the", "in"]
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments, max_size=30).map("".join), max_size=8))
    def assert_matches_reference(texts):
        batch = pa.array(["outside the slice", *texts])[1:]
        assert [ids.tolist() for ids in encoder.encode(batch)] == [
            [*reference_encode(t), eot_token] for t in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize(
    "signs", ['abc{}":,01_', "的一是不了，。", "ABCabc012+/", "it's\t"]
)
def test_chunking_long_text_without_spaces_preserves_tokens(tokenizer, rng, signs):
    text = "".join(rng.choices(signs, k=200_000))
    (tokens,) = batch_encoder(tokenizer).encode(pa.array([text]))
    assert tokens[:-1].tolist() == tokenizer.encoding().encode_ordinary(text)


def test_chunking_within_long_word_changes_only_boundary_tokens(tokenizer, rng):
    text = "".join(rng.choices("acgt", k=200_001))
    encoding = tokenizer.encoding()
    (tokens,) = batch_encoder(tokenizer).encode(pa.array([text]))
    actual, expected = (
        set(zip(ids, encoding.decode_with_offsets(ids)[1]))
        for ids in (tokens[:-1].tolist(), encoding.encode_ordinary(text))
    )
    assert len(expected - actual) <= 3 * 10


def test_long_words_and_whitespace_runs_round_trip(tokenizer):
    text = "ab" * 300_000 + " " * 1_200_000 + "end"
    (tokens,) = batch_encoder(tokenizer).encode(pa.array([text]))
    assert tokenizer.encoding().decode(tokens[:-1].tolist()) == text


def test_documents_round_trip_through_shards(spark, tmp_path, tokenizer, rows):
    index = write_token_shards(
        make_documents(spark, rows), str(tmp_path), tokenizer, LAYOUT
    )
    index, manifest = index.orderBy("slot").collect(), read_manifest(str(tmp_path))
    shuffled_sequences = np.array(list(read_sequences(str(tmp_path))))
    slots = FeistelPermutation(len(shuffled_sequences), LAYOUT.key).forward(
        np.arange(len(shuffled_sequences))
    )
    stream, padding = np.split(shuffled_sequences[slots].ravel(), [manifest.n_tokens])
    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == tokenizer.end_of_text) + 1
    )
    decode = tokenizer.encoding().decode
    assert Counter(decode(tokens[:-1].tolist()) for tokens in encoded_docs) == Counter(
        t or "" for _, t in rows
    )
    assert len(remainder) == 0 and set(padding) <= {tokenizer.end_of_text}

    assert [slots[row.sequence] for row in index] == list(range(manifest.n_sequences))
    assert sum(row.n_tokens for row in index) == manifest.n_tokens
    assert {i for row in index for i in row.doc_ids} == {doc_id for doc_id, _ in rows}
    for row in index:
        sequence_bytes = (tmp_path / row.shard).read_bytes()[row.byte_offset :][
            : manifest.stride
        ]
        assert sha256(sequence_bytes).hexdigest() == row.sha256
    assert {len(shard) for shard in shard_bytes(tmp_path)[:-1]} == {
        100 * manifest.stride
    }
    for slot in (1, 100, 257, len(index), len(index) + 1):
        resumed = [
            sequence.tolist() for sequence in read_sequences(str(tmp_path), slot)
        ]
        assert resumed == shuffled_sequences[slot:].tolist()


def test_shard_bytes_depend_on_key_but_not_partitioning(
    spark, tmp_path, tokenizer, rows
):
    def write_and_read_shards(
        name: str, docs, n_partitions: int, **layout_options
    ) -> list[bytes]:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            write_token_shards(
                docs,
                str(tmp_path / name),
                tokenizer,
                ShardLayout(64, 100, **layout_options),
            )
        return shard_bytes(tmp_path / name)

    docs = make_documents(spark, rows)
    baseline = write_and_read_shards("plain", docs, 2)
    assert write_and_read_shards("dealt", docs.repartition(7), 5, waves=3) == baseline
    assert write_and_read_shards("rekeyed", docs, 2, key="epoch-1") != baseline


def test_empty_input_and_existing_output(spark, tmp_path, tokenizer):
    assert (
        write_token_shards(make_documents(spark, []), str(tmp_path), tokenizer).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents(spark, []), str(tmp_path), tokenizer)


def test_sample_corpus_index_covers_all_tokens_and_slots(spark, sample, tokenizer):
    encode = tokenizer.encoding().encode_ordinary
    expected = sum(
        len(encode(text)) + 1
        for (text,) in read_sample_rows(sample, "documents", "text")
    )
    index = queries.training_sequences(spark, str(sample)).collect()
    assert sum(row.n_tokens for row in index) == expected
    assert sorted(row.slot for row in index) == list(range(len(index)))
