"""Round-trip and equivalence tests for the range coder, tokenizer optimizations and token files."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventimpact.llm import tokenizing
from eventimpact.llm.range_coder import CorruptBlockError, decode_block, encode_block
from eventimpact.llm.token_files import (
    default_tokenizer_file,
    read_tokens,
    write_tokens,
)
from eventimpact.llm.tokenizing import PieceTokenizer
from tests.llm.corpus import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    "a",
    "B",
    "it",
    "'s",
    "'",
    ".",
    "7",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "é",
    "日",
    "🙂",
]
EDGE_CASE_FRAGMENTS += [
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\x1c",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def by_pieces(library):
    return PieceTokenizer(library.to_str())


def assert_same_ids(tokenizer, library, texts):
    ids, lengths = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("n_ids", [0, 1, 256, 257, 20_000])
@pytest.mark.parametrize("alphabet", [1, 3, 50_257])
def test_block_encoding_round_trips(n_ids, alphabet):
    ids = np.random.default_rng(n_ids).integers(alphabet, size=n_ids, dtype=np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def measure_bits_per_id(ids):
        block = encode_block(ids)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    assert measure_bits_per_id(rng.choice([7, 900, 3000, 4000], 50_000)) < 2.7
    assert measure_bits_per_id(np.tile(rng.permutation(250), 200)) < 1
    # Each of these 64 IDs has several successors, so predicting the next needs an order-2 context.
    assert measure_bits_per_id(np.tile(rng.integers(64, size=500), 100)) < 2


def test_detects_truncated_and_corrupt_blocks():
    block = bytearray(encode_block(np.arange(1000) % 37))
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block[:-9]))
    block[40] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_splitting_texts_preserves_token_ids(by_pieces, library, texts):
    assert_same_ids(by_pieces, library, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_with_full_cache_and_other_tokenizers(monkeypatch, rng, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 500)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer = PieceTokenizer(library.to_str())
    for _ in range(3):
        assert_same_ids(
            tokenizer, library, [generate_text(rng, 60), " ", "It's  A.\n\nB"]
        )


def test_token_files_contain_all_rows_ordered_by_doc_id(spark, library, rng, tmp_path):
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80)))
        for doc_id in rng.sample(range(-20, 300), 30)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, generate_text(rng, 20_000)),
        rows[0],
        (403, "b"),
        (403, "a"),
    ]
    write_tokens(
        documents(spark, [(None, "no id"), *rows]), f"{tmp_path}/t", block_tokens=900
    )

    expected, start = [], 0
    for doc_id, text in [*sorted((i, text or "") for i, text in rows), (None, "no id")]:
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    stored_rows = sorted(
        read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda row: row.start
    )
    assert list(map(tuple, stored_rows)) == expected


def test_empty_table_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_tokens(documents(spark, []), f"{tmp_path}/t")
    assert read_tokens(spark, f"{tmp_path}/t").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, [(1, "a")]), f"{tmp_path}/t")


def test_null_id_documents_are_distributed_across_shards_in_order(spark, rng, tmp_path):
    texts = sorted(generate_text(rng, 12) for _ in range(90))
    path = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, [(None, text) for text in rng.sample(texts, 90)]), path
    )
    assert spark.read.parquet(f"{path}/shards").count() == 3
    stored_rows = sorted(read_tokens(spark, path).select("start", "ids").collect())
    ids = [np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in stored_rows]
    assert Tokenizer.from_file(default_tokenizer_file()).decode_batch(ids) == texts
