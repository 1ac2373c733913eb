"""Tests that the batch encoder returns the same token ids as the ``tokenizers`` library."""

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from factorloom.llm.tokenizer import DEFAULT_FILE, Encoder, broadcast_tokenizer
from tests.llm.corpora import generate_text

FRAGMENTS = [*" \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000'.é中😀7"]
FRAGMENTS += ["  ", "'s", "the", "'ll"]


def load_encoder_and_tokenizer(
    spark, filename: str = DEFAULT_FILE, plain_text: bool = False
) -> tuple[Encoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_text
    return Encoder(*broadcast_tokenizer(spark, path).value, plain_text), tokenizer


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.fixture(scope="module")
def pair(spark):
    return load_encoder_and_tokenizer(spark)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from([*FRAGMENTS, "<|endoftext|>"]))
    )
)
def test_encodes_arbitrary_whitespace_and_words(pair, texts):
    assert_same_ids(*pair, ["".join(fragments) for fragments in texts])


def test_encodes_prose_long_words_and_full_vocabulary(pair):
    rng, (_, tokenizer) = random.Random(0), pair
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    long_texts = ["a" * 200_000 + " b", "x" + " " * 200_000 + "y z", "中文" * 3000]
    assert_same_ids(
        *pair, [generate_text(rng, 3000, "br"), "", *long_texts, "\n".join(tokens)]
    )


def test_encodes_special_tokens_as_plain_text(spark):
    assert_same_ids(
        *load_encoder_and_tokenizer(spark, plain_text=True),
        ["a <|endoftext|> b", "<|endoftext|>" * 99],
    )


def test_supports_other_tokenizer_type(spark):
    assert_same_ids(
        *load_encoder_and_tokenizer(spark, "word_bpe_49k.json"),
        ["Two  Words", "", "x\ny"],
    )
