import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from contactloom.llm.texts import Texts
from contactloom.llm.tokens import LETTERS, Encoder, PlainWordEncoder, Vocabulary

# Token boundary edge cases: whitespace, punctuation, contractions, combining marks and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　.,!#'aZ9Σİ東😀̸́=",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    min_size=1,
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    vocabulary = Vocabulary.from_file(name, end_id=7)
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert encoder.cuts_words

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_tokenizer_for_all_supported_letters(name):
    vocabulary = Vocabulary.from_file(name, end_id=7)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert set("aZéñßΣя") <= set(PlainWordEncoder(tokenizer).letters)
    words = [
        *LETTERS,
        *("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(20_000)),
    ]
    text = " ".join(words)
    assert encode_texts(Encoder(vocabulary), [text]) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
    ]


def test_matches_added_token_inside_word():
    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file("byte_bpe_50k.json", end_id=0).definition
    )
    tokenizer.add_tokens(["zzyzx"])
    [ids] = encode_texts(Encoder(Vocabulary(tokenizer.to_str(), 0)), ["a bzzyzxc d"])
    assert (
        ids == [*tokenizer.encode("a bzzyzxc d").ids, 0]
        and tokenizer.token_to_id("zzyzx") in ids
    )


def test_falls_back_to_full_text_encoding_when_chunking_is_unsupported():
    definition = json.loads(
        Vocabulary.from_file("byte_bpe_50k.json", end_id=0).definition
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(Vocabulary(json.dumps(definition), 0))
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    assert not encoder.cuts_words
    assert encode_texts(encoder, ["One, two.", ""]) == [
        [*tokenizer.encode("One, two.").ids, 0],
        [0],
    ]
