"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of distinct words per task.

Most tokenizers never merge across the start of a word, so texts are split into chunks at these
boundaries and each chunk's token ids are cached. If chunking changes the token ids of a probe
text, the encoder falls back to tokenizing whole texts.
"""

import json
import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from contactloom.llm.texts import (
    Texts,
    to_binary_array,
    sizes_to_offsets,
    byte_class,
    to_list_array,
)

ID_TYPE = np.dtype("<u4")
ENCODING_BYTES = 6 * 1024 * 1024
# Per-task cache limit. Chunks that do not fit are encoded once per slice that contains them.
CHUNK_CACHE_BYTES = 32 * 1024 * 1024

# Leading bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
NEVER_SPACE = byte_class(
    lambda byte: b"!" <= byte <= b"~"
    or (byte > b"\xc2" and byte not in b"\xe1\xe2\xe3")
)
ASCII_WORD = byte_class(bytes.isalnum)
PUNCTUATION = byte_class(lambda byte: byte in b".,!?;:#$%&*")
# The Latin, Greek and Cyrillic letters. Unicode normalisation never composes two of them.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

PROBE_TEXT = (
    "It's one, two.\nThree  words...\n\n 12,345.6 km!? #a\tÉté  é 東京 x;y \nend "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, serialized with each task, and the EOS token id that ends a document."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
        )
        # Encode texts in full, without padding or special tokens.
        return cls(
            json.dumps(
                definition | dict.fromkeys(["truncation", "padding", "post_processor"])
            ),
            end_id,
        )


def sanitize_utf8(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, substituting the Unicode replacement character for invalid UTF-8."""
    return documents.select(
        col("doc_id").cast("long"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )


class Encoder:
    """Per-task tokenizer with a chunk cache. The first cache entry maps the empty chunk to the EOS token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._plain_words = PlainWordEncoder(self._tokenizer)
        self._chunks = pa.array([b""])
        self._ids = pa.array([np.array(vocabulary.end_id, ID_TYPE).tobytes()])
        self.cuts_words = True
        if self.encode(Texts.of(pa.array([PROBE_TEXT])))[0][
            :-1
        ].tobytes() != self._encode_alone(PROBE_TEXT):
            self._chunks, self._ids, self.cuts_words = (
                self._chunks[:1],
                self._ids[:1],
                False,
            )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets into them."""
        split_points = self._cuts(texts)
        num_cached = len(self._chunks)
        chunks = pa.concat_arrays(
            [self._chunks, to_binary_array(texts.data, split_points)]
        ).dictionary_encode()
        encoded_chunks = pa.concat_arrays(
            [self._ids, self._encode_chunks(chunks.dictionary[num_cached:])]
        )
        if chunks.dictionary.nbytes + encoded_chunks.nbytes <= CHUNK_CACHE_BYTES:
            self._chunks, self._ids = chunks.dictionary, encoded_chunks

        indices = chunks.indices.to_numpy()[num_cached:].copy()
        first_chunks = np.searchsorted(split_points, texts.bounds)
        indices[first_chunks[1:] - 1] = 0
        _, byte_offsets, ids = encoded_chunks.take(indices).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int32, len(split_points))[
                first_chunks
            ].astype(np.int64)
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, offsets[-1]), offsets

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Find split points: before a word's leading space or trailing punctuation, and around isolated newlines."""
        is_boundary = np.zeros(len(texts.data) + 1, np.bool_)
        if self.cuts_words:
            data = np.frombuffer(texts.data, np.uint8)
            non_space = texts.flags(NEVER_SPACE)
            is_boundary[:-2] = (data[:-1] == ord(" ")) & non_space[1:]
            is_boundary[1:-1] |= (
                texts.flags(ASCII_WORD)[:-1] & texts.flags(PUNCTUATION)[1:]
            )
            isolated_newlines = np.flatnonzero(
                non_space[:-2] & (data[1:-1] == ord("\n")) & non_space[2:]
            )
            is_boundary[isolated_newlines + 1] = is_boundary[isolated_newlines + 2] = (
                True
            )
        is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - 1] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        chunks = chunks.cast(pa.string())
        is_word = pc.and_(self._plain_words.accepts(chunks), self.cuts_words)
        fallback_ids = pa.array(
            map(self._encode_alone, chunks.filter(pc.invert(is_word)).to_pylist()),
            pa.binary(),
        )
        original_order = pc.sort_indices(pc.sort_indices(is_word))
        return pa.concat_arrays(
            [fallback_ids, self._plain_words.encode(chunks.filter(is_word))]
        ).take(original_order)

    def _encode_alone(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()


class PlainWordEncoder:
    """Fast path that calls the tokenizer's model directly for chunks made of a space followed by ``letters``.

    Normalisation and pre-tokenization take two thirds of tokenizer time, but only map each letter in such words.
    The mapping is derived from the tokenizer, and letters with any other effect are excluded.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        prefix = "".join(self._pieces(" a")).removesuffix("a")
        char_map = {
            letter: "".join(self._pieces(f" {letter}")).removeprefix(prefix)
            for letter in LETTERS
        }
        char_map = {
            letter: mapped
            for letter, mapped in char_map.items()
            if mapped
            and self._pieces(f" {letter}a{letter}") == [f"{prefix}{mapped}a{mapped}"]
        }
        is_single_piece = self._pieces(" " + "".join(char_map)) == [
            prefix + "".join(char_map.values())
        ]
        has_added_words = any(
            token.content.strip().isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.letters = (
            "".join(char_map) if is_single_piece and not has_added_words else ""
        )
        self._respelling = str.maketrans(char_map | {" ": f"\n{prefix}"})

    def accepts(self, chunks: pa.StringArray) -> pa.BooleanArray:
        if not self.letters:
            return pa.repeat(False, len(chunks))
        return pc.match_substring_regex(chunks, f"^ [{self.letters}]+$")

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        [joined] = pc.binary_join(
            to_list_array(words, np.array([0, len(words)])), ""
        ).to_pylist()
        ids, offsets = array("I"), array("q", [0])
        for tokens in map(
            self._tokenizer.model.tokenize,
            joined.translate(self._respelling).split("\n")[1:],
        ):
            ids.fromlist([token.id for token in tokens])
            offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
