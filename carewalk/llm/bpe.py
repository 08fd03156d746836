"""Byte-level BPE encoding and decoding with a compiled automaton. Neither needs a shuffle."""

import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carewalk.llm.batches import annotate, split_text_chunks, slices_by_size
from carewalk.llm.presplit import character_classes, pretokenize
from carewalk.llm.token_automaton import TokenAutomaton, compile_merges

# Words are deduplicated within a slice of this size, so each is encoded only once per slice.
ENCODING_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE automaton, pre-tokenizer character classes, and added tokens that bypass both."""

    automaton: TokenAutomaton
    classes: np.ndarray
    added: dict[bytes, int]

    def token_ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text."""
        added_pattern = b"|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        splitter = re.compile(b"(%s)" % (added_pattern or b"(?!)"))
        split_texts = [splitter.split(text) for text in texts]
        plain_ids = self._plain_ids(
            [part for parts in split_texts for part in parts[::2]]
        )
        for parts in split_texts:
            ids = [
                [self.added[part]] if part in self.added else next(plain_ids)
                for part in parts
            ]
            yield np.concatenate(ids, dtype=np.int32)

    def _plain_ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Encode the first chunks of all texts in one batch, and remaining chunks one at a time."""
        chunk_iters = [split_text_chunks(text, ENCODING_SLICE_BYTES) for text in texts]
        for first_ids, remaining in zip(
            self._walk([*map(next, chunk_iters)]), chunk_iters
        ):
            yield np.concatenate(
                [first_ids, *(self._walk([chunk])[0] for chunk in remaining)]
            )

    def _walk(self, texts: list[bytes]) -> list[np.ndarray]:
        words, text_offsets = pretokenize(texts, self.classes)
        dict_array = words.dictionary_encode()
        _, offsets, data = dict_array.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(dict_array.dictionary) + 1)
        tokens, token_offsets = self.automaton.encode(
            np.frombuffer(data, np.uint8, offsets[-1]), offsets
        )
        ids_per_word = pa.LargeListArray.from_arrays(token_offsets, tokens).take(
            dict_array.indices
        )
        ids = ids_per_word.values.to_numpy()
        bounds = ids_per_word.offsets.to_numpy()[text_offsets]
        return [ids[start:end] for start, end in itertools.pairwise(bounds)]

    def spell(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        unknown_id = len(self._labels) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._labels.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), b""
        ).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    @cached_property
    def _labels(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        id_to_bytes = dict(enumerate(self.automaton.labels))
        id_to_bytes |= {token_id: text for text, token_id in self.added.items()}
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load and compile a byte-level BPE file in the JSON format of the `tokenizers` library.

    The file is read only on the driver. Unsupported settings that would change the token ids
    raise a ValueError.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_config(config)

    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    model = config["model"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
    )
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    return Tokenizer(automaton, character_classes(), added_tokens)


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normaliser is supported.")


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize each text into a `token_ids` column. Null and empty texts produce no tokens.

    Each added token maps to a single id. No special tokens, padding or truncation are applied.
    """

    def encode_batch(texts: list[bytes]) -> Iterator[tuple]:
        return zip(tokenizer.token_ids(texts))

    schema = "token_ids array<int>"
    return annotate(
        docs, text_col, encode_batch, schema, slice_bytes=ENCODING_SLICE_BYTES
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` text column.

    Null lists decode to an empty string, and null or unknown ids are skipped. Invalid UTF-8 is
    replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slices_by_size(id_lists.value_lengths().fill_null(0)):
                yield pa.array(tokenizer.spell(id_lists[row_slice]), pa.string())

    return docs.withColumn("decoded", decode_batches(ids_col))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one pass, using half as many Python workers as chaining them.

    Also adds `packed_ids`: the ids as little-endian 32-bit integers, the format data loaders read.
    """

    def round_trip_batch(texts: list[bytes]) -> Iterator[tuple]:
        id_lists = list(tokenizer.token_ids(texts))
        packed = (ids.astype("<u4").tobytes() for ids in id_lists)
        return zip(
            id_lists, packed, tokenizer.spell(pa.array(id_lists, pa.list_(pa.int32())))
        )

    schema = "token_ids array<int>, packed_ids binary, decoded string"
    return annotate(
        docs, text_col, round_trip_batch, schema, slice_bytes=ENCODING_SLICE_BYTES
    )
