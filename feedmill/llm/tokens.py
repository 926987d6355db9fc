"""Tokenize documents and split them into chunks that fit in a training sequence."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmill.llm import words as lexer
from feedmill.llm.tasks import flat_map_texts

# A worker clears its word cache once it exceeds this many token ids (about 50 MB in total).
REMEMBERED_IDS = 6_000_000

_WORDS_PER_CALL = 512
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, doc_tokens bigint"


def word_pieces(
    docs: DataFrame, max_tokens: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pieces`` with the word-level BPE in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return pieces(docs, path, end_id=1, max_tokens=max_tokens, by_word=True).drop(
        "doc_tokens"
    )


def byte_pieces(
    docs: DataFrame, max_tokens: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pieces`` with the byte-level BPE in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pieces(docs, path, end_id=0, max_tokens=max_tokens, by_word=True)


def pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    ``ids`` (little-endian 32-bit integers) and ``doc_tokens`` (the document's total token count).
    A null or empty text yields one chunk containing only ``end_id``. Every input row is encoded,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.

    The tokenizer file uses the ``tokenizers`` library format and is broadcast to the executors. If
    the tokenizer discards whitespace or is a plain byte-level one, set ``by_word``: each worker
    then caches the encoding of each word, which produces the same ids several times faster.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_chunk(texts: list[bytes], doc_ids: pa.Array) -> list:
        encoder = _get_encoder(definition_bc.value)
        ids, ends = encoder.by_word(texts) if by_word else encoder.whole(texts)
        ids_with_eos = np.insert(ids, ends, end_id).astype("<u4")
        doc_lengths = np.diff(ends, prepend=0) + 1
        doc_indices, chunk_indices = lexer.enumerate_groups(
            -(-doc_lengths // max_tokens)
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
        )
        chunks = [
            chunk.tobytes() for chunk in np.split(ids_with_eos, np.cumsum(lengths)[:-1])
        ]
        return [
            doc_ids.take(doc_indices),
            chunk_indices,
            chunk_indices * max_tokens,
            lengths,
            chunks,
            doc_lengths[doc_indices],
        ]

    input_df = docs.select("text", F.col("doc_id").cast("bigint"))
    return flat_map_texts(
        input_df, tokenize_and_chunk, _PIECE_SCHEMA, slice_bytes=2 << 20
    )


class _Encoder:
    """Tokenizer wrapper with a per-word cache.

    Both ``whole`` and ``by_word`` return a slice's flattened token ids and each text's end offset.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.cumsum([len(encoding) for encoding in encodings])

    def by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._used > REMEMBERED_IDS:
            self._forget()
        words = self._words(texts)
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        is_cache_miss = lexer.find_sorted_indices(self._hashes, unique_hashes) < 0
        self._learn(
            unique_hashes[is_cache_miss], words.spelled(word_indices[is_cache_miss])
        )

        cache_indices = np.searchsorted(self._hashes, unique_hashes)
        starts = self._firsts[cache_indices][inverse]
        counts = self._counts[cache_indices][inverse]
        offsets = np.append(0, np.cumsum(counts))
        token_indices = np.repeat(starts - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        return self._ids[token_indices], offsets[words.bounds[1:]]

    def _words(self, texts: list[bytes]) -> lexer.Words:
        return lexer.split(texts)

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._firsts = self._counts = np.empty(0, np.int32)
        self._ids, self._used = np.empty(2 * REMEMBERED_IDS, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        offsets = [np.array([self._used])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids, ends = self._each(words[start : start + _WORDS_PER_CALL])
            if self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
            self._ids[self._used : self._used + len(ids)] = ids
            offsets.append(self._used + ends)
            self._used += len(ids)
        offsets = np.concatenate(offsets)
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._firsts = np.insert(self._firsts, insert_indices, offsets[:-1])
        self._counts = np.insert(self._counts, insert_indices, np.diff(offsets))

    def _each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited text, or individually if any contains the delimiter."""
        ids, (delimiter_length, _) = self.whole([b"~", b" ~ ".join([*words, b""])])
        delimiter_indices = np.flatnonzero(ids[1:] == ids[:1])
        if delimiter_length != 1 or len(delimiter_indices) != len(words):
            return self.whole(words)
        return np.delete(ids[1:], delimiter_indices), delimiter_indices - np.arange(
            len(delimiter_indices)
        )


class _ByteEncoder(_Encoder):
    """Encoder for byte-level vocabularies, where each word includes its leading whitespace."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def _words(self, texts: list[bytes]) -> lexer.Words:
        words = lexer.split(texts)
        data = np.frombuffer(words.data, np.uint8)
        last, second_last, third_last = (
            data[words.ends - offset] for offset in (1, 2, 3)
        )
        # Do not split after a word that may end in non-ASCII whitespace.
        is_safe_boundary = (
            (last > 0x20)
            & (second_last != 0xC2)
            & ((third_last < 0xE1) | (third_last > 0xE3))
        )
        split_mask = np.zeros(len(data), bool)
        split_mask[words.ends[is_safe_boundary]] = True
        is_nonempty = np.diff(words.origins) > 1
        split_mask[words.origins[1:][is_nonempty] - 1] = True
        ends = np.flatnonzero(split_mask)
        starts = np.roll(ends, 1)
        bounds = np.searchsorted(ends, words.origins)
        starts[bounds[:-1][is_nonempty]] = words.origins[:-1][is_nonempty]
        return lexer.Words(
            b" ".join([b"", *texts, b" " * 8]), words.origins, starts, ends, bounds
        )

    def _each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call and recover word boundaries from the tokens' byte lengths."""
        decoded = [word.decode(errors="replace") for word in words]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        sizes = [len(word.encode()) for word in decoded]
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), "right"
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    is_byte_level = (json.loads(definition)["pre_tokenizer"] or {}).get(
        "type"
    ) == "ByteLevel"
    return (_ByteEncoder if is_byte_level else _Encoder)(definition)
