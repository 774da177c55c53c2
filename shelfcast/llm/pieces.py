"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Each task splits a chunk of texts into words and encodes every distinct word once, using the Viterbi pass over an
Aho-Corasick automaton in :mod:`shelfcast.llm.piece_paths`. Decoding runs entirely in the JVM. Neither needs a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.errors import MissingInputError, SchemaError
from shelfcast.llm.chunks import decoded, per_text
from shelfcast.llm.expressions import let
from shelfcast.llm.piece_paths import PieceSegmenter
from shelfcast.llm.rows import add_struct_fields

SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()
DEFAULT_MODEL = "piece_bpe_32k.model"

# Words up to this length are encoded in a vectorised batch, longer ones individually. Only affects performance.
SHORT_WORD_CHARS = 64


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``scores`` and ``surfaces`` (each token's decoded bytes) are indexed by token id.

    ``byte_ids`` is the byte fallback for out-of-vocabulary characters. If it is empty, each run of such characters is
    encoded as ``unknown_id``.
    """

    ids: Mapping[str, int]
    scores: Sequence[float]
    surfaces: Sequence[bytes]
    byte_ids: Sequence[int]
    unknown_id: int
    is_bpe: bool
    normalise: Callable[[str], str]

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a unigram or BPE model without user-defined symbols. Defaults to the model in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL)
        if not os.path.isfile(path):
            raise MissingInputError(
                f"there is no SentencePiece model at {path}; name one, or set TOKENIZER_DIR"
            )
        processor = SentencePieceProcessor(model_file=path)
        ids, byte_to_id, surfaces = {}, {}, []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_to_id[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                ids[piece] = piece_id
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise SchemaError(
                f"{path} has pieces that span words, which are not supported"
            )
        scores = processor.get_score(list(range(len(processor))))
        is_bpe = all(score.is_integer() for score in scores)
        byte_ids = [piece_id for _, piece_id in sorted(byte_to_id.items())]
        return cls(
            ids,
            scores,
            surfaces,
            byte_ids,
            processor.unk_id(),
            is_bpe,
            lambda text: processor.normalize(text),
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each text, adding ``ids`` (without truncation or BOS/EOS tokens) and ``n_tokens``.

    Null or empty texts produce no tokens. Rows are encoded independently, regardless of id. Ties between unigram paths
    go to the longest final piece. Existing output columns are overwritten, and empty input produces empty output.
    """
    return_type = pa.struct({"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()})
    encoder = _Encoder(model)

    def encode_chunk(texts: list[bytes]) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays([ids, ids.value_lengths()], return_type.names)

    return add_struct_fields(docs, per_text(encode_chunk, return_type, "text"))


def encoded_length(text: Column | str, model: PieceModel) -> Column:
    """Return the number of tokens :func:`encode` produces, without transferring the ids from Python to the JVM."""
    encoder = _Encoder(model)

    def count_tokens(texts: list[bytes]) -> pa.Array:
        return encoder.encode(texts).value_lengths()

    return per_text(count_tokens, pa.int64(), text)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text in the JVM. Null input returns null.

    The result is the original text as normalised by the model, with "▁" replaced by a space. BOS/EOS tokens are
    dropped, null and unknown ids decode to " ⁇ ", and invalid UTF-8 bytes decode to U+FFFD.
    """
    surfaces = F.split(
        F.lit(",".join(surface.hex() for surface in model.surfaces)), ","
    )
    hex_pieces = F.transform(
        ids,
        lambda piece_id: F.coalesce(
            F.get(surfaces, piece_id), F.lit(UNKNOWN_SURFACE.hex())
        ),
    )
    text = F.make_valid_utf8(F.unhex(F.array_join(hex_pieces, "")).cast("string"))
    if not model.normalise("a").startswith(SPACE):
        return text
    return let(
        text, lambda padded: F.substr(padded, padded.startswith(" ").cast("int") + 1)
    )


class _Encoder:
    """Encodes chunks of texts. Built once and serialised to the executors; its size is bounded by the vocabulary."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._paths = PieceSegmenter(model.ids, model.scores, model.is_bpe)
        # Pieces never cross the start of a word or include out-of-vocabulary characters, so it is safe to split there.
        vocab_chars = re.escape(
            "".join(piece for piece in model.ids if len(piece) == 1 and piece != SPACE)
        )
        self._words = re.compile(
            f"{SPACE}+[{vocab_chars}]*|[{vocab_chars}]+|[^{SPACE}{vocab_chars}]+"
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        normalised = map(self._model.normalise, map(decoded, texts))
        words = pa.array(
            [self._words.findall(text) for text in normalised],
            pa.list_(pa.large_string()),
        )
        dict_array = words.values.dictionary_encode()
        ids = self._encode_words(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(dict_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        vocab = self._model.ids
        is_batchable = np.array(
            [word[0] in vocab and len(word) <= SHORT_WORD_CHARS for word in words], bool
        )
        batch_ids = self._paths.of_words(list(compress(words, is_batchable)))
        fallback_ids = pa.array(
            [self._encode_alone(word) for word in compress(words, ~is_batchable)],
            batch_ids.type,
        )
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(batch_ids) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return pa.concat_arrays([batch_ids, fallback_ids]).take(indices)

    def _encode_alone(self, word: str) -> list[int]:
        model = self._model
        if word[0] in model.ids:
            return self._paths.of_long_word(word)
        return (
            [model.byte_ids[byte] for byte in word.encode()]
            if model.byte_ids
            else [model.unknown_id]
        )
