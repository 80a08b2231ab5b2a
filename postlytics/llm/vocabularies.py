"""Load public tokenizers from files and use them to encode full texts.

Relative file names are resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import base64
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from postlytics.llm.arrays import list_array

# Pre-tokenisation regex for GPT-2-style byte-level BPE vocabularies.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Whitespace as the encoder defines it, and a long whitespace run minus the character that starts the next piece.
_BLANK, _LONG_BLANK = r"[^\S\x1c-\x1f]", 10_000
_WHITESPACE_PIECE_PATTERN = re.compile(
    rf"{_BLANK}(?<!{_BLANK}{{2}}){_BLANK}{{{_LONG_BLANK},}}(?={_BLANK}[\S\x1c-\x1f])"
)


def load_encoding(ranks_file: str, folder: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE from a ``.tiktoken`` file. Its separator, ``eot_token``, is the next unused id."""
    entries = map(bytes.split, _read_tokenizer_file(ranks_file, folder).splitlines())
    return _build_encoding(
        ranks_file, {base64.b64decode(piece): int(rank) for piece, rank in entries}
    )


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Encode a full text to token ids, treating special-token strings as plain text.

    The encoder's regex overflows its stack on a very long whitespace run unless the run ends the string.
    To avoid this, the text is split at the end of each such piece, which does not change the tokens.
    """
    if len(text) <= _LONG_BLANK:
        return encoding.encode_ordinary(text)
    boundaries = [
        0,
        *(match.end() for match in _WHITESPACE_PIECE_PATTERN.finditer(text)),
        len(text),
    ]
    return list(
        chain.from_iterable(
            encoding.encode_ordinary(text[start:end])
            for start, end in pairwise(boundaries)
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token id to bytes, with an encoder for space-prefixed strings."""

    token_bytes: pa.BinaryArray
    encoder: Callable[[list[str]], list[list[int]]]

    def __post_init__(self) -> None:
        if any(re.search(rb"[!-~] ", token) for token in self.token_bytes.to_pylist()):
            raise ValueError(
                "Vocabularies with tokens of several words are not supported."
            )

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self.token_bytes) - 1)

    @property
    def token_lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.token_bytes).to_numpy()

    def encode(self, words: pa.BinaryArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token ids of each UTF-8 string, and a mask of the strings that round-trip exactly."""
        encoded = self.encoder(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        counts = list(map(len, encoded))
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        decoded = pc.binary_join(list_array(counts, self.token_bytes.take(ids)), b"")
        return list_array(counts, ids), pc.equal(decoded, words).to_numpy(
            zero_copy_only=False
        )


def byte_level_vocabulary(json_file: str, folder: str | None = None) -> Vocabulary:
    """Load a GPT-2-style byte-level BPE from a JSON file in the ``tokenizers`` library's format.

    Its token ids follow merge order, so it can run on ``tiktoken``, which is several times faster.
    """
    config = json.loads(_read_tokenizer_file(json_file, folder))
    vocab = config["model"]["vocab"]
    special_ids = {token["id"] for token in config["added_tokens"]}
    merge_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in config["model"]["merges"]
    ]
    is_byte_level = (
        config["pre_tokenizer"]["type"] == "ByteLevel" and not config["normalizer"]
    )
    if not is_byte_level or merge_ids != sorted(merge_ids):
        raise ValueError(
            f"{json_file} is not a byte-level BPE whose ids follow its merges."
        )
    # Visible Latin-1 characters map to their own byte; code points from U+0100 map to the other bytes in order.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
        if token_id not in special_ids
    }
    id_to_token = {token_id: token for token, token_id in ranks.items()}
    token_bytes = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
    )
    return Vocabulary(
        token_bytes, partial(_encode_bytes, _build_encoding(json_file, ranks))
    )


def sentencepiece_vocabulary(model_file: str, folder: str | None = None) -> Vocabulary:
    """Load a SentencePiece model that prepends a space to each text and represents spaces as U+2581."""
    model = sentencepiece.SentencePieceProcessor(
        model_proto=_read_tokenizer_file(model_file, folder)
    )

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return Vocabulary(
        pa.array(map(decode_token, range(len(model)))), partial(_encode_pieces, model)
    )


def _encode_bytes(encoding: tiktoken.Encoding, texts: Sequence[str]) -> list[list[int]]:
    return [encode(text, encoding) for text in texts]


def _encode_pieces(
    model: sentencepiece.SentencePieceProcessor, texts: Sequence[str]
) -> list[list[int]]:
    return model.encode([text[1:] for text in texts], num_threads=1)


def _build_encoding(name: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        name,
        pat_str=PIECE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _read_tokenizer_file(file_name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name).read_bytes()
