"""Encode text to token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from walletscore.llm.ragged import Ragged
from walletscore.llm.text import split_words
from walletscore.llm.word_cache import WordCache
from walletscore.llm.workers import cache_per_worker

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Preprocessing steps for lowercase word-level BPE. They drop whitespace, so words are encoded independently.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For words of Latin-1 letters, these steps reduce to a per-character mapping and splitting off punctuation.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Return an encoder getter for use in tasks. The file is broadcast, so executors need no local copy."""
    return cache_per_worker(
        spark, partial(TextEncoder, Path(path).read_text(encoding="utf-8"))
    )


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers``, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._words = None
        if _is_word_level(tokenizer_json):
            letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
            self._spellings = {
                ord(letter): self._spelling(letter) for letter in letters
            }
            self._marks = {
                punctuation: self._text_ids(punctuation)
                for punctuation in ("", *string.punctuation)
            }
            self._words = WordCache(partial(_encode_strings, self._word_ids))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text."""
        return (
            self._words.encode(*split_words(texts))
            if self._words
            else _encode_strings(self._text_ids, texts)
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        if match := _PLAIN_WORD_PATTERN.fullmatch(word):
            letters, punctuation = match.groups()
            normalized = (
                letters.lower()
                if letters.isascii()
                else letters.translate(self._spellings)
            )
            return [token.id for token in self._merge(normalized)] + self._marks[
                punctuation
            ]
        return self._text_ids(word)

    def _spelling(self, letter: str) -> str:
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )[0][0]


def _is_word_level(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    only_special_tokens = all(
        re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
    )
    return (
        normalizers + pre_tokenizers == _WORD_LEVEL_STEPS
        and only_special_tokens
        and not config["model"].get("dropout")
    )


def _encode_strings(ids_of: Callable[[str], list[int]], strings: pa.Array) -> Ragged:
    ids, offsets = array("I"), array("q", [0])
    for text in strings.to_numpy(zero_copy_only=False):
        ids.fromlist(ids_of(text))
        offsets.append(len(ids))
    return Ragged(np.asarray(ids, "<u4"), np.asarray(offsets))
