"""Reference tokenizer fixtures for the corpus operator tests."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from walletscore.llm.piece_model import PieceModel
from walletscore.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from walletscore.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
