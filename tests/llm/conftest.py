import pytest
from tokenizers import Tokenizer

from gazelake.llm.queries import load_default_tokenizer
from gazelake.llm.tokenization import BpeTokenizer, get_vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return load_default_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Return a Hugging Face tokenizer with the same vocabulary, used as the reference for expected token IDs."""
    return Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
