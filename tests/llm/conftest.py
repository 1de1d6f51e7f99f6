import os

import pytest
import tokenizers

from tillroll.llm import bpe
from tillroll.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def encoding():
    return bpe.BytePairEncoding.load()


@pytest.fixture(scope="session")
def library():
    """Load the same file with `tokenizers`, keyed by whether special tokens are recognised."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    references = {
        special: tokenizers.Tokenizer.from_file(path) for special in (True, False)
    }
    references[False].encode_special_tokens = True
    return references
