"""Reference tokenizer fixture for verifying token counts and packed token IDs."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cartlens.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
