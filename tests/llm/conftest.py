import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from perplake.llm.packing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
