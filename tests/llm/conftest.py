import base64
import os
from pathlib import Path

import pytest
import tiktoken

from shortlens.llm.bpe import SPLIT_PATTERN
from tests.llm.corpora import write_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus_folders(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the data directories of the sample, edge-case and empty corpora."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_edge_case_corpus(tmp_path_factory.mktemp("awkward-corpus")),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest, corpus_folders: dict[str, str]) -> str:
    return corpus_folders[request.param]


@pytest.fixture(scope="session")
def tokenizer() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
