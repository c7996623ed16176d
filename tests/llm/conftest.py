import pytest
import sentencepiece
import tokenizers

from rollbook.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, vocabulary_path


@pytest.fixture(scope="session")
def byte_ids():
    """Return a reference encoder from text to token IDs for the byte-level vocabulary."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_ids():
    """Return a reference encoder from text to token IDs for the SentencePiece vocabulary."""
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(PIECE_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "")


@pytest.fixture
def scattered(configured):
    """Force multiple partitions and tiny Arrow batches, and disable automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(overrides):
        yield
