import pytest

from tallyweave.llm import (
    corpus,
    decontamination,
    jaccard,
    lm_scoring,
    mixing,
    parcels,
    suffix_dedup,
)


@pytest.fixture
def small_limits(monkeypatch, as_if_large):
    """Lower the block, bucket, fan-out, range and shard limits so a small corpus exercises the large-scale code paths."""
    for module, name, value in [
        (corpus, "BLOCK_BYTES", 6_000),
        (parcels, "MAX_FAN_OUT", 4),
        (suffix_dedup, "SUFFIXES_PER_BUCKET", 100),
        (suffix_dedup, "MAX_RANGES", 40),
        (jaccard, "BLOCK_WEIGHT", 8 * jaccard.SET_WEIGHT),
        (decontamination, "BENCHMARK_BLOCK_BYTES", 2_000),
        (lm_scoring, "TEXT_BLOCK_BYTES", 10_000),
        (lm_scoring, "PIECE_BLOCK_BYTES", 2_000),
        (mixing, "DOCUMENTS_PER_SHARD", 8),
    ]:
        monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["usual limits", "small limits"])
def any_limits(request):
    if request.param == "small limits":
        request.getfixturevalue("small_limits")
