import pytest

from millrace.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with both broadcast joins and the shuffle joins used for inputs too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
