import pytest


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr("heliolake.operators.joins.MAX_BROADCAST_ROWS", -1)
