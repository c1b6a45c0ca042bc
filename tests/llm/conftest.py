import pytest

from latchwork.llm.corpus import configure_text_session


@pytest.fixture(scope="session")
def spark(spark):
    """Create an isolated session so that text-processing settings do not leak into other tests."""
    session = spark.newSession()
    configure_text_session(session)
    return session
