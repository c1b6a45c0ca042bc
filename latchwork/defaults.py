"""Default values of job parameters."""

from datetime import UTC, datetime

THRESHOLD_DAYS = 30
BATCH_SIZE = 100
PAUSE_SECONDS = 1.0
REPORT_WEEKS = 8

# Named queries must be deterministic, so they use these values instead of the current time and a random id.
AS_OF = datetime(2024, 3, 6, tzinfo=UTC)
TRAINING_END = datetime(2024, 2, 1, tzinfo=UTC)
CAMPAIGN_ID = "00000000-0000-4000-8000-000000000001"
BASE_URL = "https://track.example.test"
