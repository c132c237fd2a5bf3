"""Channel configuration and the scoring job's defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Topic carrying monitor messages, and the consumer group of the scoring job.
INPUT_TOPIC = "ctg.monitor.raw"
SCORING_GROUP = "ctg-scorer"

# Codes the scoring job reads: three heart-rate channels and the shared uterine
# reading, whose code is spelt "utrine" on the wire.
CHANNEL_CODES = ("fhr1", "fhr2", "fhr3")
SHARED_CODE = "utrine"
READING_FIELD = "hr"
SHARED_FIELD = "value"

# Validation error codes, in the order they are tested.
ERROR_CODES = (
    "malformed_json",
    "not_an_object",
    "missing_component",
    "missing_code",
    "missing_hr",
    "missing_value",
    "missing_start_time",
)


@dataclass(frozen=True)
class ChannelRoute:
    """One channel: which component to read, where to post it, how to stamp and log."""

    channel: str
    endpoint: str
    stamp_key: str
    log_label: str
    reading_field: str = READING_FIELD
    shared_code: str = SHARED_CODE
    shared_field: str = SHARED_FIELD
    enabled: bool = True


# Default prediction services of the three channels, all on localhost.
DEFAULT_ROUTES = (
    ChannelRoute("fhr1", "http://localhost:5001/", "Prediction_Received_FHR1_Time", "FHR1"),
    ChannelRoute("fhr2", "http://localhost:5002/", "Prediction_Received_FHR2_Time", "FHR2"),
    ChannelRoute("fhr3", "http://localhost:5003/", "Prediction_Received_FHR3_Time", "FHR3"),
)
