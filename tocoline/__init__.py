"""tocoline: split fetal-monitoring messages into channel pairs and score them, on Spark.

Bedside monitors publish JSON messages to a topic. Each message carries heart-rate
channels (``fhr1``, ``fhr2``, ``fhr3``) and one shared uterine reading (code
``utrine``, the wire spelling). The job pairs every channel with the shared reading,
renders a scoring request per pair, posts it to the channel's prediction service and
logs the time-stamped answer. Everything here is a ``DataFrame -> DataFrame``
transform that runs unchanged in batch (archive replay, audits) and in Structured
Streaming (the live job).
"""

from tocoline.session import configure, work_dir

__all__ = ["configure", "work_dir"]
