"""Posting requests with a log, so that no answered request is posted twice.

Every post is written to the log as it ends, by the task that made it. What is due is
then a question to the log: requests without a usable answer and with posts left. So a
job can stop anywhere, or run again, and goes on from what was answered. A post whose
task died between the answer and its log line is the one exception; it is made again.

The log is a shared folder of JSON lines, one file for each attempt at a task.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoline.operators import replies as P
from tocoline.operators.scoring import HEADERS, HttpTransport
from tocoline.session import path_exists

K = P.REQUEST_KEY
LOG_SCHEMA = (
    "topic string, partition int, offset long, channel string, post int, "
    "status int, body string, sent_ms long, answered_ms long"
)

# Posts one request, given as a dict of its columns, and returns (status, text).
Post = Callable[[dict], tuple]


class HttpPost:
    """Posts ``payload`` to ``endpoint`` through a transport."""

    def __init__(self, transport_factory: Callable = HttpTransport):
        self.transport = transport_factory()

    def __call__(self, request: dict) -> tuple:
        return self.transport(request["endpoint"], request["payload"], dict(HEADERS))

    def close(self) -> None:
        getattr(self.transport, "close", lambda: None)()


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All posts of a log; a line that a dying task left unfinished is no post."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    reader = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    return reader.json(log, mode="DROPMALFORMED").where(F.col("channel").isNotNull())


def logged_requests(spark: SparkSession, log: str) -> DataFrame:
    """Per request in the log: ``posts`` made, and the usable answer or else the last one."""
    tried = P.with_acceptance(read_log(spark, log))
    last = F.max_by(
        F.struct("accepted", "status", "body", "sent_ms", "answered_ms"), F.struct("accepted", "post", "sent_ms")
    )
    posts = F.max("post").cast("bigint").alias("posts")
    return tried.groupBy(*K).agg(posts, last.alias("last")).select(*K, "posts", "last.*")


def post_and_log(due: DataFrame, log: str, post_factory: Callable[[], Post], max_in_flight: int = 4) -> int:
    """Post each request once, log every post as it ends, and return how many were made.

    ``due`` has the request key, ``post`` (the number of this post) and what the poster
    reads. A task that is tried again skips the posts its earlier attempts logged.
    """
    run = f"{log.rstrip('/')}/{uuid.uuid4().hex}"

    def posted(batches: Iterator) -> Iterator:
        import json
        import threading
        import time
        from concurrent.futures import ThreadPoolExecutor
        from http.client import HTTPException

        import pyarrow as pa
        from pyarrow import fs
        from pyspark import TaskContext

        task = TaskContext.get()
        local = "://" not in run
        store, folder = fs.FileSystem.from_uri(
            "file://" + os.path.abspath(run.removeprefix("file:")) if local else run
        )
        folder = f"{folder}/{task.partitionId()}"
        store.create_dir(folder)
        done = set()
        for earlier in store.get_file_info(fs.FileSelector(folder)):
            with store.open_input_stream(earlier.path) as lines:
                for line in lines.read().split(b"\n")[:-1]:
                    done.add(tuple(json.loads(line)[k] for k in K))
        writing = threading.Lock()
        post = post_factory()

        with store.open_output_stream(f"{folder}/{task.taskAttemptId()}.json") as out:

            def make(request: dict) -> None:
                sent = time.time_ns() // 1_000_000
                try:
                    status, body = post(request)
                except (OSError, HTTPException):
                    status = body = None
                answered = None if status is None else time.time_ns() // 1_000_000
                entry = {k: request[k] for k in (*K, "post")}
                entry |= {"status": status, "body": body, "sent_ms": sent, "answered_ms": answered}
                with writing:
                    out.write(json.dumps(entry).encode() + b"\n")
                    out.flush()

            try:
                with ThreadPoolExecutor(max_workers=max(1, max_in_flight)) as pool:
                    for batch in batches:
                        requests = [r for r in batch.to_pylist() if tuple(r[k] for k in K) not in done]
                        list(pool.map(make, requests))
                        yield pa.RecordBatch.from_pydict({"posts": [len(requests)]})
            finally:
                getattr(post, "close", lambda: None)()

    return due.mapInArrow(posted, "posts long").agg(F.sum("posts")).first()[0] or 0


def score_with_log(
    requests: DataFrame,
    log: str,
    post_factory: Callable[[], Post] = HttpPost,
    max_posts: int = 3,
    max_in_flight: int = 4,
    again: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda due: due,
) -> DataFrame:
    """Post ``requests`` until each is answered or ``max_posts`` posts have failed.

    ``requests`` should be a written table, as each round of posts reads it. Rows that repeat
    a request key are one request, posted once, and each gets its answer. Posts in the log count, whoever made them; with ``again``, requests
    that failed before get ``max_posts`` more. ``prepare`` may add columns for the poster.
    Returns ``requests`` with ``posts``, ``status``, ``body``, ``sent_ms`` and
    ``answered_ms`` of the usable answer or else the last post.
    """
    spark = requests.sparkSession
    for _ in range(max_posts):
        joined = requests.join(logged_requests(spark, log), K, "left")
        open_ = ~F.coalesce(F.col("accepted"), F.lit(False))
        made = F.coalesce(F.col("posts"), F.lit(0))
        due = joined.where(open_ if again else open_ & (made < max_posts))
        due = due.select(*requests.columns, (made + 1).cast("int").alias("post"))
        if not post_and_log(prepare(due.dropDuplicates(K)), log, post_factory, max_in_flight):
            break
    return requests.join(logged_requests(spark, log).drop("accepted"), K, "left")
