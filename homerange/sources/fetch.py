"""Downloading listing pages and release archives by URL."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

# URL schemes the fetcher will open; anything else is refused, never run.
WEB_SCHEMES = ("http", "https", "file")
STORE_SCHEMES = ("hdfs", "s3", "s3a", "gs")
ALLOWED_SCHEMES = (*WEB_SCHEMES, *STORE_SCHEMES)

# HTTP answers after which the same request may succeed later.
PASSING_STATUS = (408, 425, 429)


def _default_opener(url: str, timeout: float) -> bytes:
    import urllib.request

    if url.split(":", 1)[0] in STORE_SCHEMES:
        from pyarrow.fs import FileSystem

        files, path = FileSystem.from_uri(url.replace("s3a:", "s3:", 1))
        with files.open_input_stream(path) as stream:
            return stream.read()
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


def may_pass(failure: Exception) -> bool:
    """Whether a failed request may succeed when tried again: not if the resource is missing or refused."""
    from urllib.error import HTTPError, URLError

    if isinstance(failure, HTTPError):
        return failure.code >= 500 or failure.code in PASSING_STATUS
    cause = failure.reason if isinstance(failure, URLError) else failure
    return not isinstance(cause, (FileNotFoundError, PermissionError, IsADirectoryError))


def fetch_resources(
    urls: DataFrame,
    retries: int = 3,
    delay_seconds: float = 30.0,
    timeout_seconds: float = 120.0,
    parallelism: int | None = None,
    opener: Callable[[str, float], bytes] | None = None,
    check: Callable[[bytes], None] | None = None,
    again: Callable[[Exception], bool] | None = None,
) -> DataFrame:
    """Fetch the bytes behind each ``url`` with bounded retries; one row per input URL.

    A URL is tried once plus up to ``retries`` more times, ``delay_seconds``
    apart. The result has the bytes and a null ``error``, or null bytes and
    the last error; ``attempts`` says how many tries were made. URLs of
    schemes that are not allowed are refused without a request.
    ``parallelism`` bounds concurrent downloads by the number of partitions.
    ``check`` may raise an error for bytes that aren't what was asked for, which
    then count as a failed try; ``again`` tells whether to retry after an error (always, if not given).

    Spark may run a task again (after a lost executor, or for a second
    action on the result), and each run downloads again: write the result
    to storage once before using it more than once.
    """
    fetch = opener or _default_opener

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time
        from urllib.parse import urlparse

        for batch in batches:
            for url in batch["url"]:
                content, error, attempts = None, None, 0
                if url is None or urlparse(url).scheme not in ALLOWED_SCHEMES:
                    error = f"refused URL: {url!r}"
                else:
                    while attempts <= retries:
                        attempts += 1
                        try:
                            received = fetch(url, timeout_seconds)
                            if check:
                                check(received)
                            content, error = received, None
                            break
                        except Exception as exc:
                            error = f"{type(exc).__name__}: {exc}"
                            if again and not again(exc):
                                break
                            if attempts <= retries:
                                time.sleep(delay_seconds)
                # One download at a time, so that a task never holds a batch of them.
                yield pd.DataFrame([(url, content, error, attempts)], columns=list(FETCH_SCHEMA.fieldNames()))

    source = urls.select(F.col("url").cast("string"))
    if parallelism:
        source = source.repartition(parallelism)
    return source.mapInPandas(run, FETCH_SCHEMA)
