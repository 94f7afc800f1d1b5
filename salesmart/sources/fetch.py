"""Call the order API from the executors.

Each task opens its own connection handling and walks its share of the request rows, so the
number of partitions bounds the concurrency against the API. A failed call never raises: it
yields a row with ``status`` (NULL when nothing came back), the raw ``body`` and an ``error``.
Land the output (``sinks.land_json``) before parsing it: Spark may run a task again, and a
second call to the API can return something else.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The default time limit of one call, in seconds.
DEFAULT_TIMEOUT = 10.0

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# A transport takes the request row (as a dict holding at least "url") and the time limit, and
# returns (status, body) or raises.
Transport = Callable[[dict, float], tuple[int, str]]


class FetchTimeout(Exception):
    """Raised by a transport when the call ran out of time."""


def http_get(request: dict, timeout: float) -> tuple[int, str]:
    """GET ``request["url"]`` with the standard library; non-2xx answers return their status."""
    import socket
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except (socket.timeout, TimeoutError) as exc:
        raise FetchTimeout(str(exc)) from exc
    except urllib.error.URLError as exc:  # a timeout while connecting arrives wrapped
        if isinstance(exc.reason, TimeoutError):
            raise FetchTimeout(str(exc.reason)) from exc
        raise


def _call_all(transport: Transport, timeout: float, url_col: str, pass_cols: list[str]):
    """The per-partition function. Everything it needs is defined inside it, so Spark ships it
    to the Python workers by value and they need not import this package."""
    fields = ["url", "requested_at", "status", "body", "error"]

    def describe(exc: Exception) -> str:
        if isinstance(exc, TimeoutError) or type(exc).__name__ == "FetchTimeout":
            return f"timeout after {timeout:g}s"
        if isinstance(exc, ConnectionRefusedError) or "refused" in str(exc).lower():
            return "connection refused"
        return f"{type(exc).__name__}: {exc}"

    def run(batches):
        import datetime as dt

        import pandas as pd

        for pdf in batches:
            out = {name: [] for name in (*pass_cols, *fields)}
            for request in pdf.to_dict("records"):
                status, body, error = None, None, None
                try:
                    status, body = transport(request, timeout)
                    if status is not None and not 200 <= int(status) < 300:
                        error = f"HTTP {int(status)}"
                except Exception as exc:
                    error = describe(exc)
                for c in pass_cols:
                    out[c].append(request[c])
                out["url"].append(request[url_col])
                out["requested_at"].append(dt.datetime.now(dt.timezone.utc))
                out["status"].append(None if status is None else int(status))
                out["body"].append(body)
                out["error"].append(error)
            frame = pd.DataFrame(out)
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return run


def fetch_responses(
    requests: DataFrame,
    url_col: str = "url",
    timeout: float = DEFAULT_TIMEOUT,
    transport: Transport | None = None,
    pass_cols: tuple[str, ...] = (),
) -> DataFrame:
    """One API call per request row: ``pass_cols`` then url, requested_at (UTC), status, body,
    error. ``transport`` must be importable on the executors; the default is :func:`http_get`."""
    pass_cols = [c for c in pass_cols if c != url_col]
    schema = T.StructType([requests.schema[c] for c in pass_cols] + list(FETCH_SCHEMA.fields))
    needed = requests.columns if transport is not None else list(dict.fromkeys([url_col, *pass_cols]))
    return requests.select(*needed).mapInPandas(_call_all(transport or http_get, timeout, url_col, pass_cols), schema)
