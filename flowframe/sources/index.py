"""Bulk index actions for a search index (Elasticsearch-style ``_bulk``).

Actions are built as columns (index name, document id, document text) and
sent from the executors, one bulk request per batch of rows of a partition.
The index answers for each action, so a document that it refuses stops no other.
Documents are addressed by id, so a retried request overwrites rather than
duplicates: sending is at least once, and the index ends up exactly once.
"""

from __future__ import annotations

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowframe.session import written

#: What an index says of one action: ``done``, ``busy`` or ``refused``, the last with a reason.
Reply = tuple[str, str | None]
Sender = Callable[[list[dict]], list[Reply]]
STATUS = {"done": "indexed", "refused": "refused", "busy": "failed"}
#: HTTP codes for "try again later".
BUSY = (429, 502, 503, 504)


def actions(df: DataFrame, doc_id: Column, document: Column, *, index: str | None = None,
            index_from: Column | None = None, default_index: str = "unknown") -> DataFrame:
    """``index_name, doc_id, document`` per row.

    A static action uses the fixed ``index``; a dynamic one takes the index
    name from ``index_from``, lower-cased and trimmed, or ``default_index``
    when that is null or empty.
    """
    if index_from is not None:
        name = F.lower(F.trim(index_from))
        name = F.when(name.isNull() | (name == ""), F.lit(default_index)).otherwise(name)
    else:
        name = F.lit(index)
    return df.select(name.alias("index_name"), doc_id.cast("string").alias("doc_id"),
                     document.alias("document"))


class HttpBulkSender:
    """Sends actions to ``{url}/_bulk``, with optional basic auth and timeout, and says what became of each."""

    def __init__(self, url: str, user: str | None = None, password: str | None = None,
                 timeout: float = 30.0):
        self.url, self.user, self.password, self.timeout = url.rstrip("/"), user, password, timeout

    def __call__(self, actions: list[dict]) -> list[Reply]:
        req = urllib.request.Request(self.url + "/_bulk", data=bulk_body(actions).encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"})
        if self.user:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            req.add_header("Authorization", "Basic " + token)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return item_replies(json.loads(resp.read().decode("utf-8")))
        except urllib.error.HTTPError as error:
            if error.code not in BUSY:
                raise
        except (urllib.error.URLError, TimeoutError):
            pass
        return [("busy", None)] * len(actions)


def bulk_body(actions: list[dict]) -> str:
    """NDJSON body of a bulk request: an ``index`` action line, then the document on one line."""
    lines = []
    for a in actions:
        lines.append(json.dumps({"index": {"_index": a["index_name"], "_id": a["doc_id"]}}))
        lines.append((a["document"] or "").replace("\r", " ").replace("\n", " "))
    return "\n".join(lines) + "\n"


def item_replies(reply: dict) -> list[Reply]:
    """What a bulk reply says of each action."""
    replies: list[Reply] = []
    for item in reply["items"]:
        (result,) = item.values()
        if 200 <= result["status"] < 300:
            replies.append(("done", None))
        elif result["status"] in BUSY:
            replies.append(("busy", None))
        else:
            error = result.get("error")
            replies.append(("refused", error.get("reason") if isinstance(error, dict) else str(error)))
    return replies


def check_documents(actions: list[dict]) -> list[Reply]:
    """Stands in for an index: refuses documents that are not one well-formed JSON object."""
    def refuse(number: str):
        raise ValueError(f"{number} is no JSON number")

    def reply(document: str | None) -> Reply:
        try:
            value = json.loads(document or "", parse_constant=refuse)
        except (ValueError, RecursionError) as error:
            return "refused", f"malformed document: {error}"
        return ("done", None) if isinstance(value, dict) else ("refused", "the document is no object")

    return [reply(a["document"]) for a in actions]


def load(acts: DataFrame, sender_factory: Callable[[], Sender] = lambda: check_documents, batch_size: int = 1000,
         retries: int = 3, backoff_s: float = 0.5) -> DataFrame:
    """Send all actions and return them with what became of each: ``status`` and ``reason``.

    The executors send batches of at most ``batch_size`` actions.  Those that the
    index is too busy for, and only these, are sent again up to ``retries`` times,
    after growing pauses.  ``indexed`` actions are done, ``refused`` ones have the
    index's reason, ``failed`` ones were still busy at the end.  The result is
    written, so reading it again sends nothing.
    """
    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = sender_factory()
        for frame in frames:
            for first in range(0, len(frame), batch_size):
                batch = frame.iloc[first:first + batch_size].astype(object).where(lambda x: x.notna(), None)
                actions = batch.to_dict("records")
                results: dict[int, Reply] = {}
                waiting = list(range(len(actions)))
                for attempt in range(retries + 1):
                    if attempt:
                        time.sleep(backoff_s * 2 ** (attempt - 1))
                    replies = sender([actions[i] for i in waiting])
                    if len(replies) != len(waiting):
                        raise RuntimeError(f"the index answered {len(replies)} of {len(waiting)} actions")
                    results.update(zip(waiting, replies))
                    waiting = [i for i in waiting if results[i][0] == "busy"]
                    if not waiting:
                        break
                said = [results[i] for i in range(len(actions))]
                yield batch.assign(status=[STATUS[r[0]] for r in said], reason=[r[1] if r[0] == "refused" else None for r in said])

    return written(acts.mapInPandas(send, "index_name string, doc_id string, document string, status string, reason string"), "index-load")
