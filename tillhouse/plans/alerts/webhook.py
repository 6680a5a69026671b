"""Send alerts to a chat channel through an incoming webhook."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable

Sender = Callable[[str, str], None]

TIMEOUT_SECONDS = 10


def make_webhook_sender(url: str) -> Sender:
    """Create a sender that posts a heading and message as JSON `text` and raises on failure."""

    def send(heading: str, message: str) -> None:
        body = json.dumps({"text": f"*{heading}*\n{message}"}).encode()
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS).close()

    return send
