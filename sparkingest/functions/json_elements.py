"""Take a JSON body apart where the parser refuses it as a whole.

``try_parse_json`` gives NULL for a body in which one object repeats a key, and for one that is too large.
Here the elements of its ``data`` array are cut out as text instead, each as it stands, so a text stays a
text and only the faulty element suffers.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import functions as F


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)
_SPACE = " \t\n\r"


def _skip(text: str, at: int) -> int:
    while text[at : at + 1] and text[at] in _SPACE:
        at += 1
    return at


def members(text: str) -> Iterator[tuple[str | None, str]]:
    """The key (None in an array) and the text of each value in the array or object that ``text`` is."""
    closing = {"{": "}", "[": "]"}[text[:1]]
    at = _skip(text, 1)
    if text[at:] == closing:
        return
    while True:
        key = None
        if closing == "}":
            key, at = _DECODER.raw_decode(text, at)
            at = _skip(text, at)
            if not isinstance(key, str) or text[at : at + 1] != ":":
                raise ValueError("an object's members need keys")
            at = _skip(text, at + 1)
        _, end = _DECODER.raw_decode(text, at)
        yield key, text[at:end]
        at = _skip(text, end)
        if text[at:] == closing:
            return
        if text[at : at + 1] != ",":
            raise ValueError("values need commas between them")
        at = _skip(text, at + 1)


def without_repeated_keys(text: str) -> str:
    """The JSON value ``text`` without any member whose key its object repeats."""
    if text[:1] == "[":
        return f"[{','.join(without_repeated_keys(value) for _, value in members(text))}]"
    if text[:1] != "{":
        return text
    found = list(members(text))
    times = Counter(key for key, _ in found)
    kept = (f"{json.dumps(key)}:{without_repeated_keys(value)}" for key, value in found if times[key] == 1)
    return f"{{{','.join(kept)}}}"


def data_elements(body: str | None) -> list[str] | None:
    """The elements of the body's ``data`` array as JSON texts; None unless it is a JSON object with one such array."""
    if body is None:
        return None
    try:
        data = [value for key, value in members(body.strip(_SPACE)) if key == "data"]
        return [without_repeated_keys(value) for _, value in members(data[0])] if len(data) == 1 and data[0][0] == "[" else None
    except (ValueError, KeyError, RecursionError):
        return None


@cache
def elements_apart():
    """``data_elements`` as a function over a text column."""
    return F.pandas_udf(lambda bodies: pd.Series([data_elements(b) for b in bodies], dtype=object), "array<string>")
