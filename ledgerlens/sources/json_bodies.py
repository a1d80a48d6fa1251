"""Request bodies decoded as JSON text, on executors, a batch at a time.

Spark's JSON functions print numbers anew (``18.00`` becomes ``18.0``) and
refuse an object that repeats a key.  Senders' numbers must stay as they were
written and the last value of a repeated key counts, so bodies are decoded
here with the standard decoder and its number hooks.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BODY_SCHEMA = ("shape string, record_count int, body_keys array<string>,"
               " elements array<map<string,string>>")
_ARROW_TYPE = pa.struct([
    ("shape", pa.string()), ("record_count", pa.int32()), ("body_keys", pa.list_(pa.string())),
    ("elements", pa.list_(pa.map_(pa.string(), pa.string())))])
_NOT_JSON = object()
# Bytes of text that a task holds in decoded form at a time.
TEXT_AT_ONCE = 1 << 20


class _Number(str):
    """A number as written."""


def _reject(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse(text: str | None):
    try:
        return _NOT_JSON if text is None else json.loads(
            text, parse_float=_Number, parse_int=_Number, parse_constant=_reject)
    except (ValueError, RecursionError):
        return _NOT_JSON


def _storable(text: str) -> str:
    """The text with a question mark for each half of a broken surrogate pair."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _json_text(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _value_text(value) -> str | None:
    if value is None:
        return None
    return _storable(value if isinstance(value, str) else _json_text(value))


def _fields(element) -> list[tuple[str, str | None]] | None:
    if not isinstance(element, dict):
        return None
    return list({_storable(k): _value_text(v) for k, v in element.items()}.items())


def decode_body(text: str | None) -> dict:
    """Shape of one body, its top-level keys and the elements of its array.

    ``elements`` holds each object's values as text and None for any other
    element; ``record_count`` is None when no array was reached.  Text nested
    deeper than the decoder follows counts as malformed.
    """
    body = _parse(text)
    array, keys = None, None
    if body is _NOT_JSON:
        shape = "malformed"
    elif isinstance(body, list):
        shape, array = "array", body
    elif not isinstance(body, dict) or "data" not in body:
        shape = "no_data"
    elif isinstance(body["data"], list):
        shape, array = "data_array", body["data"]
    elif isinstance(body["data"], str) and not isinstance(body["data"], _Number):
        shape = "data_eq_string" if body["data"].startswith("=") else "data_string"
        array = _parse(body["data"].removeprefix("="))
    else:
        shape = "data_other"
    if isinstance(body, dict):
        keys = [_storable(k) for k in body]
    try:
        elements = [_fields(e) for e in array] if isinstance(array, list) else None
    except RecursionError:
        return {"shape": "malformed"}
    return {"shape": shape, "record_count": None if elements is None else len(elements),
            "body_keys": keys, "elements": elements}


def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the decoded columns to rows with a ``body``.

    Decoded objects take many times the room of their text, so only about
    ``TEXT_AT_ONCE`` bytes of it are decoded before they are handed on."""
    for batch in batches:
        texts = batch.column("body")
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE)) + 1
        for start, end in itertools.pairwise([0, *ends.tolist(), batch.num_rows]):
            part = batch.slice(start, end - start)
            decoded = pa.array([decode_body(t.as_py()) for t in part.column("body")], _ARROW_TYPE)
            yield pa.RecordBatch.from_arrays([*part.columns, *decoded.flatten()],
                                             names=[*part.schema.names, *(f.name for f in _ARROW_TYPE)])
