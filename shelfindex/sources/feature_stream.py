"""Executor-side streaming parser that splits a GeoJSON FeatureCollection into its features."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Callable, Iterator
from typing import IO

FEATURE_SCHEMA = "feature_id bigint, feature string, problem string, detail string"
READ_CHARACTERS = 1 << 20

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# An error caused by a truncated number, literal or escape is always within this many characters of the buffer's end.
_MAX_TOKEN_LENGTH = 16


def features(
    file: dict, open_file: Callable[[], IO[bytes]], read_characters: int
) -> Iterator[dict]:
    """Yield each feature's JSON, numbered from 1. On malformed input, yield a ``problem`` record and stop."""
    reader = _JsonStreamReader(
        io.TextIOWrapper(open_file(), "utf-8-sig"), read_characters
    )
    try:
        for feature_id, feature_json in enumerate(_iter_feature_json(reader), start=1):
            yield {"feature_id": feature_id, "feature": feature_json}
    except (RecursionError, ValueError) as error:
        yield {"problem": "bad_feature_collection", "detail": str(error)}


def _iter_feature_json(reader: _JsonStreamReader) -> Iterator[str]:
    has_features = False
    for _ in reader.between("{}"):
        key = json.loads(reader.take())
        reader.expect(":")
        if key == "features":
            has_features = True
            yield from (reader.take() for _ in reader.between("[]"))
        else:
            reader.take()
    if not has_features:
        raise ValueError("the file has no list of features")


class _JsonStreamReader:
    """Reads JSON values incrementally from a stream, buffering little more than the current value."""

    def __init__(self, stream: IO[str], read_characters: int):
        self._stream = stream
        self._read_characters = read_characters
        self._buffer = ""
        self._position = 0
        self._decoder = json.JSONDecoder()

    def between(self, brackets: str) -> Iterator[None]:
        """Yield before each element of the next array or object, so the caller can consume it."""
        self.expect(brackets[0])
        token = self.expect(brackets[1]) if self._peek() == brackets[1] else ","
        while token == ",":
            yield
            token = self.expect(f",{brackets[1]}")

    def expect(self, expected_tokens: str) -> str:
        if not (token := self._peek()) or token not in expected_tokens:
            raise ValueError(
                f"expected one of {expected_tokens} but found {token or 'the end'}"
            )
        self._position += 1
        return token

    def take(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self._peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._buffer, self._position)
            except json.JSONDecodeError as error:
                is_truncated = error.msg.startswith(
                    "Unterminated"
                ) or self._is_near_end(error.pos)
                if not (is_truncated and self._read_more()):
                    raise
            else:
                if not (self._is_near_end(end) and self._read_more()):
                    start, self._position = self._position, end
                    return self._buffer[start:end]

    def _peek(self) -> str:
        while True:
            self._position = _WHITESPACE_PATTERN.match(
                self._buffer, self._position
            ).end()
            if self._position < len(self._buffer) or not self._read_more():
                return self._buffer[self._position : self._position + 1]

    def _is_near_end(self, position: int) -> bool:
        return position + _MAX_TOKEN_LENGTH > len(self._buffer)

    def _read_more(self) -> bool:
        """Refill the buffer, at least doubling the unconsumed text to avoid repeatedly reparsing a large feature."""
        if chunk := self._stream.read(
            max(self._read_characters, len(self._buffer) - self._position)
        ):
            self._buffer, self._position = self._buffer[self._position :] + chunk, 0
        return bool(chunk)
