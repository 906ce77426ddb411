"""Helpers for Python code that works through batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def slices(texts: Sequence[str], chars: int = 2_000_000) -> Iterator[Sequence[str]]:
    """Consecutive slices of about ``chars`` characters, or one longer text."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield texts[begin:i]
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield texts[begin:]


def read_vocabulary(path: str) -> str:
    """The vocabulary file as text. It is read where the job is set up and travels with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
