"""Encode texts word by word, each distinct word once as long as it is remembered."""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: Remembered words of a task, about 120 MB.
MAX_WORDS = 500_000
LONGEST = 100
CHUNK_CHARS = 1 << 22


def chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Runs of texts of about ``chars`` characters; nulls count as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


class WordMemory:
    """Joins what ``make`` returns for the words of a text; ``make`` gets new words in sorted order."""

    def __init__(self, make: Callable[[list[str]], list[bytes]]):
        self._make = make
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        needed = set().union(*texts)
        new = sorted(needed - self._known.keys())
        if len(self._known) + len(new) > MAX_WORDS:
            # Common words are in the current texts as well, so they stay.
            self._known = {w: self._known[w] for w in needed & self._known.keys()}
        self._known.update(zip(new, self._make(new)))
        out = [b"".join(map(self._known.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > LONGEST:
                del self._known[word]
        return out
