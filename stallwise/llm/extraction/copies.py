"""Group URL-sorted pages into runs of near-duplicates and find their same-host neighbours."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Smaller differences, such as a date, counter or byline, do not make a page distinct.
MIN_UNIQUE_CHARACTERS = 40
# On pages with prose, down-weight non-prose lines because they are often rotating adverts.
NON_PROSE_WEIGHT = 0.2

# Chinese and Japanese have no spaces, so each of their characters is tokenized as a word.
WORD = re.compile(r"[^\s\u3040-\u9fff]+|\S")


class Page(NamedTuple):
    """A parsed page in URL range partition ``stretch``. It has no neighbours without a ``host``."""

    stretch: int
    host: str
    path: str
    page_key: int
    page_id: int | None
    url: str | None
    text: str  # newline-separated lines
    is_prose: list[bool]
    has_article: bool


class Run(NamedTuple):
    """Consecutive near-duplicates and the adjacent pages with the same host and partition."""

    first: Page
    last: Page
    before: Page | None
    after: Page | None


class _Overlap(NamedTuple):
    shared: float  # character count of prose lines present in both pages
    own: float  # weighted character count of lines with no exact or fuzzy match in the other page

    @property
    def adds_text(self) -> bool:
        return self.own >= min(MIN_UNIQUE_CHARACTERS, self.shared)


def are_near_duplicates(page: Page, other: Page) -> bool:
    """Return whether both pages are mostly shared text and one has almost no unique text."""
    if page.text == other.text:
        return True
    overlaps = _compute_overlap(page, other), _compute_overlap(other, page)
    return not all(o.adds_text for o in overlaps) and all(
        o.own < o.shared for o in overlaps
    )


def shares_template(page: Page, other: Page) -> bool:
    """Return whether the lines ``page`` shares with ``other`` are template rather than content."""
    return _compute_overlap(page, other).adds_text and not are_near_duplicates(
        page, other
    )


def with_runs(pages: Iterable[Page]) -> Iterator[tuple[Page, Run | None]]:
    """Yield each of the sorted ``pages`` with the run it ends, or ``None`` if the run continues."""
    first = before = None
    for page, after in itertools.pairwise(itertools.chain(pages, [None])):
        first = first or page
        if after and not (
            page.host and (after.stretch, after.host) == (page.stretch, page.host)
        ):
            after = None
        if after and are_near_duplicates(page, after):
            yield page, None
        else:
            yield page, Run(first, page, before, after)
            first, before = None, page if after else None


def find_boundary_neighbours(
    runs: list[Run],
) -> tuple[dict[int, Page | None], dict[int, Page | None]]:
    """Map each partition to the pages before its first run and after its last, at any distance.

    ``runs`` must be one host's runs that start or end a partition, in sorted order.
    """
    reversed_runs = [
        Run(run.last, run.first, run.after, run.before) for run in reversed(runs)
    ]
    return _find_preceding_pages(runs), _find_preceding_pages(reversed_runs)


def _find_preceding_pages(runs: list[Run]) -> dict[int, Page | None]:
    preceding = {}
    for prev_run, run in itertools.pairwise(runs):
        if prev_run.last.stretch == run.first.stretch:
            continue
        if are_near_duplicates(prev_run.last, run.first):
            preceding[run.first.stretch] = prev_run.before or preceding.get(
                prev_run.last.stretch
            )
        else:
            preceding[run.first.stretch] = prev_run.last
    return preceding


def _compute_overlap(page: Page, other: Page) -> _Overlap:
    lines = page.text.splitlines()
    other_lines = set(other.text.splitlines())
    prose_mask = page.is_prose if any(page.is_prose) else [True] * len(lines)
    shared_chars = sum(
        len(line)
        for line, is_prose in zip(lines, prose_mask)
        if is_prose and line in other_lines
    )
    if not shared_chars:
        return _Overlap(0, len(page.text))
    other_trigrams = set().union(*map(_extract_trigrams, other_lines.difference(lines)))
    unique_chars = 0
    for line, is_prose in zip(lines, prose_mask):
        if line not in other_lines:
            trigrams = _extract_trigrams(line)
            if 2 * len(trigrams & other_trigrams) <= len(trigrams):
                unique_chars += len(line) * (1 if is_prose else NON_PROSE_WEIGHT)
    return _Overlap(shared_chars, unique_chars)


def _extract_trigrams(line: str) -> set[tuple[str, ...]]:
    """Return the line's word trigrams, most of which are unaffected by small edits."""
    words = WORD.findall(line)
    return set(zip(words, words[1:], words[2:]))
