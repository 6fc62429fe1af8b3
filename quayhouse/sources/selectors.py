"""Selectors that choose which XML elements a shape reads. They preserve document order unless noted.

Selectors are vectorized: each takes an array of start elements and finds the matches for all of them at once.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from quayhouse.sources.forest import Forest


class Matches(NamedTuple):
    """Matched `elements`, each paired with the index of its start element in `owners`, which is sorted ascending."""

    owners: np.ndarray
    elements: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(self.owners[indexer], self.elements[indexer])

    def then(self, forest: Forest, selector: "Selector") -> "Matches":
        """Apply a selector to these matches and map the results back to the original start elements."""
        owners, elements = selector(forest, self.elements)
        return Matches(self.owners[owners], elements)


Selector = Callable[[Forest, np.ndarray], Matches]


def _match_ranges(
    candidates: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> Matches:
    """Match each start element `i` to `candidates[lower_bounds[i]:upper_bounds[i]]`."""
    owners = np.repeat(np.arange(len(lower_bounds)), upper_bounds - lower_bounds)
    offsets = upper_bounds - np.cumsum(upper_bounds - lower_bounds)
    return Matches(owners, candidates[np.arange(len(owners)) + offsets[owners]])


def _match_within_subtrees(
    forest: Forest, starts: np.ndarray, candidates: np.ndarray
) -> Matches:
    return _match_ranges(
        candidates,
        candidates.searchsorted(starts),
        candidates.searchsorted(forest.ends[starts]),
    )


def itself(forest: Forest, starts: np.ndarray) -> Matches:
    return Matches(np.arange(len(starts)), starts)


def parent(forest: Forest, starts: np.ndarray) -> Matches:
    parents = forest.parents[starts]
    return itself(forest, parents).take(parents >= 0)


def all_children(forest: Forest, starts: np.ndarray) -> Matches:
    offsets = forest.first_children[starts]
    return _match_ranges(
        forest.by_depth, offsets, offsets + forest.child_counts[starts]
    )


def _filter_matches(
    selector: Selector, filter_fn: Callable[[Forest, Matches], np.ndarray]
) -> Selector:
    """Filter a selector's matches with `filter_fn`, which returns a boolean mask or an array of indices."""

    def select_filtered(forest, starts):
        matches = selector(forest, starts)
        return matches.take(np.asarray(filter_fn(forest, matches)))

    return select_filtered


def filter_by_name(name: str, selector: Selector = itself) -> Selector:
    """Keep the selected elements (by default, the start elements) that have the given name."""
    return _filter_matches(
        selector, lambda forest, matches: forest.has_name(matches.elements, name)
    )


def children(name: str) -> Selector:
    return filter_by_name(name, all_children)


def anywhere(name: str) -> Selector:
    return lambda forest, starts: _match_within_subtrees(
        forest, starts, forest.named(name)
    )


def named(pattern: str) -> Selector:
    """Select elements at any depth whose name fully matches a regular expression."""
    regex = re.compile(pattern)

    def select(forest, starts):
        name_mask = np.array(
            [regex.fullmatch(name) is not None for name in forest.names], bool
        )
        return _match_within_subtrees(
            forest, starts, np.flatnonzero(name_mask[forest.name_ids])
        )

    return select


def outside(name: str, *ancestors: str) -> Selector:
    """Select elements with the given name at any depth, excluding descendants of any of the `ancestors`."""

    def select(forest, starts):
        candidates = forest.named(name)
        ancestor_starts = np.sort(
            np.concatenate([forest.named(ancestor) for ancestor in ancestors])
        )
        ancestor_ends = np.sort(forest.ends[ancestor_starts])
        is_outside = ancestor_starts.searchsorted(
            candidates
        ) == ancestor_ends.searchsorted(candidates, "right")
        return _match_within_subtrees(forest, starts, candidates[is_outside])

    return select


def within(outer: Selector, *inner: Selector) -> Selector:
    """Chain selectors, applying each to the matches of the previous one."""

    def select(forest, starts):
        matches = outer(forest, starts)
        for selector in inner:
            matches = matches.then(forest, selector)
        return matches

    return select


def concat_selectors(*selectors: Selector) -> Selector:
    """Concatenate the matches for each start element in selector order rather than document order."""

    def select(forest, starts):
        matches = Matches(
            *map(
                np.concatenate,
                zip(*(selector(forest, starts) for selector in selectors)),
            )
        )
        return matches.take(matches.owners.argsort(kind="stable"))

    return select


def first(selector: Selector) -> Selector:
    return _filter_matches(
        selector,
        lambda forest, matches: matches.owners != np.append(-1, matches.owners[:-1]),
    )


def last(selector: Selector) -> Selector:
    return _filter_matches(
        selector,
        lambda forest, matches: matches.owners != np.append(matches.owners[1:], -1),
    )


def filter_by_child_text(
    selector: Selector, name: str, text: str | None = None
) -> Selector:
    """Keep the selected elements whose first `name` child has the given text, or any non-blank text if omitted."""

    def find_matching_indices(forest, matches):
        owners, elements = child(name)(forest, matches.elements)
        texts = forest.trimmed_texts.take(elements)
        return owners[
            np.asarray(
                pc.not_equal(texts, "") if text is None else pc.equal(texts, text)
            )
        ]

    return _filter_matches(selector, find_matching_indices)


def child(name: str) -> Selector:
    return first(children(name))


def members(name: str) -> Selector:
    """Select the `name` children of an element's first `{name}Collection` child."""
    return within(child(f"{name}Collection"), children(name))


def select_members(collections: Selector, name: str) -> Selector:
    """Select the `name` children of multiple, possibly nested, collections."""
    return _filter_matches(
        within(collections, children(name)),
        lambda forest, matches: np.lexsort(matches[::-1]),
    )


def find_first_matches(
    forest: Forest,
    starts: np.ndarray,
    paths: Sequence[tuple[str, ...]],
    start: Callable[[str], Selector] | None = None,
) -> np.ndarray:
    """Return the first match for each path and start element, or -1 if none. Shared prefixes are evaluated once.

    `..` selects the parent. `start` overrides the default child lookup for the first step of each path.
    """
    matches = {(): itself(forest, starts)}
    children_by_path = {}
    for path in sorted(
        {path[:length] for path in paths for length in range(1, len(path) + 1)}
    ):
        prefix, name = path[:-1], path[-1]
        if name == "..":
            matches[path] = matches[prefix].then(forest, parent)
        elif start and not prefix and name in forest.names:
            matches[path] = start(name)(forest, starts)
        else:
            if prefix not in children_by_path:
                children_by_path[prefix] = matches[prefix].then(forest, all_children)
            matches[path] = children_by_path[prefix].take(
                forest.has_name(children_by_path[prefix].elements, name)
            )
    first_matches = np.full((len(paths), len(starts)), -1)
    for row, (owners, elements) in zip(first_matches, map(matches.get, paths)):
        row[owners] = elements[owners.searchsorted(owners)]
    return first_matches
