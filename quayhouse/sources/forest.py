"""Columnar representation of the elements in a batch of XML files, parsed with the standard library."""

from collections.abc import Iterable
from functools import cached_property
from xml.etree.ElementTree import Element, ParseError, XMLParser, fromstring
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _reject_doctype(*declaration):
    raise expat.ExpatError("DOCTYPE")


def parse_tree(content: bytes | None) -> Element | None:
    """Parse UTF-8 XML 1.0 with namespaces and return the root element, or None if parsing fails.

    DOCTYPE declarations are rejected to prevent entity expansion.
    """
    # Expat would detect the encoding as UTF-16 if there were a null byte near the start.
    if not content or b"\0" in content[:4]:
        return None
    try:
        if b"<!DOCTYPE" in content:
            doctype_parser = expat.ParserCreate("utf-8")
            doctype_parser.StartDoctypeDeclHandler = _reject_doctype
            doctype_parser.Parse(content, True)
        return fromstring(content, XMLParser(encoding="utf-8"))
    except (expat.ExpatError, ParseError):
        return None


def take_rows(values: pa.Array, rows: np.ndarray) -> pa.Array:
    """Return the per-element values at the given row indices, with null for index -1."""
    return values.take(pa.array(rows, mask=rows < 0))


def _compute_subtree_ends(child_counts: np.ndarray) -> np.ndarray:
    """Return the exclusive end row of each element's subtree.

    This is the first later row at which the traversal has one fewer pending element than at the element's own row.
    """
    pending = np.cumsum(child_counts - 1)
    rows = np.arange(len(child_counts))
    sorted_keys = np.sort(pending * len(rows) + rows)
    return (
        sorted_keys[
            sorted_keys.searchsorted((pending - child_counts) * len(rows) + rows)
        ]
        % max(len(rows), 1)
        + 1
    )


class Forest:
    """Columnar XML trees with one row per element of each well-formed file, in document order (pre-order).

    The descendants of element `i` are therefore the rows in the half-open range `[i + 1, ends[i])`.
    `trimmed_texts` holds the text before each element's first child.
    """

    def __init__(self, contents: Iterable[bytes | None]):
        parsed_indices = []
        tags = []
        texts = []
        child_counts = []
        self.attributes: list[tuple[tuple[str, str], ...]] = []
        for file_index, root in enumerate(map(parse_tree, contents)):
            if root is not None:
                elements = list(root.iter())
                parsed_indices.append(file_index)
                tags += [element.tag for element in elements]
                texts += [element.text for element in elements]
                child_counts += map(len, elements)
                self.attributes += map(tuple, map(Element.items, elements))
        self.read_files = np.array(parsed_indices, np.int64)
        self.child_counts = np.array(child_counts, np.int64)
        self.trimmed_texts = pc.utf8_trim_whitespace(
            pa.array(texts, pa.string()).fill_null("")
        )

        self._tags = pa.array(tags, pa.string()).dictionary_encode()
        local_names = pc.replace_substring_regex(
            self._tags.dictionary, "(?s).*}", ""
        ).dictionary_encode()
        self.local_names = local_names.take(self._tags.indices)
        self.names = {
            name: name_id
            for name_id, name in enumerate(local_names.dictionary.to_pylist())
        }
        self.name_ids = self.local_names.indices.to_numpy().astype(
            np.min_scalar_type(len(self.names))
        )

        self.ends = _compute_subtree_ends(self.child_counts)
        self.depths = np.cumsum(
            1 - np.bincount(self.ends, minlength=len(self) + 1)[:-1], dtype=np.int32
        )
        self.roots = np.flatnonzero(self.depths == 1)

    def __len__(self) -> int:
        return len(self.child_counts)

    @cached_property
    def texts(self) -> pa.Array:
        """Like `trimmed_texts`, but null if blank."""
        return pc.if_else(pc.equal(self.trimmed_texts, ""), None, self.trimmed_texts)

    def root_namespaces(self) -> pa.Array:
        """Return the namespace of each root, or '' if it has none."""
        return pa.array(
            [
                tag.rpartition("}")[0][1:]
                for tag in self._tags.take(self.roots).to_pylist()
            ],
            pa.string(),
        )

    @cached_property
    def was_read(self) -> np.ndarray:
        """Mask of the elements whose text a shape has read. The extra last entry is for the sentinel index -1."""
        return np.zeros(len(self) + 1, bool)

    @cached_property
    def root_of(self) -> np.ndarray:
        return np.repeat(self.roots, self.ends[self.roots] - self.roots)

    @cached_property
    def numbers(self) -> np.ndarray:
        """Each element's position in its file, starting at 1 for the root."""
        return (np.arange(1, len(self) + 1) - self.root_of).astype(np.int32)

    @cached_property
    def by_depth(self) -> np.ndarray:
        """Row indices in breadth-first order, in which the children of consecutive elements are contiguous."""
        return self.depths.astype(
            np.min_scalar_type(self.depths.max(initial=0))
        ).argsort(kind="stable")

    @cached_property
    def parents(self) -> np.ndarray:
        """Each element's parent row, or -1 for a root.

        A first child directly follows its parent in document order, and its siblings follow it in `by_depth`.
        """
        is_first_child = (np.diff(self.depths, prepend=0) > 0)[self.by_depth]
        parents = np.empty(len(self), np.int64)
        parents[self.by_depth] = (self.by_depth[is_first_child] - 1)[
            is_first_child.cumsum() - 1
        ]
        return parents

    @cached_property
    def first_children(self) -> np.ndarray:
        """The offset in `by_depth` at which each element's children start."""
        counts = self.child_counts[self.by_depth]
        offsets = np.empty(len(self), np.int64)
        offsets[self.by_depth] = len(self.roots) + counts.cumsum() - counts
        return offsets

    def has_name(self, rows: np.ndarray | slice, name: str) -> np.ndarray:
        return self.name_ids[rows] == self.names.get(name, len(self.names))

    def named(self, name: str) -> np.ndarray:
        """Return the row indices with the given local name, in ascending order."""
        return np.flatnonzero(self.has_name(slice(None), name))
