"""Numeric features for DOM nodes, independent of the language and wording of their text."""

from collections.abc import Iterable

import numpy as np

from airledger.llm.batches import offsets_to_segment_ids
from airledger.llm.extraction.dom import TOKEN_BITS, Forest, Mark

_BOILERPLATE_MARKS = (
    Mark.FURNITURE,
    Mark.NAMED_FURNITURE,
    Mark.NAMED_COMMENTS,
    Mark.FORM,
    Mark.HINT_IN_CLASS,
)
_NON_WRAPPER_MARKS = (Mark.FURNITURE, Mark.NAMED_COMMENTS)
_HEADER_MARKS = (Mark.HEADER, Mark.NAMED_HEADER)
_CONTENT_MARKS = (Mark.ARTICLE, Mark.MAIN, Mark.NAMED_CONTENT)


class Nodes:
    """DOM nodes for a batch of pages, stored as parallel arrays. A null page has only a root node."""

    def __init__(self, pages: Iterable[str | None]):
        forest = Forest()
        for html in pages:
            forest.add_page(html or "")
        self.runs = {
            run: (block_id, "".join(fragments))
            for run, (block_id, fragments) in forest.runs.items()
        }
        self.parent = np.array(forest.parent)
        self.end = np.array(forest.end)
        self._marks = np.array(forest.marks)
        self._tokens = np.array(forest.tokens)
        self.number = np.arange(len(self.parent))
        self.roots = np.array(forest.roots)
        self.page = offsets_to_segment_ids(np.append(self.roots, len(self.parent)))
        self.depth = self.above(np.ones(len(self.parent))).astype(np.int64) - 1
        self.is_run = self._marked(Mark.RUN)
        self.holds_labelled = self.below(self.is_run & np.array(forest.is_labelled)) > 0
        self._chars = np.zeros(len(self.parent))
        self._chars[list(self.runs)] = [
            len(text.strip()) for _, text in self.runs.values()
        ]
        self._link_chars, self._tags = (
            np.array(forest.link_chars),
            np.array(forest.inline_tags) + ~self.is_run,
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parent, root = self.parent, self.roots[self.page]
        element = np.where(self.is_run, parent, self.number)
        non_link_chars = np.maximum(self._chars - self._link_chars, 0)
        chars = self.below(self._chars)
        prose_chars = self.below(non_link_chars)
        prose_ratio = prose_chars / (prose_chars[root] + 1)
        link_density = self.below(self._link_chars) / (chars + 1)
        density_features = [
            chars,
            prose_ratio,
            link_density,
            chars / (self.below(self._tags) + 1),
            self.below(self.is_run),
        ]

        has_headline = self.below(self._marked(Mark.HEADLINE)) > 0
        has_content = self.below(self._marked(*_CONTENT_MARKS)) > 0
        # A page-level wrapper is not boilerplate, even if it is a form or has a name like "right-sidebar".
        is_wrapper = has_headline & (prose_ratio > 0.3) | has_content & (
            prose_ratio > 0.7
        ) & ~self._marked(*_NON_WRAPPER_MARKS)
        boilerplate_depth = self.above(self._marked(*_BOILERPLATE_MARKS) & ~is_wrapper)
        header_depth = self.above(self._marked(*_HEADER_MARKS))
        content_chars = non_link_chars * (boilerplate_depth == 0) * (header_depth == 0)
        content_ratio = self.below(content_chars) / (
            self.below(content_chars)[root] + 1
        )
        # The top candidate is the element with the most content text, either directly or in its child paragraphs.
        element_chars = np.bincount(element, content_chars, len(parent))
        is_paragraph = self.below(self.is_run) == 1
        top_candidate = self._best(
            np.bincount(
                np.where(is_paragraph, parent, self.number), element_chars, len(parent)
            )
        )
        candidate_distance = self._levels_from(top_candidate)[0]
        heading_weight = 4 * self._marked(Mark.HEADLINE) + self._marked(Mark.HEADING)
        headline = self._best(
            heading_weight
            * (boilerplate_depth == 0)
            * (1.2 - link_density)
            / (1 + candidate_distance)
        )

        rows = [
            self.is_run,
            self.depth,
            boilerplate_depth,
            content_ratio,
            content_ratio[parent],
            content_ratio[parent[element]],
        ]
        rows += [
            feature[nodes]
            for feature in density_features
            for nodes in (self.number, parent[element])
        ]
        rows += [self._marked(mark)[element] for mark in Mark if mark != Mark.RUN]
        rows += [self._tokens[element] >> bit & 1 for bit in range(TOKEN_BITS)]
        rows += [self.above(self._marked(mark)) for mark in Mark if mark >= Mark.LIST]
        rows += [
            self._levels_from(top_candidate)[1]
            - self.above(self._marked(Mark.LIST, Mark.SECTION, Mark.RUN))
        ]
        rows += [
            has_headline,
            has_content,
            *(self.below(self._marked(mark))[root] for mark in _CONTENT_MARKS),
        ]
        for anchor in (top_candidate, headline):
            rows += [
                *self._levels_from(anchor),
                np.sign(self.number - anchor),
                content_ratio[anchor],
            ]
            rows += [
                self.above(self._marked(mark))[anchor] - self.above(self._marked(mark))
                for mark in _CONTENT_MARKS
            ]
        rows += [
            candidate_distance - candidate_distance[headline],
            np.sign(self.number - headline)
            * np.sign(self.end[top_candidate] - self.number),
        ]
        return np.array(
            [*rows, *self._sibling_features(element, chars, link_density)], np.float32
        )

    def _marked(self, *marks: Mark) -> np.ndarray:
        return self._marks & sum(1 << mark for mark in marks) != 0

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page. Ties go to the first node."""
        is_best = scores == np.maximum.reduceat(scores, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_best, self.number, len(scores)), self.roots
        )[self.page]

    def _levels_from(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from the page's anchor and from each node to their lowest common ancestor."""
        common_depth = self.above((self.number <= anchor) & (anchor < self.end)) - 1
        return self.depth[anchor] - common_depth, self.depth - common_depth

    def _sibling_features(
        self, element: np.ndarray, chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        num_nodes, parent = len(self.parent), self.parent
        sibling_counts = np.bincount(parent, minlength=num_nodes)[parent]
        sibling_means = [
            np.bincount(parent, values, num_nodes)[parent] / sibling_counts
            for values in (self._marked(Mark.PARAGRAPH), chars)
        ]
        left_siblings = np.flatnonzero(self.end < self.end[parent])
        neighbour_features = np.full((4, num_nodes), -1.0)
        neighbour_features[:2, left_siblings] = (
            chars[self.end[left_siblings]],
            link_density[self.end[left_siblings]],
        )
        neighbour_features[2:, self.end[left_siblings]] = (
            chars[left_siblings],
            link_density[left_siblings],
        )
        relative_position = (self.number - parent) / (self.end[parent] - parent)
        return [
            values[element]
            for values in (
                sibling_counts,
                relative_position,
                *sibling_means,
                *neighbour_features,
            )
        ]
