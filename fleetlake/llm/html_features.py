"""Per-node markup, text and position features for the main text extraction model."""

import re

import numpy as np

from fleetlake.llm.arrays import sizes_to_offsets
from fleetlake.llm.html_tree import BLOCK_TAGS, ROOT, TEXT, Forest
from fleetlake.llm.tree_model import ForestTopology

# A categorical feature: its value for each node, and its cardinality.
_CategoricalFeature = tuple[np.ndarray, int]

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate([ROOT, TEXT, *BLOCK_TAGS])}

# Keywords in element names (class, id, etc.), grouped by the role they suggest. The first matching group is used.
_NAME_GROUPS = (
    "comments?|commentlist|disqus|discussion|reply|replies|respond|responses?|feedback|reactions?",
    "ads?|adverts?|advertisement|advertising|adsbygoogle|adslot|banner|promo|promoted|sponsor|sponsored|"
    "cookies?|consent|gdpr|notice|alert|popup|modal|overlay|dialog|newsletter|subscribe|signup|login|paywall|"
    "share|sharing|social|related|recommended|popular|trending|teaser|disclaimer",
    "nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toolbar|topbar|sidebar|side|aside|rail|widgets?|"
    "complementary|footer|foot|contentinfo|copyright|legal|search|tags|byline|meta|author|masthead",
    "header|head|top|bottom",
    "article|content|entry|post|story|main|body|text|prose|title|headline",
)
_NAME_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{keywords})(?![a-z])") for keywords in _NAME_GROUPS
]
_ASIDE_GROUPS = (1, 2, 3)
_EDGE_GROUP = 4
_CONTENT_GROUP = 5
# Names such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|no|is|tag|category)[-_]\S+")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_BOILERPLATE_PHRASES = re.compile(
    r"©|all rights reserved|cookies|privacy policy|^advert|^sponsored|^subscribe|^sign up|^share|^related|"
    r"^read (?:more|also)|^(?:\d+ )?comments?\b|^leave a|(?:says|wrote):"
)
_PHRASE_CHARS = 240

_ASIDE_TAGS = "aside dialog footer form menu nav search".split()
_CONTAINER_TAGS = [
    ROOT,
    *"article aside center dialog div footer form header main nav section td".split(),
]


def _match_name_group(names: str) -> int:
    words = _MODIFIER.sub(" ", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
    return next(
        (
            group
            for group, pattern in enumerate(_NAME_PATTERNS, 1)
            if pattern.search(words)
        ),
        0,
    )


class PageFeatures:
    """Topology and node features of a ``Forest``. ``features[feature, node]`` is an index from 0 to ``count`` - 1.

    Many features are relative to the page's *body*, a heuristic estimate of the element that contains the article's
    paragraphs.
    """

    def __init__(self, forest: Forest) -> None:
        parents = np.array(forest.parents, np.int64)
        self.trees = ForestTopology(parents, np.array(forest.depths, np.int64))
        self.roots = np.array(forest.roots, np.int64)
        self.page = np.cumsum(parents < 0) - 1
        self._forest = forest
        self._nodes = np.arange(len(parents))
        self._parent = np.where(parents < 0, self._nodes, parents)
        self._tags = np.array([_TAG_IDS[tag] for tag in forest.tags], np.int64)
        groups = {names: _match_name_group(names) for names in set(forest.names)}
        self._group = np.array([groups[names] for names in forest.names], np.int64)
        self._own_links = np.array(forest.link_chars)
        self._own_prose = np.array(list(map(len, forest.texts))) - self._own_links
        self.is_text = self._has_tag(TEXT)

        self._marks = np.column_stack(
            [self._has_tag("article", "main"), self._group == _CONTENT_GROUP]
        )
        is_aside = self._named_asides()
        self._body = self._likely_body(is_aside)
        self._holds_body = self.trees.gathered(self._nodes == self._body) > 0
        # Ignore boilerplate hints on the body and its ancestors, so that they do not count against the body.
        self._is_aside = is_aside & ~self._holds_body
        self._set_aside = self.trees.inherited(self._is_aside) > 0
        self._role = np.select([self.is_text, self._holds_body], [0, 1], 2)

        features = [*self._markup_kinds(), *self._place_kinds(), *self._text_kinds()]
        offsets = sizes_to_offsets(
            np.array([cardinality for _, cardinality in features])
        )
        self.features = np.stack(
            [offset + values for offset, (values, _) in zip(offsets, features)]
        )
        self.count = int(offsets[-1])

    def _markup_kinds(self) -> list[_CategoricalFeature]:
        return [
            (self._tags + len(_TAG_IDS) * self._holds_body, 2 * len(_TAG_IDS)),
            (np.where(self._holds_body, 0, self._group), len(_NAME_GROUPS) + 1),
            (self._is_aside + 2 * self._set_aside, 4),
        ]

    def _place_kinds(self) -> list[_CategoricalFeature]:
        is_body = self._nodes == self._body
        in_article = (
            self.trees.inherited(is_body | self._body_twins()) > 0
        ) & ~self._set_aside
        conditions = [
            self._set_aside,
            is_body,
            self._holds_body,
            in_article,
            self._nodes < self._body,
        ]
        relation = np.select(conditions, range(5), 5)
        has_title = self.trees.gathered(self._has_tag("h1") & ~self._set_aside) > 0
        # 0 if no element containing the body is marked as content, 1 inside the nearest such element, 2 outside it.
        by_tag, by_name = (
            np.where(
                n_markers[self._body] == 0, 0, 1 + (n_markers < n_markers[self._body])
            )
            for n_markers in self.trees.inherited(
                self._marks & self._holds_body[:, None]
            ).T
        )
        return [
            (relation + 6 * self.is_text, 12),
            (relation + 6 * has_title, 12),
            (by_tag + 3 * by_name + 9 * has_title, 18),
            (self._title_role() + 3 * self._holds_body, 6),
        ]

    def _text_kinds(self) -> list[_CategoricalFeature]:
        """Compute text length, link density and form control features per subtree, excluding content in asides."""
        counts = np.column_stack(
            [self._own_prose, self._own_links, self._forest.controls, self.is_text]
        )
        prose, links, controls, blocks = self.trees.gathered(
            counts * ~self._set_aside[:, None]
        ).T
        is_boilerplate = [
            len(text) < _PHRASE_CHARS and _BOILERPLATE_PHRASES.search(text.lower())
            for text in self._forest.texts
        ]
        return [
            (
                np.digitize(prose / np.maximum(blocks, 1), [1, 25, 80, 200])
                + 5 * self._role,
                15,
            ),
            (
                np.digitize(
                    links / np.maximum(prose + links, 1), [0.01, 0.35, 0.7, 0.9]
                )
                + 5 * self._role,
                15,
            ),
            (
                np.digitize(
                    prose / np.maximum(prose[self._body], 1), [0.1, 0.5, 1, 1.15, 2]
                )
                + 6 * self._role,
                18,
            ),
            ((controls > 0) + 2 * self._role, 6),
            (np.array(is_boilerplate, bool), 2),
        ]

    def _has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self._tags, [_TAG_IDS[tag] for tag in tags])

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the highest-scoring node of its page. Ties go to the first in document order."""
        return np.lexsort((-scores, self.page))[self.roots][self.page]

    def _named_asides(self) -> np.ndarray:
        """Return a mask of asides: elements whose tag or name indicates that they are not part of the article."""
        prose, n_landmarks = self.trees.gathered(
            np.column_stack([self._own_prose, self._has_tag("h1", "main")])
        ).T
        # Some sites wrap the whole page in a form, or name a wrapper after a sidebar that it also contains.
        wraps_page = (n_landmarks > 0) & (prose >= 0.4 * prose[self.roots][self.page])
        return (
            self._has_tag(*_ASIDE_TAGS) | np.isin(self._group, _ASIDE_GROUPS)
        ) & ~wraps_page

    def _likely_body(self, is_aside: np.ndarray) -> np.ndarray:
        """Find each page's container with the most non-link text in its own paragraphs, weighted by ancestor hints."""
        is_unlikely = is_aside | self._has_tag("header") | (self._group == _EDGE_GROUP)
        n_unlikely, n_tag_hints, n_name_hints = self.trees.inherited(
            np.column_stack([is_unlikely, self._marks])
        ).T
        weights = (
            0.03**n_unlikely
            * np.where(n_tag_hints > 0, 30, 1)
            * np.where(n_name_hints > 0, 3, 1)
        )
        container = np.where(self._has_tag(*_CONTAINER_TAGS), self._nodes, -1)
        for nodes in self.trees.levels:
            container[nodes] = np.where(
                container[nodes] < 0, container[self._parent[nodes]], nodes
            )
        own_score = np.bincount(container, self._own_prose * weights, len(container))
        # A container whose paragraphs are each nested in another container receives part of their score.
        child_score = np.bincount(
            container[self._parent],
            own_score * (self._parent != self._nodes),
            len(container),
        )
        has_title = np.bincount(container, self._has_tag("h1"), len(container)) > 0
        return self._best(
            np.where(
                has_title,
                3 * own_score + 0.6 * child_score,
                own_score + 0.6 * child_score,
            )
        )

    def _body_twins(self) -> np.ndarray:
        """Siblings of the body with its tag and names: the body in several parts."""
        vocab, body = {"": 0}, self._body
        name_ids = np.array(
            [vocab.setdefault(names, len(vocab)) for names in self._forest.names],
            np.int64,
        )
        is_match = (
            (name_ids == name_ids[body])
            & (self._tags == self._tags[body])
            & ((name_ids > 0) | self._has_tag("section"))
        )
        return is_match & (self._parent == self._parent[body]) & ~self._holds_body

    def _title_role(self) -> np.ndarray:
        """Return 1 for the ``h1`` nearest the body and its descendants, 2 for its ancestors, and 0 otherwise."""
        is_heading = self._has_tag("h1") & ~self._set_aside
        is_title = is_heading & (
            self._nodes
            == self._best(is_heading / (1 + np.abs(self._nodes - self._body - 1)))
        )
        return np.where(
            self.trees.inherited(is_title) > 0,
            1,
            2 * (self.trees.gathered(is_title) > 0),
        )
