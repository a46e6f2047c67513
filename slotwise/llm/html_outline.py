"""Locate a page's article and the surrounding boilerplate from its markup."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

from slotwise.llm.html_blocks import HEADINGS, Block, TagPath

# The content root is the headline's nearest ancestor with over HOME_PROSE times its text and over
# HOME_SHARE of the page's text. Paths outside it are down-weighted to AWAY_FROM_HEADLINE.
HOME_PROSE = 3
HOME_SHARE = 0.08
AWAY_FROM_HEADLINE = 0.15
# Minimum paragraphs on one path for an element inside <main> to qualify as the content root.
CONTENT_ROOT_PARAGRAPHS = 3

BOILERPLATE_ELEMENTS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
LANDMARKS = ("h1", "article", "main")
ASIDE_ELEMENTS = frozenset("aside dialog footer nav".split())
# Common headings of comment and teaser sections, in English, German, French and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:readers?'? |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.I,
)

Scores = dict[TagPath, float]


class Outline(NamedTuple):
    """Path weights, from 0 (boilerplate) to 1, and the headline's ancestor chain (``spine``)."""

    weights: Scores
    spine: list[TagPath]

    def sections(self, best_path: TagPath) -> set[TagPath]:
        """Return the repeated wrappers that split the article body, one containing ``best_path``.

        Excludes wrappers of the same kind as a headline ancestor, which are page regions, and divs
        without a class, which carry no signal.
        """
        if not self.spine:
            return set()
        wrappers = (
            p
            for p in _self_and_ancestors(best_path)
            if p.tag == "section" or (p.tag == "div" and p.classes)
        )
        kinds = {p.kind for p in wrappers} - {p.kind for p in self.spine}
        candidates = [
            p for p, weight in self.weights.items() if p.kind in kinds and weight == 1
        ]
        counts = Counter(p.kind for p in candidates)
        return {p for p in candidates if counts[p.kind] > 1}


def _self_and_ancestors(path: TagPath | None) -> Iterator[TagPath]:
    while path is not None:
        yield path
        path = path.parent


def subtree_paths(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all their descendants."""
    found = set(roots)
    found.update(path for path in paths if path.parent in found)
    return found


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def _is_boilerplate(path: TagPath) -> bool:
    return (
        path.is_hidden or path.tag in BOILERPLATE_ELEMENTS or path.is_labelled_furniture
    )


def _find_landmark(
    paths: list[TagPath], prose: Scores, flagged: set[TagPath], in_article: set[TagPath]
) -> TagPath | None:
    """Return the most likely headline, falling back to an ``<article>`` or ``<main>`` element."""
    excluded = subtree_paths(
        paths, {p for p in flagged if p.is_hidden or p.tag in ASIDE_ELEMENTS}
    )
    in_flagged = subtree_paths(paths, flagged)

    def sort_key(path: TagPath) -> tuple:
        is_headline = path.tag == "h1"
        size = prose[path.parent if is_headline else path]
        is_article_headline = is_headline and path in in_article
        return (
            not is_article_headline,
            path in in_flagged,
            LANDMARKS.index(path.tag),
            -size,
        )

    candidates = (
        p for p in paths if p.tag in LANDMARKS and prose[p] and p not in excluded
    )
    return min(candidates, key=sort_key, default=None)


def find_boilerplate_by_heading(blocks: list[Block]) -> set[TagPath]:
    """Return the wrappers that start with a boilerplate heading such as "12 comments"."""
    seen, boilerplate = set(), set()
    for path, text, _ in blocks:
        new_paths = list(takewhile(lambda p: p not in seen, _self_and_ancestors(path)))
        seen.update(new_paths)
        if (
            path.tag in HEADINGS
            and path.tag != "h1"
            and BOILERPLATE_HEADING.fullmatch(text)
        ):
            # A heading at the very start of the page is the page title, not boilerplate.
            if new_paths and new_paths[-1].parent is not None:
                boilerplate.update(p for p in new_paths if p.tag in ("div", "section"))
    return boilerplate


def _refine_boilerplate(
    flagged: set[TagPath], prose: Scores, ancestors: list[TagPath], container: TagPath
) -> set[TagPath]:
    """Refine the paths flagged as boilerplate using the article's location."""
    landmark, root = ancestors[0], ancestors[-1]
    has_headline = landmark.tag == "h1" and _is_article(container)
    # A label such as "sidebar-layout" on an ancestor of the article does not make it boilerplate.
    if has_headline or landmark.tag == "main":
        flagged = flagged - set(ancestors)
    elif landmark not in flagged:
        enclosing = {
            p
            for p in ancestors
            if 2 * prose[p] > prose[root] and prose[p] >= prose[container]
        }
        flagged = flagged - enclosing
    if has_headline and container.tag == "article":
        # Any other <article> is a comment on this one, or a teaser.
        return flagged | ({p for p in prose if p.tag == "article"} - set(ancestors))
    if landmark.tag == "article":
        # Keep the article's <header>: it contains the headline, even though that is not an <h1>.
        with_heading = {
            p.parent for p in prose if p.tag in HEADINGS and not p.parent.is_hidden
        }
        return flagged - {
            p for p in with_heading if p.tag == "header" and p.parent is landmark
        }
    return flagged


def outline_page(
    paths: list[TagPath],
    prose_chars: Mapping[TagPath, int],
    node_counts: Mapping[TagPath, int],
    flagged_by_heading: set[TagPath],
) -> Outline:
    """Weight paths by boilerplate markup, ``flagged_by_heading`` and distance from the headline."""
    root = paths[0]
    prose = {path: prose_chars.get(path, 0) for path in paths}
    paragraphs = Counter(
        {path: n for path, n in node_counts.items() if path.tag in ("p", "div")}
    )
    for path in reversed(paths[1:]):
        prose[path.parent] += prose[path]
        paragraphs[path.parent] = max(paragraphs[path.parent], paragraphs[path])
    flagged = flagged_by_heading | set(filter(_is_boilerplate, paths))
    in_article = subtree_paths(paths, set(filter(_is_article, paths)))
    landmark = _find_landmark(paths, prose, flagged, in_article) or root
    ancestors = list(_self_and_ancestors(landmark))
    has_headline = landmark.tag == "h1" and landmark in in_article

    prose_threshold = max(HOME_PROSE * prose[landmark], HOME_SHARE * prose[root])
    candidates = [p for p in ancestors if prose[p] > prose_threshold] or [root]
    container = core = next(filter(_is_article, ancestors), candidates[0])
    if has_headline and container.tag == "main":
        core = next(
            (p for p in candidates if paragraphs[p] >= CONTENT_ROOT_PARAGRAPHS),
            container,
        )

    boilerplate = subtree_paths(
        paths, _refine_boilerplate(flagged, prose, ancestors, container)
    )
    if landmark is root or landmark in boilerplate:
        return Outline({p: float(p not in boilerplate) for p in paths}, [])
    default = (
        0.0
        if has_headline and prose[container] > prose[landmark]
        else AWAY_FROM_HEADLINE
    )
    in_core = subtree_paths(paths, {core})
    weights = {
        p: 1.0 if p in in_core else AWAY_FROM_HEADLINE
        for p in subtree_paths(paths, {container})
    }
    return Outline(
        {p: 0.0 if p in boilerplate else weights.get(p, default) for p in paths},
        ancestors,
    )
