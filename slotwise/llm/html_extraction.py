"""Extract the main text of a web page using tag-path ratios.

Article paragraphs share a tag path and have high text and punctuation density per node. Menus,
teasers and comments have little text, or spread it over many containers. For each page:

1. Sum text length and punctuation per path, and normalise by its node and container counts.
2. Smooth both ratios over the path tree, so that an article's headings, lists and tables benefit
   from the scores of its paragraphs, and its short sections from those of its long ones.
3. Combine the two ratios into one score, discounted by link density.
4. Keep the blocks of all paths that score close enough to the best path.

Elements marked as navigation, ads or other boilerplate get zero weight, and text near the headline
gets more weight. Pages are processed independently, so no shuffle is needed.

Based on Wu, Li, Hu and Wu, "Web news extraction via path ratios", CIKM 2013.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from slotwise.llm.blocks import apply_in_blocks
from slotwise.llm.html_blocks import HEADINGS, WRAPPERS, Block, TagPath, scan_page
from slotwise.llm.html_outline import (
    Outline,
    Scores,
    subtree_paths,
    outline_page,
    find_boilerplate_by_heading,
)
from slotwise.llm.text import to_valid_utf8

# A path is content if it reaches at least this fraction of the page's best score.
THRESHOLD = 0.35
# Decay factors for propagating a score out of a wrapper element, into a wrapper, into a wrapper
# inside an <article>, and to text placed directly in a wrapper without a paragraph.
OUT_OF_WRAPPER = 0.2
INTO_WRAPPER = 0.3
WITHIN_ARTICLE = 0.55
TO_BARE_TEXT = 0.3

# Article elements displayed apart from the prose, often inside their own wrapper.
DISPLAYS = frozenset("blockquote figure pre table".split())
# Sentence punctuation in Latin, Arabic, Devanagari and East Asian scripts.
PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")


@dataclass(slots=True)
class _PathTotals:
    nodes: int = 0
    chars: int = 0
    prose_chars: int = 0
    punctuation: int = 0


def _unwrap_paragraphs(
    paths: list[TagPath], blocks: list[Block]
) -> tuple[list[Block], dict[TagPath, TagPath]]:
    """Merge siblings that each wrap a single block into one path, since they act as paragraphs.

    Also returns a mapping from each merged path to its container element.
    """
    block_counts = Counter(block.path for block in blocks)
    for path in reversed(paths[1:]):
        block_counts[path.parent] += block_counts[path]
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        containers[path] = path if block_counts[path] > 1 else containers[path.parent]

    first_paths = {}
    merged_blocks = []
    merged_containers = {}
    for path, text, link_chars in blocks:
        first = first_paths.setdefault(
            (containers[path], path.kind, 2 * link_chars > len(text)), path
        )
        merged_blocks.append(Block(first, text, link_chars))
        if first is not path:
            merged_containers[first] = containers[path]
    return merged_blocks, merged_containers


def _path_totals(blocks: list[Block]) -> dict[TagPath, _PathTotals]:
    totals = defaultdict(_PathTotals)
    for path, text, link_chars in blocks:
        total = totals[path]
        total.nodes += 1
        total.chars += len(text)
        total.prose_chars += len(text) - (0 if path.tag == "h1" else link_chars)
        total.punctuation += len(PUNCTUATION.findall(text))
    return dict(totals)


def _smooth_scores(
    paths: list[TagPath],
    containers: dict[TagPath, TagPath],
    sections: set[TagPath],
    ratios: Scores,
) -> Scores:
    """Assign each path the highest ratio of any path, decayed by the wrappers between them."""
    in_article = subtree_paths(paths, {path for path in paths if path.tag == "article"})

    def is_boundary(path: TagPath) -> bool:
        if path in sections:
            return False
        return (
            path.tag == "article" if path.parent in in_article else path.tag in WRAPPERS
        )

    def get_inward_decay(path: TagPath) -> float:
        child_tags = {child.tag for child in path.children.values()}
        is_passthrough = (
            path.tag not in WRAPPERS or path.tag == "td" or path in sections
        )
        if is_passthrough or (child_tags and child_tags <= DISPLAYS):
            return 1.0
        return INTO_WRAPPER if is_boundary(path) else WITHIN_ARTICLE

    smoothed = dict.fromkeys(paths, 0.0) | ratios
    for path, container in containers.items():
        smoothed[container] = max(smoothed[container], ratios.get(path, 0.0))
    for path in reversed(paths[1:]):
        propagated = smoothed[path] * (OUT_OF_WRAPPER if is_boundary(path) else 1)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * get_inward_decay(path)
        )
    bare_text_paths = {path for path in ratios if path.tag == "div"} - sections
    return {
        path: max(
            ratio, smoothed[path] * (TO_BARE_TEXT if path in bare_text_paths else 1)
        )
        for path, ratio in ratios.items()
    }


def _path_scores(
    paths: list[TagPath],
    containers: dict[TagPath, TagPath],
    totals: dict[TagPath, _PathTotals],
    outline: Outline,
) -> Scores:
    weights = outline.weights
    kind_counts = Counter(path.kind for path in totals)
    text_ratios, punctuation_ratios = {}, {}
    for path, total in totals.items():
        if weights[path]:
            # Geometric mean of the raw sum and the average per node and container.
            scale = weights[path] / math.sqrt(total.nodes * kind_counts[path.kind])
            text_ratios[path] = scale * total.prose_chars
            punctuation_ratios[path] = scale * (total.punctuation + 1)

    body_paths = (path for path in text_ratios if path.tag not in HEADINGS)
    sections = outline.sections(max(body_paths, key=text_ratios.get, default=paths[0]))
    text = _smooth_scores(paths, containers, sections, text_ratios)
    punctuation = _smooth_scores(paths, containers, sections, punctuation_ratios)
    prose_ratios = {
        path: total.prose_chars / total.chars for path, total in totals.items()
    }
    return {
        path: math.sqrt(text[path] * punctuation[path]) * prose_ratios[path]
        for path in text
    }


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the content blocks of a page in document order, one per line."""
    paths, blocks = scan_page(html)
    flagged = find_boilerplate_by_heading(blocks)
    blocks, containers = _unwrap_paragraphs(paths, blocks)
    totals = _path_totals(blocks)
    prose = {path: total.prose_chars for path, total in totals.items()}
    nodes = {path: total.nodes for path, total in totals.items()}
    scores = _path_scores(
        paths, containers, totals, outline_page(paths, prose, nodes, flagged)
    )
    min_score = threshold * max(scores.values(), default=0)
    content = {
        path for path, score in scores.items() if score >= min_score and score > 0
    }

    candidates = [block for block in blocks if scores.get(block.path)]
    # Keep a heading that directly precedes content, regardless of their wrappers.
    for next_block, block in pairwise(reversed(candidates)):
        if (
            block.path.tag in HEADINGS
            and next_block.path in content
            and next_block.path.tag != "h1"
        ):
            content.add(block.path)
    return "\n".join(block.text for block in candidates if block.path in content)


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract the article text from a column of HTML pages, removing markup and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` ends a block. Null, empty and boilerplate-only pages yield an empty
    string. Text without markup is treated as a single block.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, threshold) for page in pages.to_pylist()]
        )

    return apply_in_blocks(extract_batch, "string", to_valid_utf8(html))
