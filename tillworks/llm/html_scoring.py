"""Score a page's containers by how likely each is to hold the main article."""

import re
from itertools import accumulate
from typing import NamedTuple

from tillworks.llm.html_blocks import (
    BOILERPLATE_WORDS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
)

# Tag names and class or id keywords that identify articles, content containers and headers.
_ARTICLE_WORDS = set("article entry post story".split())
_CONTENT_WORDS = {*_ARTICLE_WORDS, *"body content main text".split()}
_HEADER_WORDS = {"head", "header"}

# Headings that identify the boilerplate sections after an article, even when their class names are uninformative.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]* (?:
        (?:readers?'?\ |user\ |no\ )? (?:comments?|replies|kommentare?|commentaires?|comentarios?)
        | leave\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like
        | share\ this(?:\ \w+)? | advertisement | sponsored\ (?:content|links)
    ) [\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)

# Maximum number of steps in a path, counting back from the container.
_MAX_PATH_DEPTH = 6

# Maximum number of blocks by which a headline may precede the article's body container.
_MAX_HEADLINE_DISTANCE = 3


class Container(NamedTuple):
    """A candidate article container and the block ranges (start, exclusive end) to extract from it."""

    path: str
    score: float
    has_headline: bool
    ranges: list[tuple[int, int]]


def score_page(html: str) -> tuple[list[str], list[Container]]:
    """Return a page's non-boilerplate blocks and one candidate per tag-class path, sorted by descending score.

    A container's score is the length of its non-link text. Text in a nested multi-block container gets half weight,
    which favours the closest ancestor of the most text. Content keywords and a leading headline boost the score.
    """
    blocks, elements = _remove_boilerplate(*parse_page(html))
    text_chars = _prefix_sums(len(block.text) - block.link_chars for block in blocks)
    weighted_chars = {
        element: text_chars[element.end] - text_chars[element.start]
        for element in elements
    }
    for element in reversed(elements[1:]):
        weight = (
            0.5
            if element.tag in CONTAINER_TAGS and element.end - element.start > 1
            else 1
        )
        weighted_chars[element.parent] += weight * weighted_chars[element] - (
            text_chars[element.end] - text_chars[element.start]
        )

    paths, candidates = {None: ()}, {}
    for element in elements:
        paths[element] = (*paths[element.parent], element.step)[-_MAX_PATH_DEPTH:]
        if element.parent and element.tag not in CONTAINER_TAGS:
            continue
        if element.tag == "article":
            score = 2.0 * (text_chars[element.end] - text_chars[element.start])
        else:
            score = weighted_chars[element] * (
                1.5 if element.words & _CONTENT_WORDS else 1.0
            )
        headline = _find_headline(element, blocks)
        start, score = (
            (element.start, score)
            if headline is None
            else (min(headline, element.start), 2 * score)
        )
        candidate = Container(
            ">".join(paths[element]),
            score,
            headline is not None,
            [(start, element.end)],
        )
        candidates[candidate.path] = _merge_containers(
            candidates.get(candidate.path), candidate, element
        )
    # Break score ties in favour of the last candidate, which is the innermost.
    return [block.text for block in blocks], sorted(
        candidates.values(), key=lambda candidate: candidate.score
    )[::-1]


def _remove_boilerplate(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[Block], list[Element]]:
    """Drop menus and elements with boilerplate hints, unless they wrap the article, and reindex the remainder."""
    chars = _prefix_sums(len(block.text) for block in blocks)
    link_chars = _prefix_sums(block.link_chars for block in blocks)
    links = _prefix_sums(block.links for block in blocks)
    headlines = _prefix_sums(block.tag == "h1" for block in blocks)
    main_wrappers = set()
    for element in reversed(elements):
        has_all_headlines = (
            0 < headlines[element.end] - headlines[element.start] == headlines[-1]
        )
        if (
            element.role == "main"
            or (element.role == "article" and has_all_headlines)
            or element in main_wrappers
        ):
            main_wrappers |= {element, element.parent}

    article_elements = set()
    dropped = set()
    keep_mask = [True] * len(blocks)
    for element in elements[1:]:
        start, end = element.start, element.end
        size = chars[end] - chars[start]
        if (
            element.parent in article_elements
            or element.role == "main"
            or element.words & _ARTICLE_WORDS
        ):
            article_elements.add(element)
        has_hints = _has_boilerplate_hints(element, blocks, element in article_elements)
        has_article = (
            headlines[end] > headlines[start] or element.tag == "form"
        ) and end - start > 1
        is_wrapper = element in main_wrappers or (
            has_article and size > (0.8 if element.tag == "form" else 0.5) * chars[-1]
        )
        # A paragraph or cell can legitimately be a single link, but a link-only div or section is a menu or an ad.
        min_links = (
            1
            if element.tag in ("div", "section") and headlines[end] == headlines[start]
            else 3
        )
        is_menu = (
            links[end] - links[start] >= min_links
            and link_chars[end] - link_chars[start] > 0.8 * size
        )
        if element.parent in dropped:
            dropped.add(element)
        elif (
            is_menu or (has_hints and element.tag not in HEADING_TAGS)
        ) and not is_wrapper:
            dropped.add(element)
            keep_mask[start:end] = [False] * (end - start)

    new_indices = _prefix_sums(keep_mask)
    elements = [element for element in elements if element not in dropped]
    for element in elements:
        element.start, element.end = (
            new_indices[element.start],
            new_indices[element.end],
        )
    return [block for block, keep in zip(blocks, keep_mask) if keep], elements


def _has_boilerplate_hints(
    element: Element, blocks: list[Block], in_article: bool
) -> bool:
    """Check an element's opening heading for boilerplate hints, then its tag, role, classes and id.

    Article sections named after their own heading, such as ``side-effects``, are exempt from the keyword check.
    """
    first = (
        blocks[element.start]
        if element.tag in CONTAINER_TAGS and element.start < element.end
        else None
    )
    if first and first.tag in HEADING_TAGS and first.tag != "h1":
        if _BOILERPLATE_HEADING.fullmatch(first.text):
            return True
        title_words = re.findall("[a-z]+", first.text.lower())
        if (
            in_article
            and len(title_words) > 1
            and element.step.lower() == f"section.{'-'.join(title_words)}"
        ):
            return False
    return bool(
        element.words & BOILERPLATE_WORDS
        or (element.words & _HEADER_WORDS and not in_article)
    )


def _find_headline(element: Element, blocks: list[Block]) -> int | None:
    """Return the index of the ``h1`` that opens a container or, if it has no opening heading, closely precedes it."""
    if element.start == element.end:
        return None
    lookback = (
        0 if blocks[element.start].tag in HEADING_TAGS else _MAX_HEADLINE_DISTANCE
    )
    indices = range(
        max(element.start - lookback, 0), min(element.start + 2, element.end)
    )
    return next(
        (index for index in reversed(indices) if blocks[index].tag == "h1"), None
    )


def _merge_containers(
    existing: Container | None, candidate: Container, element: Element
) -> Container:
    """Merge disjoint containers with the same path if they are named or are sections; otherwise keep the best one."""
    if existing is None:
        return candidate
    if (element.step != element.tag or element.tag == "section") and existing.ranges[
        -1
    ][1] <= element.start:
        existing.ranges.append((element.start, element.end))
        return existing._replace(score=max(existing.score, candidate.score))
    return max(existing, candidate, key=lambda container: container.score)


def _prefix_sums(values) -> list[int]:
    return list(accumulate(values, initial=0))
