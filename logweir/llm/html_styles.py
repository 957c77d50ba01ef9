"""Resolve the embedded CSS rules that affect a page's text visibility and layout.

Tag, class and ID selectors are supported, with descendant and child combinators. A selector with any other
condition is *uncertain*: it might match, so it can reveal hidden text but never hides any. Rules for print media,
specific viewport sizes, pseudo-elements and user interaction states are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from logweir.llm.html_tree import Element, Page

_HIDING_VALUES = ("none", "hidden", "collapse")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*:\s*([\w-]++)(?!\()[^;!]*(!\s*important)?"
)
_COMMENTS_AND_STRINGS = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SCREEN_MEDIA_QUERY = re.compile(
    r"@media\s+(?:(?:.*,\s*)?(?:only\s+)?(?:screen|all)\s*(?:,.*)?)?",
    re.IGNORECASE | re.DOTALL,
)
_ARGUMENTS = re.compile(r"\((?:[^()]|\([^()]*+\))*+\)")
_IGNORED_PSEUDO_SELECTOR = re.compile(
    r"::|:(?:active|after|before|checked|first-l|focus|hover|target|visited)",
    re.IGNORECASE,
)
_ATTRIBUTE_OR_PSEUDO_CLASS = re.compile(r"\[[^\[\]]*+\]|:[\w-]+")
_SELECTOR_STEP = re.compile(r"([>+~]?)\s*+([^\s>+~]+)")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[^.#]*")

# An element's selector keys are "*", its tag, its "#id" and each ".class". The tree omits <html> and <body>,
# so their keys are supplied here.
_ROOT_SELECTOR_KEYS = (frozenset({"*", "html"}), frozenset({"*", "body"}))


class _SelectorStep(NamedTuple):
    is_child: bool
    keys: frozenset[str]


class _Rule(NamedTuple):
    """A CSS rule that sorts in cascade order: by specificity, then source position."""

    specificity: tuple[int, int, int]
    position: int
    steps: list[_SelectorStep]
    is_certain: bool
    declared: str


def parse_inline_style(element: Element) -> dict[str, str]:
    """Parse the layout properties from an element's ``style`` attribute."""
    declarations = element.attributes.get("style")
    return (
        _parse_declarations(declarations, False)
        | _parse_declarations(declarations, True)
        if declarations
        else {}
    )


def inline_style_sheets(page: Page) -> Element:
    """Merge matching style sheet rules into each element's ``style`` attribute in place and return the root."""
    rules_by_key = defaultdict(list)
    for rule in _parse_rules(page.style_sheets):
        rules_by_key[min(rule.steps[-1].keys - {"*"}, default="*")].append(rule)

    def visit(parent: Element, ancestors: tuple[frozenset[str], ...]) -> None:
        for element in (
            child for child in parent.children if isinstance(child, Element)
        ):
            path = (*ancestors, _get_selector_keys(element))
            if rules := [
                rule
                for key in path[-1]
                for rule in rules_by_key.get(key, ())
                if _matches(rule.steps, path)
            ]:
                element.attributes["style"] = _cascade(
                    sorted(rules), element.attributes.get("style", "")
                )
            visit(element, path)

    if rules_by_key:
        visit(page.root, _ROOT_SELECTOR_KEYS)
    return page.root


def _parse_declarations(declarations: str, important: bool) -> dict[str, str]:
    """Parse the layout declarations whose ``!important`` flag matches ``important``."""
    return {
        name: value
        for name, value, important_flag in _DECLARATION.findall(declarations.lower())
        if bool(important_flag) == important
    }


def _parse_rules(sheets: Sequence[Element]) -> Iterator[_Rule]:
    screen_sheets = (
        sheet
        for sheet in sheets
        if _SCREEN_MEDIA_QUERY.fullmatch("@media " + sheet.attributes.get("media", ""))
    )
    blocks = (
        block
        for sheet in screen_sheets
        for css in sheet.children
        for block in _iter_layout_blocks(css)
    )
    for position, (selectors, declarations) in enumerate(blocks):
        for selector in selectors.split(","):
            if not _IGNORED_PSEUDO_SELECTOR.search(selector) and (
                steps := _parse_selector(_ATTRIBUTE_OR_PSEUDO_CLASS.sub(".", selector))
            ):
                keys = [key for step in steps for key in step.keys - {"*"}]
                num_ids, num_classes = (
                    sum(key.startswith(prefix) for key in keys) for prefix in "#."
                )
                num_conditions = (
                    len(_ATTRIBUTE_OR_PSEUDO_CLASS.findall(selector))
                    + selector.count("+")
                    + selector.count("~")
                )
                specificity = (
                    num_ids,
                    num_classes + num_conditions,
                    len(keys) - num_ids - num_classes,
                )
                yield _Rule(
                    specificity, position, steps, not num_conditions, declarations
                )


def _iter_layout_blocks(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors (with arguments stripped) and declarations of each block that affects screen layout."""
    prelude_stack = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENTS_AND_STRINGS.sub("", css)):
        if brace == "{":
            prelude_stack.append(" ".join(text.rpartition(";")[2].split()))
        elif prelude_stack:
            selectors = _ARGUMENTS.sub("", prelude_stack.pop())
            if (
                _DECLARATION.search(text.lower())
                and "(" not in selectors
                and all(map(_SCREEN_MEDIA_QUERY.fullmatch, prelude_stack))
            ):
                yield selectors, text


def _parse_selector(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps. Siblings share ancestors, so in ``a + b`` or ``a ~ b``, ``b`` replaces ``a``."""
    steps = []
    for combinator, compound in _SELECTOR_STEP.findall(selector):
        is_child = (
            steps.pop().is_child
            if steps and combinator in ("+", "~")
            else combinator == ">"
        )
        keys = {
            key if key[0] in ".#" else key.lower()
            for key in _SIMPLE_SELECTOR.findall(compound)
            if key.strip(".")
        }
        steps.append(_SelectorStep(is_child, frozenset(keys)))
    return steps


def _get_selector_keys(element: Element) -> frozenset[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    ids = (f"#{name}" for name in element.attributes.get("id", "").split())
    return frozenset(["*", element.name, *classes, *ids])


def _matches(steps: Sequence[_SelectorStep], path: Sequence[frozenset[str]]) -> bool:
    """Return whether the selector matches the last element of ``path``.

    Tracks all matching depths at each step to avoid backtracking.
    """
    matched_depths = [-1]
    for is_child, keys in steps:
        candidate_depths = (
            [depth + 1 for depth in matched_depths]
            if is_child
            else range(matched_depths[0] + 1, len(path))
        )
        if not (
            matched_depths := [
                depth
                for depth in candidate_depths
                if depth < len(path) and keys <= path[depth]
            ]
        ):
            return False
    return matched_depths[-1] == len(path) - 1


def _cascade(rules: Sequence[_Rule], inline_style: str) -> str:
    style = {}
    for important in (False, True):
        for rule in rules:
            for name, value in _parse_declarations(rule.declared, important).items():
                if rule.is_certain or style.get(name) in _HIDING_VALUES:
                    style[name] = value
        style |= _parse_declarations(inline_style, important)
    return ";".join(f"{name}:{value}" for name, value in style.items())
