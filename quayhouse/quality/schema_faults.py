"""Build error messages for files that fail XML Schema validation.

Spark performs full validation but only reports pass or fail. This module traverses the few files that failed,
stopping at the first invalid element, attribute or text node.
"""

import re
from collections import Counter
from xml.etree.ElementTree import Element

XS = "{http://www.w3.org/2001/XMLSchema}"
INSTANCE_NAMESPACE = "{http://www.w3.org/2001/XMLSchema-instance}"

FALLBACK_ERROR_MESSAGE = (
    "A value or a combination of elements is not allowed by the schema"
)

# Lexical patterns for the common built-in XML Schema types.
_DATE = r"-?\d{4,}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
_ZONE = r"(Z|[+-]\d\d:\d\d)?"
_TYPE_PATTERNS = {
    **dict.fromkeys(("byte", "short", "int", "long", "integer"), r"[+-]?\d+"),
    "decimal": r"[+-]?(\d+\.?\d*|\.\d+)",
    "boolean": "true|false|0|1",
    "date": _DATE + _ZONE,
    "dateTime": _DATE + r"T\d\d:\d\d:\d\d(\.\d+)?" + _ZONE,
}


def _get_declarations(definition: Element | None, kind: str) -> dict[str, Element]:
    """Return the elements or attributes declared directly by a type, keyed by name."""
    declarations = {}
    queue = [] if definition is None else list(definition)
    while queue:
        node = queue.pop(0)
        if node.tag == XS + kind:
            declarations[node.get("name") or node.get("ref").rpartition(":")[2]] = node
        elif node.tag != XS + "element":
            queue.extend(node)
    return declarations


def _text_pattern(declaration: Element, definition: Element | None) -> str:
    """Return a regex for the text allowed directly inside an element."""
    if definition is None:
        return _TYPE_PATTERNS.get(declaration.get("type", "").rpartition(":")[2], ".*")
    allows_text = (
        definition.get("mixed") in ("true", "1")
        or definition.find(XS + "simpleContent") is not None
    )
    return ".*" if allows_text else ""


def _required_child_order(definition: Element | None) -> list[str]:
    """Return child element names in the order required by the type's non-repeating sequence, if any."""
    sequence = None if definition is None else definition.find(XS + "sequence")
    if sequence is None or sequence.get("maxOccurs", "1") != "1":
        return []
    return [node.get("name") for node in sequence.findall(XS + "element")]


def describe_first_error(root: Element, schema: Element) -> str:
    """Describe the first error, in document order, in a well-formed file that is known to be invalid."""
    namespace = schema.get("targetNamespace", "")
    complex_types = {
        node.get("name"): node for node in schema.findall(XS + "complexType")
    }
    # Each entry holds a child element, text, or None for the end tag, plus its parent's rules and child counts so far.
    stack = [
        (
            root,
            "",
            {node.get("name"): node for node in schema.findall(XS + "element")},
            [],
            "",
            Counter(),
        )
    ]
    while stack:
        element, parent_path, allowed_children, order, text_pattern, child_counts = (
            stack.pop()
        )
        missing = (
            name
            for name, declaration in allowed_children.items()
            if child_counts[name] < int(declaration.get("minOccurs", "1"))
        )
        if element is None:
            if name := next(missing, None):
                return f"{parent_path}: the required element {name} is missing"
            continue
        if isinstance(element, str):
            if not re.fullmatch(
                text_pattern, text := element.strip(" \t\r\n"), re.ASCII | re.DOTALL
            ):
                return f"{parent_path}: the text {text[:40]!r} is not allowed by the schema"
            continue
        element_namespace, _, name = element.tag.lstrip("{").rpartition("}")
        path = f"{parent_path}/{name}"
        child_counts[name] += 1
        if name not in allowed_children:
            return f"{path}: this element is not declared"
        if element_namespace != namespace and (
            element is root or schema.get("elementFormDefault") == "qualified"
        ):
            return f"{path}: the namespace is '{element_namespace}', not '{namespace}'"
        declaration = allowed_children[name]
        if child_counts[name] > float(
            declaration.get("maxOccurs", "1").replace("unbounded", "inf")
        ):
            return f"{path}: this element occurs too often"
        if name in order:
            position = order.index(name)
            if any(
                child_counts[sibling] for sibling in order[position + 1 :]
            ) or not set(missing).isdisjoint(order[:position]):
                return f"{path}: this element is out of order"
        definition = complex_types.get(
            declaration.get("type", "").rpartition(":")[2],
            declaration.find(XS + "complexType"),
        )
        for attribute in element.keys():
            if attribute not in _get_declarations(
                definition, "attribute"
            ) and not attribute.startswith(INSTANCE_NAMESPACE):
                return f"{path}: the attribute {attribute} is not declared"
        rules = (
            _get_declarations(definition, "element"),
            _required_child_order(definition),
            _text_pattern(declaration, definition),
        )
        content = [
            element.text or "",
            *(part for child in element for part in (child, child.tail or "")),
            None,
        ]
        scope = (path, *rules, Counter())
        stack += [(part, *scope) for part in reversed(content)]
    return FALLBACK_ERROR_MESSAGE
