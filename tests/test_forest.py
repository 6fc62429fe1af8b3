"""Property-based tests comparing the columnar XML reader with ElementTree. All XML is synthetic."""

from xml.etree import ElementTree

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayhouse.sources.elements import AllElements
from quayhouse.sources.selectors import (
    anywhere,
    children,
    select_members,
    outside,
    within,
)
from quayhouse.sources.xml_reader import NormalizedPath, ArrayOf, TextStruct, read_batch

NAMES = st.sampled_from(["a", "b", "p:a", "ñ.c-1"])

ATTRIBUTES = st.lists(
    st.sampled_from(
        [
            ' x="1"',
            " y='\"/>'",
            '\n\tp:x = "a&amp;&#10;\r\nb"',
            ' xmlns="urn:?"',
            ' z=""',
        ]
    ),
    unique=True,
).map("".join)

CHARACTERS = st.lists(
    st.sampled_from(
        [
            *(
                "text",
                " ",
                "\r\n",
                "\r",
                "\u00a0",
                "\u0085",
                "\u2003",
                "😀",
                " > ",
                "/",
                "'",
                '"',
                "?",
                "!",
            ),
            *("&amp;", "&amp;lt;", "&lt;", "&#13;", "&#x1F600;", "&#128;", "&#32;"),
            *(
                "<!-- <a> ?> <![CDATA[ -->",
                "<?note <b> <!-- ?>",
                "<![CDATA[ <a>&amp; <!-- --> ]]]>",
                "<![CDATA[]]>",
            ),
        ]
    ),
    max_size=4,
).map("".join)


def element(name, attributes, space, text, children_and_tails):
    content = text + "".join(child + tail for child, tail in children_and_tails)
    start_tag = f'<{name} xmlns:p="urn:p"{attributes}{space}'
    return f"{start_tag}>{content}</{name}{space}>" if content else f"{start_tag}/>"


def element_strategy(children_strategy):
    return st.builds(
        element,
        NAMES,
        ATTRIBUTES,
        st.sampled_from(["", " \n"]),
        CHARACTERS,
        children_strategy,
    )


ELEMENTS = st.recursive(
    element_strategy(st.just([])),
    lambda child_strategy: element_strategy(
        st.lists(st.tuples(child_strategy, CHARACTERS), max_size=4)
    ),
    max_leaves=12,
)
PROLOGS = st.sampled_from(
    [
        "",
        "\ufeff",
        '<?xml version="1.0"?>\n',
        '<?xml version="1.0"?><?a?>',
        "<!-- <b/> -->",
    ]
)
DOCUMENTS = st.tuples(PROLOGS, ELEMENTS, st.sampled_from(["", "\n", "<?a <b>?>"])).map(
    "".join
)
MALFORMED_DOCUMENTS = st.sampled_from(
    [None, "", "<a>", "<a/><a/>", "<q:a/>", "<\0a\0/\0>\0"]
)
BATCHES = st.lists(DOCUMENTS | MALFORMED_DOCUMENTS, max_size=4)


def local_name(name):
    return name.rpartition("}")[2]


def tree(content):
    try:
        return (
            None
            if not content or "\0" in content
            else ElementTree.fromstring(content.encode())
        )
    except ElementTree.ParseError:
        return None


def flatten_tree(root):
    node_ids = {node: node_id for node_id, node in enumerate(root.iter(), 1)}
    stack, rows = [(root, None, [])], []
    while stack:
        node, parent, parent_path = stack.pop()
        path = [*parent_path, local_name(node.tag)]
        attributes = [
            {"name": local_name(name), "value": value} for name, value in node.items()
        ]
        text = (node.text or "").strip() or None
        rows.append(
            [
                "/".join(path),
                node_ids[node],
                node_ids.get(parent),
                len(path),
                len(node),
                text,
                attributes,
            ]
        )
        stack += [(child, node, path) for child in reversed(node)]
    return rows


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(BATCHES)
def test_parsed_elements_match_elementtree(contents):
    schema = TextStruct(
        all=AllElements(
            "element_no", "parent_no", "depth", "child_count", "text", "attributes"
        )
    )
    for root, row in zip(
        map(tree, contents),
        read_batch(pa.array(contents, pa.string()), schema).to_pylist(),
    ):
        assert (row is None) == (root is None)
        if row:
            assert [list(record.values()) for record in row["all"]] == flatten_tree(
                root
            )
            assert row["_namespace"] == root.tag.rpartition("}")[0].lstrip("{")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(DOCUMENTS, max_size=4))
def test_paths_and_selectors_match_elementtree_traversal(contents):
    selectors = {
        "nested": within(children("a"), anywhere("b")),
        "collected": select_members(anywhere("a"), "b"),
        "free": outside("b", "a"),
    }
    schema = TextStruct(
        NormalizedPath("a/b"),
        "b/@x",
        **{
            name: ArrayOf(selector, TextStruct())
            for name, selector in selectors.items()
        },
    )
    for root, row in zip(
        map(tree, contents),
        read_batch(pa.array(contents, pa.string()), schema).to_pylist(),
    ):
        nodes = list(root.iter())
        for node in nodes:
            node.tag = local_name(node.tag)
        expected = {
            "nested": [b for a in root.findall("a") for b in a.iter("b")],
            "collected": [
                b for b in root.iter("b") if any(b in list(a) for a in root.iter("a"))
            ],
            "free": [
                b
                for b in root.iter("b")
                if not any(b in list(a.iter()) for a in root.iter("a"))
            ],
        }
        assert {
            name: [nodes[record["_no"] - 1] for record in row[name]]
            for name in selectors
        } == expected
        assert row["a/b"] == (" ".join((root.findtext("a/b") or "").split()) or None)
        assert row["b/@x"] == next((b.get("x") for b in root.findall("b")), None)
