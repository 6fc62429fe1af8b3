"""Multi-file XML Schemas. Spark's validator does not resolve includes, so they are merged into one schema first."""

from collections.abc import Collection, Mapping
from xml.dom import minidom

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from quayhouse import filesystem
from quayhouse.sources.forest import parse_tree

XS_NAMESPACE = "http://www.w3.org/2001/XMLSchema"

SHARED_FILE = "shared.xsd"


class MissingSchemaError(LookupError):
    """Raised when there is no usable schema to validate against."""


def _parse_root(text: str | None, name: str) -> minidom.Element:
    tree = parse_tree((text or "").encode())
    if tree is None or tree.tag != f"{{{XS_NAMESPACE}}}schema":
        raise MissingSchemaError(f"{name} is no XML Schema")
    return minidom.parseString(text).documentElement


def _children(node: minidom.Element, kind: str | None = None) -> list[minidom.Element]:
    return [
        child
        for child in node.childNodes
        if child.namespaceURI == XS_NAMESPACE and kind in (None, child.localName)
    ]


def _inline_inherited_settings(
    component: minidom.Element, source_root: minidom.Element, namespace: str
) -> None:
    """Inline the settings a declaration inherits from its file. A file with no namespace uses the including file's."""
    inherited = {
        "xmlns": "" if source_root.getAttribute("targetNamespace") else namespace
    }
    inherited |= {
        name: value
        for name, value in source_root.attributes.items()
        if name.partition(":")[0] == "xmlns"
    }
    for name, value in inherited.items():
        if not component.hasAttribute(name):
            component.setAttribute(name, value)
    for kind in ("element", "attribute"):
        for declaration in component.getElementsByTagNameNS(XS_NAMESPACE, kind):
            if declaration.hasAttribute("name") and not declaration.hasAttribute(
                "form"
            ):
                declaration.setAttribute(
                    "form",
                    source_root.getAttribute(f"{kind}FormDefault") or "unqualified",
                )


def read_schema(spark: SparkSession, location: str) -> str:
    """Read a schema and recursively inline its includes, resolving each relative to the including file."""

    def read_root(path: str) -> minidom.Element:
        if not filesystem.is_file(spark, path):
            raise MissingSchemaError(f"No schema at {path}")
        return _parse_root(filesystem.read_text(spark, path), path)

    location = filesystem.qualify(spark, location)
    main_root = read_root(location)
    namespace = main_root.getAttribute("targetNamespace")
    queue = [(location, main_root)]
    visited = {location}
    for path, root in queue:
        if root.getAttribute("targetNamespace") not in ("", namespace):
            raise MissingSchemaError(f"{path} is included, but has another namespace")
        for include in _children(root, "include"):
            include_path = filesystem.resolve(
                spark,
                path,
                root.removeChild(include).getAttribute("schemaLocation") or ".",
            )
            if include_path not in visited:
                visited.add(include_path)
                queue.append((include_path, read_root(include_path)))
        for component in _children(root) if root is not main_root else ():
            _inline_inherited_settings(component, root, namespace)
            main_root.insertBefore(
                component,
                main_root.firstChild if component.localName == "import" else None,
            )
    return main_root.toxml()


def require_valid_schema(spark: SparkSession, schema: str | None, name: str) -> None:
    """Compile a schema on the driver as the executors will, so errors are reported before any task fails."""
    jvm = spark._jvm
    source = jvm.javax.xml.transform.stream.StreamSource(
        jvm.java.io.StringReader(_parse_root(schema, name).toxml())
    )
    try:
        jvm.javax.xml.validation.SchemaFactory.newInstance(XS_NAMESPACE).newSchema(
            source
        )
    except Py4JJavaError as error:
        raise MissingSchemaError(
            f"{name} cannot be used: {error.java_exception.getMessage()}"
        ) from None


def write_with_shared_types(
    spark: SparkSession,
    schemas: Mapping[str, str],
    type_names: Collection[str],
    output_dir: str,
) -> dict[str, str]:
    """Move the given complex types to one file included by all schemas, and require all their children in any order.

    Returns the output path of each schema.
    """
    roots = {name: _parse_root(text, name) for name, text in schemas.items()}
    shared_root = next(iter(roots.values())).cloneNode(False)
    shared_types = {}
    for name, root in roots.items():
        for definition in _children(root, "complexType"):
            if definition.getAttribute("name") in type_names:
                _inline_inherited_settings(root.removeChild(definition), root, "")
                shared_types.setdefault(definition.getAttribute("name"), definition)
        include = root.ownerDocument.createElementNS(
            XS_NAMESPACE, root.tagName.removesuffix("schema") + "include"
        )
        include.setAttribute("schemaLocation", SHARED_FILE)
        root.insertBefore(include, root.firstChild)
        filesystem.write_text_atomically(
            spark, f"{output_dir}/{name}.xsd", root.toxml()
        )
    for definition in shared_types.values():
        for group in (
            *_children(definition, "sequence"),
            *_children(definition, "all"),
        ):
            group.tagName = definition.tagName.removesuffix("complexType") + "all"
            for node in (group, *_children(group, "element")):
                node.setAttribute("minOccurs", "1")
        shared_root.appendChild(definition)
    filesystem.write_text_atomically(
        spark, f"{output_dir}/{SHARED_FILE}", shared_root.toxml()
    )
    return {name: f"{output_dir}/{name}.xsd" for name in roots}
