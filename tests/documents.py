"""Builders for small synthetic XML documents."""


def create_inbox_df(spark, contents_by_path):
    """Create an inbox DataFrame from a mapping of `folder/file_name` to file content."""
    rows = [
        (*path.rsplit("/", 1), content) for path, content in contents_by_path.items()
    ]
    return spark.createDataFrame(
        rows, "folder STRING, file_name STRING, content STRING"
    ).coalesce(2)


def collection_xml(tag, *members):
    return f"<{tag}Collection>{''.join(f'<{tag}>{member}</{tag}>' for member in members)}</{tag}Collection>"


def embedded_shipment_xml(job, body=""):
    sources = collection_xml(
        "DataSource", f"<Type>ForwardingShipment</Type><Key>{job}</Key>"
    )
    return f"<Shipment><DataContext>{sources}</DataContext>{body}</Shipment>"


def shipment(job, body=""):
    return f"<UniversalShipment>{embedded_shipment_xml(job, body)}</UniversalShipment>"


def invoice(number, body=""):
    transaction_info = (
        f"<TransactionInfo><Number>{number}</Number>{body}</TransactionInfo>"
    )
    return f"<UniversalTransaction>{transaction_info}</UniversalTransaction>"
