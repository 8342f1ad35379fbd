"""Read a job's published outputs regardless of their storage format."""

from pyspark.sql import DataFrame

from ledgermark.sources.export import read_csv
from ledgermark.sources.store import Store


def read_output(store: Store, name: str) -> DataFrame:
    """Read the current rows of a published table or CSV output. A job's internal state tables are not exposed."""
    metadata = store.outputs[name]
    if metadata.format == "parquet":
        return store.read(name)
    return read_csv(
        store.spark,
        store.folder(name),
        metadata.schema,
        one_header=metadata.format == "report",
    )
