"""JSON documents for the front end, written as JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.functions.json_text import compact_json


def write_documents(documents_df: DataFrame, key: str, path: str) -> None:
    """Write one line ``{"<key>": ..., "document": ...}`` per row to a new directory.

    The document is embedded as JSON rather than as a string, so consumers parse each line only once.
    """
    json_prefix = F.regexp_replace(compact_json(F.struct(key)), r"\}\z", "")
    documents_df.select(
        F.concat(json_prefix, F.lit(',"document":'), "document", F.lit("}"))
    ).write.text(path)
