"""Elasticsearch sink that writes daily indices from the executors through the bulk API."""

import json
import urllib.error
from functools import partial
from http import HTTPStatus

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, unix_micros

from cuffline.functions import json_values
from cuffline.operators.routing import INDEX_PREFIX, index_name, get_latest_documents
from cuffline.schemas import INDEX_DOCUMENT, ORIGIN, to_ddl
from cuffline.sinks import bulk
from cuffline.storage import pin

# Pickle the bulk client by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(bulk)

_FIELD_TYPES = {
    "string": "keyword",
    "int": "integer",
    "bigint": "long",
    "double": "float",
    "boolean": "boolean",
    "timestamp": "date",
}

# Overrides for fields whose mapping can't be derived from their Spark type.
_SPECIAL_FIELDS = {
    **dict.fromkeys(("dateTimeEffective", "dateEmise"), {"type": "date"}),
    **dict.fromkeys(
        ("nom_patient", "prenom_patient", "nom_famille_patient"), {"type": "text"}
    ),
    "executant": {
        "properties": {"reference": {"type": "keyword"}, "display": {"type": "text"}}
    },
    "observation_complete": {"type": "object", "enabled": False},
}


class ElasticsearchIndex:
    """A sink with one Elasticsearch index per day, using the observation id as the document id."""

    def __init__(self, endpoint: bulk.Endpoint, prefix: str = "") -> None:
        self.endpoint = endpoint
        self.prefix = prefix

    def template(self) -> dict:
        """Build the index template from the document schema."""
        properties = {
            name: _SPECIAL_FIELDS.get(name) or {"type": _FIELD_TYPES[data_type]}
            for name, data_type in INDEX_DOCUMENT.items()
        }
        settings = {"index.codec": "best_compression", "index.refresh_interval": "5s"}
        return {
            "index_patterns": [f"{self.prefix}{INDEX_PREFIX}*"],
            "template": {"settings": settings, "mappings": {"properties": properties}},
        }

    def declare(self) -> None:
        """Create the index template if it does not exist."""
        path = f"_index_template/{self.prefix}{INDEX_PREFIX}template"
        try:
            self.endpoint.request("HEAD", path)
        except urllib.error.HTTPError as error:
            if error.code != HTTPStatus.NOT_FOUND:
                raise
            self.endpoint.request("PUT", path, json.dumps(self.template()).encode())

    def write(self, documents: DataFrame, load: int | str) -> DataFrame:
        """Upsert documents and return the source partition, offset and error of each reject.

        The ingestion time is the external version, so a late load never overwrites newer documents.
        """
        action_metadata = struct(
            concat(lit(self.prefix), index_name(col("day"))).alias("_index"),
            col("id").alias("_id"),
            unix_micros("horodatageIngestion").alias("version"),
            lit("external_gte").alias("version_type"),
        )
        ndjson_lines = (
            json_values.encode(action_metadata.alias("index")),
            json_values.encode(*INDEX_DOCUMENT),
        )
        actions = get_latest_documents(documents).select(
            *ORIGIN, "id", concat_ws("\n", *ndjson_lines, lit("")).alias("action")
        )
        rejection_schema = to_ddl(ORIGIN | {"failed_field": "string"})
        return pin(
            actions.mapInArrow(partial(bulk.send, self.endpoint), rejection_schema)
        )
