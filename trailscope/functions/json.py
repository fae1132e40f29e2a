"""Values inside the JSON request parameters and response elements.

``p(path)`` and ``r(path)`` read a value at a JSON path: strings come back
unquoted, numbers and booleans as text, objects and arrays as JSON text; a
missing key or a JSON null gives null.  Keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def p(path: str) -> Column:
    """Value at ``path`` (like ``instancesSet.items[0].instanceId``) of request_parameters."""
    return F.get_json_object(F.col("request_parameters"), f"$.{path}")


def r(path: str) -> Column:
    """Value at ``path`` of response_elements."""
    return F.get_json_object(F.col("response_elements"), f"$.{path}")


def canonical_json(text: Column) -> Column:
    """Compact JSON with object keys sorted, so equal values compare equal as text."""
    return F.when(text.isNotNull(), F.coalesce(F.to_json(F.try_parse_json(text)), text))
