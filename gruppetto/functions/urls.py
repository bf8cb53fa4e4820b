"""URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority, then the path up to '?' or '#', then an optional query.
_ABSOLUTE_URL = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)(\?[^#]*)?(#.*)?$"


def url_path_and_query(col: Column | str) -> Column:
    """Path of an absolute URL, followed by ``?query`` when it has a query.

    Scheme, host, port and fragment are removed and case is kept, so
    ``https://h.example/game/welcome?ref=com#top`` gives
    ``/game/welcome?ref=com``.  Text that is not an absolute URL gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    path = F.regexp_extract(c, _ABSOLUTE_URL, 1)
    query = F.regexp_extract(c, _ABSOLUTE_URL, 2)
    return F.when(c.rlike(_ABSOLUTE_URL), F.concat(path, query))
