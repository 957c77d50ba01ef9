"""Column expressions for classifying HTTP requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error() -> Column:
    """Check whether the status is a client (4xx) or server (5xx) error."""
    return F.col("status_code").between(400, 599)


def is_server_error() -> Column:
    return F.col("status_code").between(500, 599)


def is_not_found() -> Column:
    return F.col("status_code") == 404


def is_page() -> Column:
    """Check whether the path refers to a page rather than an image, script or download."""
    path = F.col("resource_path")
    return path.endswith("/") | path.endswith(".html")


def is_page_view() -> Column:
    """Check whether the request is a GET for a page, served in full (200) or from the client's cache (304)."""
    return (
        (F.col("http_method") == "GET")
        & F.col("status_code").isin(200, 304)
        & is_page()
    )


def path_without_query() -> Column:
    """Return the path without its query string."""
    return F.substring_index("resource_path", "?", 1)
