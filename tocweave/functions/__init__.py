"""Column functions over TOC names, URLs and months."""

from tocweave.functions.names import (
    document_date_text,
    file_id,
    host,
    index_file_name,
    last_segment,
    month_number,
    month_text,
    network_file_name,
    path_name,
    reporting_month,
    state1,
    state2,
)

__all__ = [
    "document_date_text",
    "file_id",
    "host",
    "index_file_name",
    "last_segment",
    "month_number",
    "month_text",
    "network_file_name",
    "path_name",
    "reporting_month",
    "state1",
    "state2",
]
