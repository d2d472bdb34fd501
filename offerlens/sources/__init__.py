"""Sources and sinks: explicit-schema readers and idempotent writers."""
from offerlens.sources.tables import (
    TableNotFoundError, offers_in, read_landed_jsonl, read_legacy_export, read_listing_dump,
    read_offers,
    read_parquet, read_poll_responses, table_path,
)

__all__ = [
    
    "TableNotFoundError", "offers_in", "read_landed_jsonl", "read_legacy_export", "read_listing_dump",
    "read_offers", "read_parquet", "read_poll_responses", "table_path",
]
