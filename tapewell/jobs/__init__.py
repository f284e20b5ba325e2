"""Jobs that write data: tape ingestion, table builds, publishing, and the refreshes that orchestrate them."""
