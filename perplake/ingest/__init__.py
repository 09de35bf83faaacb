"""Jobs that build and refresh the warehouse tables from the raw feeds."""
