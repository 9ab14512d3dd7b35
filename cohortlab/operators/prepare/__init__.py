"""Transform raw feeds into warehouse tables: dimensions, customer records, costs, landed files and order versions."""
