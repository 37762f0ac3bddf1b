"""Jobs that write to the warehouse. Each can be rerun after a failure without duplicating data."""
