"""End-to-end pipelines that write the warehouse: loads, refreshes, the gate job."""
