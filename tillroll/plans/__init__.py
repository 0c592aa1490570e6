"""Reports, the layered table store, loads, checks, the sales generator and the batch job."""
